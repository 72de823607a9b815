"""Readers for the raw lines of news-event exports, as ``(file_name, delivered_at, line)``.

A source is a folder with a ``news_lines`` table, or a folder of tab-separated text files, read recursively.
For a text file, ``file_name`` is its path relative to the source and ``delivered_at`` is its modification
time. An export too large for one file may be delivered as a subfolder ``file_name=<name>`` of part files.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.sources.tables import (
    file_modification_time,
    has_table,
    relative_file_path,
    percent_decode,
    read_table,
    stream_table,
    stream_text_files,
    read_text_files,
)

_PARTITIONED_PATH_PATTERN = "^(.*/|)file_name=([^/]*)/[^/]*$"


def read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read all lines, including duplicates. A missing folder raises an error; an empty one returns no rows."""
    if has_table(spark, source, "news_lines"):
        return read_table(spark, source, "news_lines")
    return _with_file_metadata(read_text_files(spark, source), source)


def stream_export_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_export_lines`. Files are processed oldest first."""
    if has_table(spark, source, "news_lines"):
        return stream_table(spark, source, "news_lines", files_per_batch)
    return _with_file_metadata(
        stream_text_files(spark, source, files_per_batch), source
    )


def union_exports(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)


def _with_file_metadata(lines: DataFrame, source: str) -> DataFrame:
    path = relative_file_path(lines.sparkSession, source)
    multipart_name = F.concat(
        F.regexp_extract(path, _PARTITIONED_PATH_PATTERN, 1),
        percent_decode(F.regexp_extract(path, _PARTITIONED_PATH_PATTERN, 2)),
    )
    file_name = F.when(path.rlike(_PARTITIONED_PATH_PATTERN), multipart_name).otherwise(
        path
    )
    return lines.select(
        file_name.alias("file_name"),
        file_modification_time().alias("delivered_at"),
        "line",
    )
