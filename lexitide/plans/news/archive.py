"""Compaction of export files from multiple sources into a single archive."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.events import VIOLENT_CLASSES, in_classes
from lexitide.operators.events import parse_lines
from lexitide.sources.exports import read_export_lines, union_exports
from lexitide.sources.files import Folder
from lexitide.sources.scratch import output_folder

UNDATED = "undated"


def news_archive_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    more_sources: Sequence[str] = (),
) -> DataFrame:
    """Compact export lines, unmodified, into a few large files partitioned by event month.

    Events go to subfolders like ``2024/01`` and all other lines to ``undated``. Any news job can use the
    archive as its source. Each run appends only the line occurrences missing from the archive, preserving
    duplicates. The job is therefore idempotent, and a rerun resumes an interrupted run or picks up new files.

    Returns ``(folder, n_lines, n_distinct, n_bytes, n_violent)`` as read back from the archive.
    """
    archive = output_folder(spark, output)
    exports = union_exports(
        *(read_export_lines(spark, folder) for folder in (source, *more_sources))
    )
    lines = exports.select(F.coalesce("line", F.lit("")).alias("line"))
    if archive.names("[!_.]*"):
        lines = lines.exceptAll(
            read_export_lines(spark, archive.location).select("line")
        )
    _append_to_archive(lines, archive)

    archived_lines = parse_lines(read_export_lines(spark, archive.location))
    return archived_lines.groupBy(
        F.regexp_replace("file_name", "/[^/]*$", "").alias("folder")
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(F.unhex(F.sha2("line", 256))).alias("n_distinct"),
        F.sum(F.octet_length("line")).alias("n_bytes"),
        F.count_if(in_classes(VIOLENT_CLASSES)).alias("n_violent"),
    )


def _append_to_archive(lines: DataFrame, archive: Folder) -> None:
    """Write to a staging folder and publish complete files, so an interrupted run leaves no partial lines."""
    month = F.coalesce(
        F.substring(F.col("event_date").cast("string"), 1, 7), F.lit(UNDATED)
    )
    # Rebalancing writes a small month to one file and splits a large month across several tasks.
    partitioned = (
        parse_lines(lines)
        .select(month.alias("month"), "line")
        .hint("rebalance", "month")
    )
    # Readers strip a byte-order mark (BOM) at the start of a file, so sort BOM-prefixed lines last.
    partitioned = partitioned.sortWithinPartitions(
        "month", F.col("line").startswith("\N{BYTE ORDER MARK}")
    )
    with archive.staging() as staging:
        partitioned.write.partitionBy("month").text(archive.path(f"{staging}/text"))
        for partition_dir in archive.names(f"{staging}/text/month=*"):
            subfolder = partition_dir.removeprefix("month=").replace("-", "/")
            for file_name in archive.names(f"{staging}/text/{partition_dir}/part-*"):
                archive.publish(
                    f"{staging}/text/{partition_dir}/{file_name}",
                    posixpath.join(subfolder, file_name),
                )
