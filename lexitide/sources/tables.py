"""File scans and Parquet tables. A table ``name`` is the file or folder ``name.parquet`` in a source folder."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lexitide.functions.dates import to_utc_timestamp_ntz
from lexitide.sources.files import Folder

SCHEMAS = {
    "book_lines": "book_id BIGINT, line_no BIGINT, line STRING",
    "books": "book_id BIGINT, title STRING, lang STRING, shelf STRING, added_at TIMESTAMP_NTZ",
    "documents": "doc_id BIGINT, text STRING",
    "news_lines": "file_name STRING, delivered_at TIMESTAMP_NTZ, line STRING",
    "watchlist": "entry_no BIGINT, entry STRING",
    "country_codes": "code STRING, scheme STRING, country STRING",
    "event_codes": "event_code STRING, root_code STRING, description STRING",
}


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return Folder(spark, source).exists(f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{source}/{name}.parquet")


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads files oldest first, at most ``files_per_batch`` per micro-batch if set."""
    # By default Spark skips files that are a week older than the newest, which would lose backfills.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return create_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{source}/{{{name}.parquet}}"
    )


def read_text_files(spark: SparkSession, source: str) -> DataFrame:
    """Recursively read the text files under a folder as ``(line)``."""
    return spark.read.schema("line STRING").text(str(source), recursiveFileLookup=True)


def stream_text_files(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    """Streaming version of :func:`read_text_files`."""
    return create_stream_reader(spark, "line STRING", files_per_batch).text(
        str(source), recursiveFileLookup=True
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the input files of :func:`read_text_files` as ``(path)``, relative to ``source``.

    Includes empty files, which a scan skips.
    """
    uri_table = pa.table(
        {"uri": pa.array(read_text_files(spark, source).inputFiles(), pa.string())}
    )
    return spark.createDataFrame(uri_table).select(
        relative_file_path(spark, source, "uri").alias("path")
    )


def relative_file_path(
    spark: SparkSession, source: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each row's input file path relative to ``source``, or the file name if ``source`` is that file."""
    prefix_pattern = (
        rf"^[^:/]+:(?://[^/]*)?+(?:/[^/]+){{0,{Folder(spark, source).depth()}}}/"
    )
    return percent_decode(F.regexp_replace(uri_col, prefix_pattern, ""))


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def file_modification_time() -> Column:
    """Return the modification time of each row's input file, in UTC."""
    return to_utc_timestamp_ntz("_metadata.file_modification_time")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; leave a large scan unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )
