"""The typed event table that ingestion writes to ``<folder>/events``.

It is plain Parquet, partitioned by ``status`` (``event`` or ``quarantined``) and ``week_start``. The
raw ``line`` is kept only for rows with a data quality problem.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.sources.files import Folder

TABLE = "events"
EVENT, QUARANTINED = "event", "quarantined"

EVENT_COLUMNS = {
    "file_name": "STRING",
    "event_id": "STRING",
    "event_date": "DATE",
    "week_start": "DATE",
    "actor1_code": "STRING",
    "actor1_name": "STRING",
    "actor1_country": "STRING",
    "actor2_code": "STRING",
    "actor2_name": "STRING",
    "actor2_country": "STRING",
    "event_code": "STRING",
    "root_code": "STRING",
    "mentions": "INT",
    "location": "STRING",
    "location_country": "STRING",
}
STORED_COLUMNS = EVENT_COLUMNS | {
    "link": "STRING",
    "delivered_at": "TIMESTAMP_NTZ",
    "line": "STRING",
    "problem": "STRING",
    "status": "STRING",
}


def has_event_table(spark: SparkSession, folder: str) -> bool:
    return bool(Folder(spark, folder).names(f"{TABLE}/status=*"))


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored rows and columns, excluding files from incomplete loads."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in STORED_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(f"{folder}/{TABLE}")


def read_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-quarantined events. Filtering on ``week_start`` prunes partitions."""
    return (
        read_ingested(spark, folder)
        .filter(F.col("status") == EVENT)
        .select(*EVENT_COLUMNS)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines as ``(file_name, line, reason)``."""
    quarantined = read_ingested(spark, folder).filter(F.col("status") == QUARANTINED)
    return quarantined.select("file_name", "line", F.col("problem").alias("reason"))
