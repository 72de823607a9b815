"""Weekly reports: one text file per report, one week per line, oldest week first.

Each line has the format ``(2024_1_4/2024_1_11,[(key,total), (key,total)])``, with the items in rank
order and the keys neither quoted nor escaped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.sources.files import Folder


def write_reports(
    weekly_lists_df: DataFrame, folder: Folder, names: Sequence[str]
) -> None:
    """Overwrite ``<name>.txt`` for each named report with its ``(report, week_start, week, items)`` rows.

    Each file is replaced atomically, so a failed run leaves the previous report intact. A report has one
    short line per calendar week regardless of input size, so a single task writes the files.
    """
    items = F.transform(
        "items", lambda item: F.format_string("(%s,%d)", item.key, item.total)
    )
    lines_df = (
        weekly_lists_df.coalesce(1)
        .sortWithinPartitions("report", "week_start")
        .select(
            "report",
            F.format_string("(%s,[%s])", "week", F.array_join(items, ", ")).alias(
                "line"
            ),
        )
    )
    with folder.staging() as staging:
        lines_df.write.option("maxRecordsPerFile", 0).partitionBy("report").text(
            folder.path(f"{staging}/text")
        )
        for name in names:
            partition_dir = f"{staging}/text/report={name}"
            if not folder.exists(partition_dir):
                folder.write_text(f"{partition_dir}/part-empty", "")
            (part_file,) = folder.names(f"{partition_dir}/part-*")
            folder.publish(f"{partition_dir}/{part_file}", f"{name}.txt", replace=True)


def read_reports(
    spark: SparkSession, folder: Folder, names: Sequence[str]
) -> DataFrame:
    """Read the named reports as ``(report, week, line)``."""
    return spark.read.text(
        [folder.path(f"{name}.txt") for name in names], lineSep="\n"
    ).select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("report"),
        F.substr(F.substring_index("value", ",", 1), F.lit(2)).alias("week"),
        F.col("value").alias("line"),
    )
