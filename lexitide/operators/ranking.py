"""Ranking without shuffling a whole group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.functions.values import nested_literal
from lexitide.operators.joins import with_group_totals
from lexitide.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``. ``order_by`` must not produce ties.

    Spark's window group limit keeps ``k`` rows per group in each partition before the shuffle, so skewed
    groups cost no more than others. It applies only up to a configured ``k``; larger values use a global sort.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_within_groups(df, by, order_by)
    else:
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must not produce ties.

    The rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for (partition_id, first_id, _), first_row_number in zip(
        partition_stats, accumulate((size for _, _, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_row_number - first_id
    row_number = F.col("_id") + F.get(
        nested_literal(offsets, "array<bigint>"), F.col("_part")
    )
    return sorted_df.withColumn(output_column, row_number).drop("_part", "_id")


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank`` within groups of any size; large groups span multiple partitions."""
    numbered = with_global_row_number(df, [*by, *order_by], "_position")
    return (
        with_group_totals(numbered, by, _first=F.min("_position"))
        .withColumn("rank", F.col("_position") - F.col("_first") + 1)
        .select(*df.columns, "rank")
    )
