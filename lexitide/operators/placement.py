"""Explicit partitioning with one bounded-size group per partition, so task size does not grow with the input."""

from pyspark.sql import DataFrame, GroupedData

from lexitide.session import using_settings
from lexitide.sources.scratch import checkpoint


def group_by_partition_id(
    df: DataFrame, partition_column: str, n_partitions: int
) -> GroupedData:
    """Repartition and group by a partition ID column with values from 0 to ``n_partitions - 1``."""
    return df.repartitionById(n_partitions, partition_column).groupBy(partition_column)


def materialize_by_partition_id(
    df: DataFrame, partition_column: str, n_partitions: int
) -> DataFrame:
    """Checkpoint ``df`` with the same partitioning as :func:`group_by_partition_id`.

    The result can be grouped by ``partition_column`` without a shuffle.
    """
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(
            df.repartitionById(n_partitions, partition_column).sortWithinPartitions(
                partition_column
            )
        )
