"""Edge partitioning and message passing for iterative graph algorithms."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.joins import Lookup, Salting
from lexitide.session import get_shuffle_partitions, using_settings

MessageSender = Callable[[DataFrame], DataFrame]

MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 20_000_000
# Iterations share the same plan and partitioning, so avoid replanning and recompiling each one.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


@contextmanager
def sending_along(stored_edges: DataFrame) -> Iterator[MessageSender]:
    """Yield a function that sends each ``node``'s row as a message along its outgoing edges.

    The function returns one row per edge: ``node`` is now the receiver, ``src`` the sender, and the
    other columns come from the edge and the sender's row.

    The edges are partitioned by sender and cached, so each step shuffles only node state. Edges of
    high-degree nodes are salted across all partitions. Within the block, the session's shuffle partition
    count is sized to the graph, so the caller should use ``in_own_session``.
    """
    spark = stored_edges.sparkSession
    salting = Salting.measure(stored_edges, ["src"])
    n_partitions = _choose_num_partitions(spark, salting.n_rows)
    with configure_for_iteration(spark, n_partitions):
        edges = (
            salting.scatter(stored_edges.withColumnRenamed("dst", "node"))
            .repartition(n_partitions, *salting.keys)
            .sortWithinPartitions(*salting.keys)
            .persist()
        )

        def send(state: DataFrame) -> DataFrame:
            senders = salting.replicate(state.withColumnRenamed("node", "src"))
            return edges.join(senders.hint("merge"), salting.keys)

        try:
            yield send
        finally:
            edges.unpersist()


def configure_for_iteration(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily configure the session for iterative jobs with ``n_partitions`` shuffle partitions."""
    return using_settings(
        spark, _ITERATION_CONF | {"spark.sql.shuffle.partitions": str(n_partitions)}
    )


def relabel(stored_edges: DataFrame, labels: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their labels from a ``(node, label)`` lookup."""
    edges = labels.named("src", "src_label").join_to(stored_edges, ["src"], stored=True)
    edges = labels.named("dst", "dst_label").join_to(edges, ["dst"])
    return edges.withColumns(
        {"src": F.col("src_label"), "dst": F.col("dst_label")}
    ).select(stored_edges.columns)


def _choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid very small or very large partitions."""
    preferred_partitions = min(
        get_shuffle_partitions(spark), n_edges // MIN_EDGES_PER_TASK + 2
    )
    return max(preferred_partitions, math.ceil(n_edges / _MAX_EDGES_PER_TASK))
