"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.operators.columns import symmetrize_pairs
from lexitide.operators.graph.edges import MessageSender, relabel, sending_along
from lexitide.operators.joins import Lookup, with_group_totals
from lexitide.session import in_own_session
from lexitide.sources.scratch import checkpoint, materialize, materialize_with_metrics

_log = logging.getLogger(__name__)


@in_own_session
def communities(
    links: DataFrame, min_gain: float = 0.005, max_passes: int = 1_000
) -> DataFrame:
    """Return ``(node, community)`` for undirected ``(src, dst, weight)`` edges without self-loops.

    At each level, repeated sweeps move nodes to the neighbouring community with the highest modularity
    gain; the communities then become the nodes of the next level. Sweeps and levels both stop once the
    gain drops below ``min_gain``, and a level that reduces modularity is discarded. Raises
    ``RuntimeError`` if either has not converged after ``max_passes``.
    """
    edges, totals = materialize_with_metrics(
        _sum_edge_weights(symmetrize_pairs(links, "src", "dst")), weight=F.sum("weight")
    )
    degrees = _compute_degrees(edges)
    assignments = degrees.table.select("node", F.col("node").alias("community"))
    if not totals["weight"]:
        return assignments
    modularity = _compute_modularity(degrees.table, totals["weight"])
    for level in range(max_passes):
        edges_with_degree = (
            degrees.named("dst", "own_degree", "loop")
            .join_to(edges, ["dst"])
            .drop("loop")
        )
        # Add zero-weight self-loops so that each node's current community is always a candidate.
        candidate_edges = edges_with_degree.filter("src != dst").unionByName(
            degrees.table.selectExpr(
                "node AS src", "node AS dst", "0 AS weight", "degree AS own_degree"
            )
        )
        state = degrees.table.select("node", "degree", F.col("node").alias("community"))
        with sending_along(checkpoint(candidate_edges)) as send:
            state = _sweep_until_converged(
                state, send, totals["weight"], min_gain, max_passes
            )

        community_lookup = Lookup.of(state.select("node", "community"))
        edges = materialize(_sum_edge_weights(relabel(edges, community_lookup)))
        degrees = _compute_degrees(edges)
        gain = _compute_modularity(degrees.table, totals["weight"]) - modularity
        _log.info("level %d reached a modularity of %.4f", level, modularity + gain)
        if gain > 0:
            assignments = community_lookup.named("community", "merged").join_to(
                assignments, ["community"]
            )
            assignments = assignments.select("node", F.col("merged").alias("community"))
            modularity += gain
        if gain < min_gain:
            return assignments
    raise RuntimeError(
        f"communities still gained {min_gain} or more after {max_passes} levels"
    )


def _sweep_until_converged(
    state: DataFrame,
    send: MessageSender,
    total_weight: int,
    min_gain: float,
    max_sweeps: int,
) -> DataFrame:
    """Run sweeps until the potential gain of blocked moves, or the gain over two sweeps, is below ``min_gain``."""
    modularity_history = []
    for sweep in range(max_sweeps):
        next_state, metrics = materialize_with_metrics(
            _move_nodes(state, send, total_weight, sweep),
            before=F.sum("home_gain"),
            forgone=F.sum("forgone_gain"),
        )
        state = next_state.select(state.columns)
        # This is the modularity at the start of the sweep, up to an additive constant.
        modularity_history.append(metrics["before"] / total_weight)
        if (
            2 * metrics["forgone"] / total_weight < min_gain
            or sweep >= 2
            and modularity_history[-1] - modularity_history[-3] < min_gain
        ):
            return state
    raise RuntimeError(
        f"communities still gained {min_gain} or more after {max_sweeps} sweeps"
    )


def _move_nodes(
    state: DataFrame, send: MessageSender, total_weight: int, sweep: int
) -> DataFrame:
    """Run one local-move sweep over ``(node, degree, community)`` rows.

    Nodes may leave only half of the communities, selected by hash; the next sweep uses the other
    half. Moves between two selected communities are allowed in one direction only, which prevents
    two nodes from swapping communities.
    """
    messages = send(with_group_totals(state, ["community"], volume=F.sum("degree")))
    candidates = messages.groupBy("node", "own_degree", "community", "volume").agg(
        F.sum("weight").alias("weight"),
        F.bool_or(F.col("src") == F.col("node")).alias("is_home"),
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("is_home"), F.col("own_degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("own_degree") * (volume_without_node / total_weight)
    community_hash = F.xxhash64(F.lit(sweep // 2), "community")
    can_leave = F.pmod(community_hash, F.lit(2)) == sweep % 2
    candidate = F.struct(
        gain.alias("gain"),
        "is_home",
        community_hash.alias("draw"),
        can_leave.alias("is_open"),
        "community",
    )
    best_candidates = candidates.groupBy(
        "node", F.col("own_degree").alias("degree")
    ).agg(
        F.max(candidate).alias("best"),
        F.max(F.when(F.col("is_home"), candidate)).alias("home"),
    )
    should_move = F.expr("home.is_open AND (NOT best.is_open OR best.draw < home.draw)")
    return best_candidates.select(
        "node",
        "degree",
        F.when(should_move, F.col("best.community"))
        .otherwise(F.col("home.community"))
        .alias("community"),
        F.col("home.gain").alias("home_gain"),
        F.when(should_move, 0)
        .otherwise(F.expr("best.gain - home.gain"))
        .alias("forgone_gain"),
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_degrees(edges: DataFrame) -> Lookup:
    self_loop_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    return Lookup.of(
        edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree"), self_loop_weight.alias("loop")
        )
    )


def _compute_modularity(degrees: DataFrame, total_weight: int) -> float:
    """Compute the graph's modularity, treating each node as its own community."""
    return degrees.agg(
        F.sum(F.col("loop") / total_weight - (F.col("degree") / total_weight) ** 2)
    ).first()[0]
