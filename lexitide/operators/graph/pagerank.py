"""Weighted PageRank."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.operators.graph.edges import configure_for_iteration
from lexitide.operators.graph.flow import Flow
from lexitide.operators.joins import Lookup
from lexitide.operators.ranking import with_global_row_number
from lexitide.session import in_own_session
from lexitide.sources.scratch import checkpoint_with_metrics, materialize

_STEPS_PER_PASS = 4
_HISTORY_SIZE = 10

_log = logging.getLogger(__name__)


@in_own_session
def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-7,
    max_passes: int = 1_000,
) -> DataFrame:
    """Return ``(node, score)``, the stationary distribution of a random walk on ``(src, dst, weight)`` edges.

    With probability ``damping`` the walk follows an edge in proportion to its weight; otherwise, and
    always from a dangling node, it teleports to a random node.

    The scores are proportional to the solution of ``x = 1 + damping * (incoming contributions)``, which
    needs no global sum between steps. Each pass runs a few steps, starting from the combination of earlier
    passes that minimizes the residual (Anderson acceleration); this saves up to half of the steps.
    Iteration stops when no score's relative change in a pass exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be in [0, 1), not {damping}")
    nodes, flow = _build_transitions(materialize(edges), damping)

    # Per node, ``scores`` holds the results of recent passes, newest first, and ``changes``
    # holds their residuals. ``gram_matrix`` holds the inner products of those residuals.
    state = nodes.table.selectExpr(
        "id AS node", "array(1d) AS scores", "array(0d) AS changes"
    )
    mixing_weights, gram_matrix = [1.0], np.zeros((0, 0))
    metric_exprs = _convergence_metrics()
    for pass_number in range(1, max_passes + 1):
        start_expr = " + ".join(
            f"scores[{lag}] * {weight!r}d" for lag, weight in enumerate(mixing_weights)
        )
        start_state = state.withColumn("start", F.expr(start_expr))
        scores = flow.advance(
            start_state.selectExpr("node", "start AS score"), _STEPS_PER_PASS
        )
        with configure_for_iteration(edges.sparkSession, flow.n_blocks**2):
            state, metrics = checkpoint_with_metrics(
                _update_history(start_state, scores), **metric_exprs
            )
        _log.info(
            "pass %d changed a score by up to %s",
            pass_number,
            metrics["largest_change"],
        )
        if (metrics["largest_change"] or 0) <= tolerance:
            scores = state.select("node", F.col("scores")[0] / metrics["total"]).toDF(
                "id", "score"
            )
            return nodes.table.join(scores, "id").select("node", "score")
        gram_matrix = _update_gram_matrix(gram_matrix, metrics)
        mixing_weights = _solve_mixing_weights(gram_matrix)
    raise RuntimeError(
        f"PageRank did not converge to {tolerance} in {max_passes} passes"
    )


def _build_transitions(stored_edges: DataFrame, damping: float) -> tuple[Lookup, Flow]:
    """Return a lookup of sequential node IDs and the damped transition matrix over those IDs."""
    endpoints = stored_edges.selectExpr(
        "stack(2, src, weight, dst, null) AS (node, weight)"
    )
    indexed_nodes = with_global_row_number(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")), ["node"], "id"
    )
    nodes = Lookup.of(indexed_nodes.withColumn("id", F.col("id") - 1))
    edges = nodes.named("src", "outgoing", "src_id").join_to(
        stored_edges, ["src"], stored=True
    )
    edges = edges.select(
        "src_id", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("share")
    )
    transitions = (
        nodes.named("dst", "unused", "dst_id")
        .join_to(edges, ["dst"])
        .select("src_id", "dst_id", "share")
    )
    return nodes, Flow.of(
        transitions.toDF("src", "dst", "share"),
        indexed_nodes.count(),
        stored_edges.count(),
    )


def _update_history(start_state: DataFrame, scores: DataFrame) -> DataFrame:
    """Prepend a pass's result to each node's history. A union, unlike a join, can be checkpointed in a loop."""
    return (
        start_state.unionByName(scores, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr(
                f"slice(array(max(score)) || max(scores), 1, {_HISTORY_SIZE}) AS scores"
            ),
            F.expr(
                f"slice(array(max(score) - max(start)) || max(changes), 1, {_HISTORY_SIZE}) AS changes"
            ),
        )
    )


def _convergence_metrics() -> dict[str, Column]:
    return {
        "total": F.expr("sum(scores[0])"),
        "largest_change": F.expr("max(abs(changes[0]) / greatest(scores[0], 1))"),
        **{
            f"product_{lag}": F.expr(f"sum(changes[0] * get(changes, {lag}))")
            for lag in range(_HISTORY_SIZE)
        },
    }


def _update_gram_matrix(
    gram_matrix: np.ndarray, metrics: Mapping[str, float]
) -> np.ndarray:
    """Insert the latest pass's inner products as the first row and column, truncating to ``_HISTORY_SIZE``."""
    updated = np.pad(gram_matrix, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
    updated[0] = updated[:, 0] = [
        metrics[f"product_{lag}"] for lag in range(len(updated))
    ]
    return updated


def _solve_mixing_weights(gram_matrix: np.ndarray) -> Sequence[float]:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
