"""Connected components, shortest paths and k-core decomposition for undirected graphs.

Each function takes ``(src, dst)`` edges without self-loops. Direction is ignored and duplicates are allowed.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.operators.columns import symmetrize_pairs
from lexitide.operators.graph.edges import MessageSender, relabel, sending_along
from lexitide.operators.joins import Lookup, with_group_totals
from lexitide.session import in_own_session
from lexitide.sources.scratch import checkpoint, materialize, materialize_with_metrics

_STEPS_PER_PASS = 3
_FIRST_PASSES = 4
_MERGE_RADIUS = 6


@in_own_session
def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component, size)``, labelling each component with its smallest node.

    Each pass hashes the nodes with a new seed and contracts every node into the lowest-hash node within
    a few hops. This shrinks any graph by a constant factor on average, so even a long chain takes a
    logarithmic number of passes (Bögeholz, Brand and Todor, 2020).
    """
    edges, levels = _symmetrize_edges(links), []
    for seed in count():
        state = edges.selectExpr(
            "src AS node", f"xxhash64({seed}, src) AS draw", "src AS label"
        ).distinct()
        with sending_along(edges.union(state.select("node", "node"))) as send:
            for _ in range(_MERGE_RADIUS):
                state = (
                    send(state)
                    .groupBy("node")
                    .agg(F.expr("min((draw, label)) AS first"))
                    .select("node", "first.*")
                )
            levels.append(Lookup.of(state.drop("draw")))
        contracted_edges = relabel(edges, levels[-1]).filter("src != dst").distinct()
        edges, metrics = materialize_with_metrics(contracted_edges, edges=F.count("*"))
        if not metrics["edges"]:
            break

    labels = levels[0].table
    for level in levels[1:]:
        labels = level.named("label", "later").join_to(labels, ["label"], "left")
        labels = labels.select("node", F.coalesce("later", "label").alias("label"))
    components = with_group_totals(
        checkpoint(labels), ["label"], component=F.min("node"), size=F.count("*")
    )
    return components.select("node", "component", "size")


@in_own_session
def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance, source)`` with the hop count to the nearest ``node`` in ``sources``.

    Ties go to the smallest source. ``distance`` and ``source`` are null if no source is reachable.

    Uses multi-source BFS: only the frontier sends messages, and each step needs only the previous layer.
    Edges of visited nodes are pruned at doubling intervals, so long paths don't keep rescanning the full graph.
    """
    edges = _symmetrize_edges(links)
    nodes = edges.selectExpr("src AS node").distinct()
    recent_layers = checkpoint(
        nodes.join(sources, "node", "semi").selectExpr(
            "node", "0 AS distance", "node AS source"
        )
    )
    layers, frontier_depth = [recent_layers], 0
    for doublings in count():
        with sending_along(edges) as send:
            for _ in range(_FIRST_PASSES << doublings):
                recent_layers = recent_layers.filter(
                    F.col("distance") >= frontier_depth - 1
                )
                for distance in range(frontier_depth, frontier_depth + _STEPS_PER_PASS):
                    messages = send(recent_layers.filter(F.col("distance") == distance))
                    candidates = recent_layers.union(
                        messages.selectExpr("node", "distance + 1", "source")
                    ).groupBy("node")
                    recent_layers = candidates.agg(
                        F.expr("min((distance, source)) AS best")
                    ).select("node", "best.*")
                recent_layers, metrics = materialize_with_metrics(
                    recent_layers, farthest=F.max("distance")
                )
                layers.append(recent_layers.filter(F.col("distance") > frontier_depth))
                frontier_depth += _STEPS_PER_PASS
                if metrics["farthest"] != frontier_depth:
                    return nodes.join(reduce(DataFrame.union, layers), "node", "left")
        layers = [materialize(reduce(DataFrame.union, layers))]
        visited_nodes = Lookup.of(
            layers[0].filter(F.col("distance") < frontier_depth).select("node")
        )
        edges = materialize(
            visited_nodes.named("src").join_to(edges, ["src"], "anti", stored=True)
        )


@in_own_session
def core_numbers(links: DataFrame) -> DataFrame:
    """Return ``(node, degree, core)``, where ``core`` is the largest k whose k-core contains the node.

    Each node's estimate starts at its degree and is lowered to the h-index of its neighbours' estimates
    until convergence (Montresor, De Pellegrini and Miorandi, 2013).

    Each node keeps a histogram of its neighbours' estimates, so only changed nodes send messages. A decrease
    cannot affect estimates above its old value; such nodes are finalized and their edges pruned at doubling intervals.
    """
    edges = _symmetrize_edges(links)
    degrees = checkpoint(
        edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))
    )
    unknown_core = 2**63 - 1
    histograms = degrees.selectExpr(
        "node",
        f"{unknown_core} AS value",
        "degree AS n",
        "degree AS core",
        f"{unknown_core} AS before",
    )
    finalized = []
    for doublings in count():
        with sending_along(edges) as send:
            for _ in range(_FIRST_PASSES << doublings):
                for _ in range(_STEPS_PER_PASS):
                    histograms = _update_core_numbers(histograms, send)
                histograms, metrics = materialize_with_metrics(
                    histograms, highest=F.expr("max(if(before > core, before, NULL))")
                )
                if metrics["highest"] is None:
                    cores = (
                        reduce(DataFrame.union, finalized, histograms)
                        .selectExpr("node", "int(core)")
                        .distinct()
                    )
                    return degrees.join(cores, "node")
        finalized.append(histograms.filter(F.col("core") > metrics["highest"]))
        histograms = histograms.filter(F.col("core") <= metrics["highest"])
        active_nodes = Lookup.of(histograms.select("node").distinct())
        for endpoint in ("src", "dst"):
            edges = materialize(
                active_nodes.named(endpoint).join_to(
                    edges, [endpoint], "semi", stored=True
                )
            )


def _update_core_numbers(histograms: DataFrame, send: MessageSender) -> DataFrame:
    """Run one update of the core number estimates.

    In each row, ``n`` counts the neighbours with estimate ``value``; ``before`` and ``core`` are the
    node's own previous and current estimates.
    """
    changes = send(
        histograms.filter("before > core").select("node", "before", "core").distinct()
    )
    deltas = (
        changes.selectExpr("node", "stack(2, before, -1, core, 1) AS (value, n)")
        .groupBy("node", "value")
        .sum("n")
    )
    combined = (
        histograms.drop("before")
        .union(deltas.withColumn("core", F.lit(None)))
        .repartition("node")
    )
    updated_counts = combined.groupBy("node", "value").agg(
        F.sum("n").alias("n"), F.max("core").alias("core")
    )
    # Neighbours are counted per value, so a window partition has at most about sqrt(edge count) rows.
    node_window = Window.partitionBy("node")
    candidates = updated_counts.withColumn(
        "supported",
        F.least("value", F.sum("n").over(node_window.orderBy(F.desc("value")))),
    )
    core, previous_core = (
        F.max(column).over(node_window) for column in ("supported", "core")
    )
    return candidates.select(
        "node", "value", "n", core.alias("core"), previous_core.alias("before")
    ).filter("n > 0")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return checkpoint(
        symmetrize_pairs(links.select("src", "dst"), "src", "dst").distinct()
    )
