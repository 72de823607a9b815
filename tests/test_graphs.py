"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import combinations, pairwise

import numpy as np
import pytest

from lexitide import jobs
from lexitide.operators.graph import connectivity
from lexitide.operators.graph.communities import communities
from lexitide.operators.graph.connectivity import connected_components, nearest_sources
from lexitide.operators.graph.edges import sending_along
from lexitide.operators.graph.pagerank import pagerank
from lexitide.sources.scratch import checkpoint
from tests.support import deliver, event_line, rows, split_words


@pytest.fixture
def pruning_early(monkeypatch):
    """Force edge pruning for converged nodes, even on small graphs."""
    monkeypatch.setattr(connectivity, "_FIRST_PASSES", 1)


def write_edge_exports(directory, edges, **fields):
    invalid_lines = [
        "",
        event_line("DAY", name1="A", name2="B"),
        event_line("20240109", name1="X", name2="x", **fields),
    ]
    lines = [
        event_line("20240109", name1=a.upper(), name2=b, **fields)
        for a, b in [*edges, ("lonely", "")]
    ]
    return deliver(directory, "a.tsv", lines + invalid_lines)


def generate_random_edges(seed, n_nodes, n_edges):
    rng = random.Random(seed)
    return [
        tuple(f"n{node}" for node in rng.sample(range(n_nodes), 2))
        for _ in range(n_edges)
    ]


def reference_pagerank(weights: Counter) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array([[weights[a, b] for b in nodes] for a in nodes], dtype=float)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_word_centrality_matches_stationary_distribution(spark, tmp_path):
    lines = ["a b a c", "B, a!", "c c", "x y x", "b end", "solo", ""]
    weights = Counter(pair for line in lines for pair in pairwise(split_words(line)))
    scores = dict(rows(jobs.word_centrality(spark, deliver(tmp_path, "a.txt", lines))))
    assert scores == pytest.approx(reference_pagerank(weights), rel=1e-6)


def test_actor_influence_with_hub_and_closed_cycle(spark, tmp_path, as_if_large):
    edges = [("hub", f"n{n}") for n in range(30)] + generate_random_edges(1, 30, 25)
    edges += [("n1", "c1"), ("n1", "c1"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1")]
    actual = rows(
        jobs.actor_influence(spark, write_edge_exports(tmp_path, edges), ["hub", "n"])
    )
    assert {name: score for name, score, _ in actual} == pytest.approx(
        reference_pagerank(Counter(edges)), rel=1e-6
    )
    assert [name for name, _, on_watchlist in actual if on_watchlist] == ["hub"]


def test_pagerank_raises_when_not_converged(spark):
    edges_df = spark.createDataFrame(
        [("a", "b", 1), ("b", "a", 1)], "src STRING, dst STRING, weight INT"
    )
    with pytest.raises(RuntimeError, match="converge"):
        pagerank(edges_df, max_passes=1)


def test_message_passing_survives_cache_eviction_and_restores_spark_conf(spark):
    edges_df = checkpoint(
        spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    )
    state_df = spark.range(1).toDF("node")
    conf_before = spark.conf.getAll
    with sending_along(edges_df) as send_messages:
        for _ in range(3):
            state_df = checkpoint(send_messages(state_df).select("node"))
            spark.catalog.clearCache()
    assert rows(state_df) == [(3,)]
    assert spark.conf.getAll == conf_before


def test_connected_components_of_long_chain_and_star(spark, as_if_large):
    chain = [f"c{n:03d}" for n in range(150)]
    leaves = [f"s{n:03d}" for n in range(100)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("y", "x"),
        ("x", "y"),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, [*leaves, "star"], ["x", "y"])
        for node in component
    ]
    assert (
        rows(
            connected_components(spark.createDataFrame(edges, "src STRING, dst STRING"))
        )
        == expected
    )


def test_nearest_sources_has_no_distance_limit_and_breaks_ties_by_smallest_source(
    spark, pruning_early
):
    path = ["b", *(f"p{n:02d}" for n in range(1, 14)), "a"]
    edges_df = spark.createDataFrame(
        [*pairwise(path), ("x", "y")], "src STRING, dst STRING"
    )
    sources_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("absent",)], "node STRING"
    )
    expected = [
        (node, min(n, 14 - n), "b" if n < 7 else "a") for n, node in enumerate(path)
    ]
    assert rows(nearest_sources(edges_df, sources_df)) == sorted(expected) + [
        ("x", None, None),
        ("y", None, None),
    ]


def test_core_numbers_match_peeling_algorithm(spark, tmp_path, pruning_early):
    edges = (
        generate_random_edges(2, 40, 110)
        + list(combinations("pqrstuv", 2))
        + list(pairwise(["p", *"abcdefghij"]))
    )
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    remaining = set(neighbors)
    core_number = 0
    expected = []
    while remaining:
        min_degree_node = min(
            remaining, key=lambda node: len(neighbors[node] & remaining)
        )
        core_number = max(core_number, len(neighbors[min_degree_node] & remaining))
        expected.append((min_degree_node, len(neighbors[min_degree_node]), core_number))
        remaining.remove(min_degree_node)
    deliver(
        tmp_path,
        "peaceful.tsv",
        [event_line("20240109", name1="a", name2="j", root="04")],
    )
    assert rows(
        jobs.conflict_core_actors(spark, write_edge_exports(tmp_path, edges, root="19"))
    ) == sorted(expected)


def test_recovers_planted_communities(spark, tmp_path):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abcd"] + [["x0", "x1"]]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        ("a0", "b0"),
        ("b0", "c0"),
        ("c0", "d0"),
    ]
    expected = [
        (
            name,
            clique[0],
            len(clique),
            sum(name in edge for edge in edges),
            len(clique) - 1,
        )
        for clique in cliques
        for name in clique
    ]
    assert (
        rows(jobs.actor_communities(spark, write_edge_exports(tmp_path, edges)))
        == expected
    )


def test_community_detection_raises_when_not_converged(spark):
    edges_df = spark.createDataFrame(
        generate_random_edges(3, 40, 80), "src STRING, dst STRING"
    ).selectExpr("*", "1 AS weight")
    with pytest.raises(RuntimeError, match="still gained"):
        communities(edges_df, max_passes=1)


def test_graph_job_conf_is_isolated_from_caller_session(spark, monkeypatch):
    aqe_settings = []

    @contextmanager
    def sending_along_spy(edges_df):
        with sending_along(edges_df) as send_messages:
            aqe_settings.append(
                [
                    session.conf.get("spark.sql.adaptive.enabled")
                    for session in (spark, edges_df.sparkSession)
                ]
            )
            yield send_messages

    monkeypatch.setattr(connectivity, "sending_along", sending_along_spy)
    components_df = connected_components(
        spark.range(1).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert aqe_settings == [["true", "false"]] and components_df.sparkSession is spark
