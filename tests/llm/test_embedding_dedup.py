import numpy as np
import pytest

from lexitide.llm import embedding_dedup
from lexitide.llm.embedding_dedup import CrossPolytopeConfig, cluster_embeddings
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("dimensions", [1, 5, 64])
def test_rotations_preserve_inner_products(dimensions):
    vectors = np.random.default_rng(0).normal(size=(6, dimensions))
    rotated = CrossPolytopeConfig().rotate(vectors)[:, 3, 1]
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-3)


def test_multiprobe_lsh_has_high_recall_at_similarity_threshold():
    a, other = l2_normalize(np.random.default_rng(1).normal(size=(2, 2000, 64)))
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * l2_normalize(
        other - a * (a * other).sum(axis=1, keepdims=True)
    )
    keys_a, keys_b = map(CrossPolytopeConfig().buckets, (a, b))
    collisions = (keys_a == keys_b[..., :1]) | (keys_b == keys_a[..., :1])
    assert (
        collisions[..., 0].any(axis=1).mean()
        < 0.97
        < 0.999
        <= collisions.any(axis=(1, 2)).mean()
    )


def test_neighbor_counts_and_components_match_brute_force(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_TILE_VECTORS", 30)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(2)
    borderline = (
        rng.normal(size=(20, 1, 48)) + 0.28 * rng.normal(size=(20, 12, 48))
    ).reshape(-1, 48)
    dense_cluster = rng.normal(size=48) + 0.05 * rng.normal(size=(150, 48))
    vectors = np.concatenate(
        [borderline, dense_cluster, borderline[:40], 3 * dense_cluster[:5]]
    )
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert rows(cluster_embeddings(embeddings_df)) == [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in component_ids
    ]


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    records = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (i, [1.0, 2.0], None) for i in (12, 13)
    ]
    records += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    records += [
        (30, [1.0, 2.0, 0.0], 1),
        (31, [-1.0, -2.0], 1),
        (32, [5.0], 1),
        (33, [7.0], 1),
    ]
    expected = [(None, 3, 20, False), *((i, 0, i, True) for i in range(14))]
    expected += [(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)]
    expected += [
        (30, 0, 30, True),
        (31, 0, 31, True),
        (32, 1, 32, True),
        (33, 1, 32, False),
    ]
    assert (
        rows(
            cluster_embeddings(
                with_conflicting_columns(spark.createDataFrame(records, SCHEMA))
            )
        )
        == expected
    )
