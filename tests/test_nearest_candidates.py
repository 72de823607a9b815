"""Tests for candidate generation and pruning in nearest-neighbor search."""

import random

from lexitide.operators import similarity
from tests.support import rows


def create_feature_sets_df(spark, sets):
    return spark.createDataFrame(
        [(item, f"f{n}") for item in sets for n in sets[item]],
        "item STRING, feature STRING",
    )


def test_similarity_bound_prunes_large_dissimilar_sets(spark):
    sets_df = create_feature_sets_df(
        spark, {"a": range(1000), "near": range(300, 1300), "far": range(800, 1800)}
    )
    pairs = [("a", 1000, other, 1000, 0.97) for other in ("near", "far")]
    pairs = spark.createDataFrame(
        pairs, "item STRING, size BIGINT, other STRING, other_size BIGINT, bound DOUBLE"
    )
    bounds = dict(
        rows(
            similarity._tighten_similarity_bound(sets_df, pairs).select(
                "other", "bound"
            )
        )
    )
    assert 200 / 1800 <= bounds["far"] < 0.5 and bounds["near"] >= 700 / 1300


def test_oversized_and_regular_buckets_yield_same_candidate_pairs(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    buckets_df = similarity._assign_lsh_buckets(
        create_feature_sets_df(
            spark, {f"i{n}": rng.sample(range(9), 4) for n in range(40)}
        ),
        1,
    )
    expected_pairs = set(rows(similarity._generate_candidate_pairs(buckets_df)))
    monkeypatch.setattr(similarity, "_MEMBERS_PER_WINDOW", 3)
    assert (
        expected_pairs
        and set(rows(similarity._generate_candidate_pairs(buckets_df)))
        == expected_pairs
    )
