import random
from collections import defaultdict
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from lexitide import jobs
from lexitide.operators.similarity import approx_nearest_neighbors, find_top_k_similar
from tests.support import deliver, rows, split_words


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_top_k_similar_is_exact_with_frequent_features_and_duplicate_sets(
    spark, min_shared
):
    rng = random.Random(min_shared)
    sets = {
        f"i{n:03d}": {
            *rng.sample("ABCD", rng.randrange(5)),
            *(f"f{rng.randrange(90)}" for _ in range(rng.randrange(4))),
        }
        for n in range(200)
    }
    sets |= {f"copy{n}": {"A", "B", "E"} for n in range(100)}
    expected = []
    for item, features in sets.items():
        candidates = [
            other
            for other in sets
            if other != item and len(features & sets[other]) >= min_shared
        ]
        nearest = sorted(
            candidates, key=lambda other: (-jaccard(features, sets[other]), other)
        )[:3]
        expected += [
            (item, o, len(features & sets[o]), jaccard(features, sets[o]), rank)
            for rank, o in enumerate(nearest, 1)
        ]
    sets_df = spark.createDataFrame(
        [(item, f) for item in sets for f in sets[item]], "item STRING, feature STRING"
    )
    assert rows(find_top_k_similar(sets_df, 3, min_shared)) == sorted(expected)


def test_approx_nearest_words_has_exact_scores_and_high_recall(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        "",
        "...",
        "short one",
        *(f"copy{n} {next_word}" for n in range(100) for next_word in "xyz"),
    ]
    for group_id in range(80):
        vocabulary = [f"f{group_id}x{n}" for n in range(rng.choice([2, 4, 30]))] + [
            "x",
            "y",
        ]
        lines += [
            f"W{group_id}m{member}, {word}"
            for member in range(4)
            for word in vocabulary
            if rng.random() < 0.75
        ]
    profiles = defaultdict(set)
    for word, successor in (
        pair for line in lines for pair in pairwise(split_words(line))
    ):
        profiles[word].add(successor)
    profiles = {
        word: profile for word, profile in profiles.items() if len(profile) >= 3
    }
    max_similarity = {
        a: max(jaccard(profiles[a], profiles[b]) for b in profiles if a != b)
        for a in profiles
    }

    neighbors = rows(
        jobs.approx_nearest_words(spark, deliver(tmp_path, "a.txt", lines))
    )
    assert len({word for word, _, _ in neighbors}) == len(neighbors)
    assert all(
        a != b and similarity == jaccard(profiles[a], profiles[b]) >= 0.5
        for a, b, similarity in neighbors
    )
    n_within_tolerance = sum(
        similarity >= max_similarity[word] - 0.1 for word, _, similarity in neighbors
    )
    assert n_within_tolerance >= 0.95 * sum(
        similarity >= 0.5 for similarity in max_similarity.values()
    )


@pytest.mark.parametrize(
    ("n_words", "most", "pool"),
    [(3000, 12, 20), (5000, 20, 40), (30_000, 12, 20), (50_000, 20, 40)],
)
def test_approx_nearest_neighbors_maintains_recall_as_buckets_grow(
    spark, n_words, most, pool
):
    rng = random.Random(0)
    sets = [rng.sample(range(pool), rng.randint(3, most)) for _ in range(n_words)]
    arrow_table = pa.table(
        {
            "item": [item for item, features in enumerate(sets) for _ in features],
            "feature": [*chain(*sets)],
        }
    )
    similarities = {
        item: similarity
        for item, _, similarity in approx_nearest_neighbors(
            spark.createDataFrame(arrow_table)
        ).collect()
    }

    masks = np.array([sum(1 << feature for feature in features) for features in sets])
    hits = []
    for item in range(1000):
        max_similarity = np.delete(
            np.bitwise_count(masks & masks[item])
            / np.bitwise_count(masks | masks[item]),
            item,
        ).max()
        hits += (
            [similarities.get(item, 0) >= max_similarity - 0.1]
            if max_similarity >= 0.5
            else []
        )
    assert np.mean(hits) >= 0.93
