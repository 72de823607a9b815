"""Tests for the exact edit distance check. All texts and edits are synthetic."""

import random
import time

from pyspark.sql import functions as F

from lexitide.llm import edit_distance
from lexitide.llm.line_dedup import FuzzyDedupConfig
from tests.llm.support import generate_sentence


def test_within_distance_matches_levenshtein_with_common_prefix_and_suffix(spark):
    rng = random.Random(0)

    def generate_text(length_limit: int) -> str:
        return "".join(rng.choices("aaab é漢\U00010428", k=rng.randrange(length_limit)))

    pairs = [
        ("", ""),
        ("", "a"),
        ("aaaa", "aa"),
        ("abab", "ab"),
        ("é", "è"),
        ("é", "©"),
        ("same", "same"),
    ]
    for length_limit in (3, 10, 300) * 100:
        prefix = generate_text(length_limit)
        suffix = generate_text(length_limit)
        pairs.append(
            (
                prefix + generate_text(length_limit) + suffix,
                prefix + generate_text(length_limit) + suffix,
            )
        )
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING").withColumn(
        "exact", F.levenshtein("a", "b")
    )
    cases_df = pairs_df.withColumn(
        "most", F.expr("explode(sequence(greatest(exact - 1, 0), exact + 1))")
    )
    results = cases_df.withColumn(
        "verdict", edit_distance.within_distance(cases_df.a, cases_df.b, cases_df.most)
    ).collect()
    assert [row.verdict for row in results] == [
        row.exact <= row.most for row in results
    ]


def test_long_common_prefix_and_suffix_avoid_quadratic_time(spark):
    line = generate_sentence(random.Random(1), 50_000)[:300_000]
    # Both variants delete 10% of the line; the second also substitutes the character after the deletion.
    variants = [line[:200_000] + line[230_000:], line[:200_000] + "7" + line[230_001:]]
    pairs_df = spark.createDataFrame(
        [(line, variant) for variant in variants], "a STRING, b STRING"
    )
    start_time = time.monotonic()
    assert [
        row[0]
        for row in pairs_df.select(
            FuzzyDedupConfig().links(pairs_df.a, pairs_df.b)
        ).collect()
    ] == [True, False]
    assert time.monotonic() - start_time < 20


def test_low_threshold_avoids_quadratic_time_without_common_prefix_or_suffix(spark):
    line = generate_sentence(random.Random(2), 50_000)[:250_000]
    pairs_df = spark.createDataFrame(
        [(f"é {line}", f"{line} 漢", threshold) for threshold in (3, 4)],
        "a STRING, b STRING, most INT",
    )
    start_time = time.monotonic()
    results = pairs_df.select(
        edit_distance.within_distance(pairs_df.a, pairs_df.b, pairs_df.most)
    ).collect()
    assert [row[0] for row in results] == [False, True]
    assert time.monotonic() - start_time < 20
