"""Tests for the number of edit distance comparisons in line deduplication. All lines are synthetic."""

import random

import pytest

from lexitide.llm import line_dedup
from lexitide.llm.gram_bands import compute_ngram_minhash
from lexitide.sources.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_sentence,
)


def test_comparison_count_is_linear_in_duplicate_group_size(spark, monkeypatch):
    pair_counts = []
    original_confirm = line_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_confirm", confirm_spy)
    rng = random.Random(0)
    original = generate_sentence(rng, 100)
    lines = [original, *(replace_random_words(rng, original, 2) for _ in range(29))]
    assert (
        line_dedup.dedup_lines(create_documents_df(spark, lines))
        .filter("n_removed = 1")
        .count()
        == 29
    )
    assert sum(pair_counts) <= 3 * len(lines)


def test_comparisons_span_multiple_partitions_even_for_small_inputs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    originals = [generate_sentence(rng, 40) for _ in range(20)]
    lines_df = create_documents_df(
        spark, originals + [replace_random_words(rng, line, 1) for line in originals]
    ).toDF("node", "line")
    pairs_df = spark.range(20).selectExpr("id AS src", "id + 20 AS dst")
    partition_ids = (
        line_dedup._confirm(pairs_df, lines_df, line_dedup.FuzzyDedupConfig())
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 20 and len(set(partition_ids)) > 1


def test_near_misses_in_large_buckets_are_not_emitted_as_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = line_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_confirm", confirm_spy)
    monkeypatch.setattr(line_dedup, "_SMALL_BUCKET_LINES", 1)
    rng = random.Random(2)
    common_prefix = generate_sentence(rng, 32)
    near_misses = [
        f"{common_prefix} {''.join(chr(0x4E00 + rng.randrange(5000)) for _ in range(50))}"
        for _ in range(200)
    ]
    lines = near_misses + [line[:-5] for line in near_misses[:3]]
    modified_df = line_dedup.dedup_lines(create_documents_df(spark, lines)).filter(
        "n_removed = 1"
    )
    assert sorted(row.doc_id for row in modified_df.collect()) == [200, 201, 202]
    assert sum(pair_counts) <= 10 * len(lines)


def test_tiled_comparison_finds_all_edges_between_groups_in_overlapping_pools(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TILE_CHARS", 1000)
    rng = random.Random(3)
    original = generate_sentence(rng, 30).lower()[:-1]
    texts_df = create_documents_df(
        spark,
        [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(60)],
    ).toDF("node", "text")
    assignments = [
        (pool, node, max(node // 2, 10))
        for node in range(60)
        for pool in rng.sample(range(5), 2)
    ]
    assignments = spark.createDataFrame(
        assignments, "pool BIGINT, node BIGINT, group BIGINT"
    )
    pools_df = materialize(
        assignments.join(
            compute_ngram_minhash(texts_df).select("node", "sketch"), "node"
        )
    )
    edges = line_dedup._find_links_in_pools(
        pools_df, texts_df.toDF("node", "line"), line_dedup.FuzzyDedupConfig()
    ).collect()

    members_df = assignments.join(texts_df, "node").select("pool", "group", "text")
    pairs_df = (
        members_df.toDF("pool", "src", "a")
        .join(members_df.toDF("pool", "dst", "b"), "pool")
        .filter("src < dst")
    )
    matches_df = pairs_df.filter(
        "levenshtein(a, b) <= greatest(length(a), length(b)) DIV 10"
    ).select("src", "dst")
    expected = set(map(tuple, matches_df.collect()))
    assert (
        20 < len(expected) < 150 and {tuple(sorted(edge)) for edge in edges} == expected
    )


@pytest.mark.parametrize(
    "one_task_lines, expected", [(42, [0, 41]), (41, list(range(42)))]
)
def test_prunes_lines_without_candidate_match_from_large_bucket(
    spark, monkeypatch, one_task_lines, expected
):
    monkeypatch.setattr(
        line_dedup, "_ONE_TASK_BUCKET_LINES", one_task_lines, raising=False
    )
    rng = random.Random(4)
    words = generate_sentence(rng, 100).split()
    # Permutations of the same words share every block of the SimHash fingerprint.
    reordered = [" ".join(rng.sample(words, len(words))) for _ in range(41)]
    lines_df = create_documents_df(spark, [*reordered, reordered[0].upper()]).toDF(
        "node", "line"
    )
    large_bucket_df = line_dedup._find_candidates(
        lines_df, 100, line_dedup.FuzzyDedupConfig()
    ).filter("other IS NULL")
    assert sorted(row.node for row in large_bucket_df.collect()) == expected
