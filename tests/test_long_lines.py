"""Tests for top-k word co-occurrence on long synthetic lines."""

import random

import pytest

from lexitide.operators import cooccurrence
from lexitide.operators.pairs import tokenize
from tests.support import count_cooccurrence, rank_pairs, rows


def get_top_three_cooccurring(spark, lines):
    tokens_df = tokenize(
        spark.createDataFrame([(line,) for line in lines], "line STRING")
    )
    return rows(cooccurrence.top_cooccurring(tokens_df, 3))


def test_skips_pair_shuffle_when_frequent_words_fill_top_k(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "MAX_SHARD_TOKENS", 1000)
    monkeypatch.setattr(
        cooccurrence, "_sum_in_place", lambda *_: pytest.fail("all pairs were summed")
    )
    lines = [
        "the of and " * 6 + " ".join(f"w{line_no}x{n}" for n in range(60))
        for line_no in range(30)
    ]
    assert get_top_three_cooccurring(spark, lines) == rank_pairs(
        count_cooccurrence(lines), 3
    )


def test_top_k_includes_rare_neighbors_with_higher_or_tied_counts(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(cooccurrence, "MAX_SHARD_TOKENS", 1000)
    monkeypatch.setattr(cooccurrence, "_COMMON_WORDS", 5)
    monkeypatch.setattr(cooccurrence, "_MAX_BITMAP_LONGS", 5)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    words = [f"é{n}" for n in range(300)]
    lines = [
        " ".join(rng.choices(words, [1 / (n + 1) for n in range(300)], k=70))
        for _ in range(30)
    ]
    lines += [lines[0]] * 300 + [
        "é0 é1 é2 a b",
        "é0 é0 é1 é2 c c c d",
        "x y",
        "é0 é1",
        "solo",
        None,
    ]
    assert get_top_three_cooccurring(spark, lines) == rank_pairs(
        count_cooccurrence(lines), 3
    )
