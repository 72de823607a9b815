import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitide.functions.text import words
from lexitide.operators import cooccurrence
from lexitide.operators.cooccurrence import (
    DistinctLines,
    cooccurrence_counts,
    cooccurrence_lists,
    top_cooccurring,
)
from lexitide.operators.pairs import (
    count_pairs,
    flatten_neighbors,
    skipgram_pairs,
    collect_neighbor_lists,
    rank_neighbors,
    adjacent_pairs,
    tokenize,
)
from tests.support import (
    count_cooccurrence,
    physical_plan,
    rank_pairs,
    rows,
    split_words,
)

SENTENCE = "Theseus seemed to me to resemble Romulus in many particulars."
SHORT_LINES = ["a b a c", "B, a!", "", "solo", "...", "c c", None]
MIXED_LINES = [
    f"the w{n % 7} é{n % 31} the w{n % 3} \U0001f65a" for n in range(120)
] + ["rare �", *SHORT_LINES]


def tokenize_lines(spark, lines, mode="punct"):
    return tokenize(
        spark.createDataFrame([(line,) for line in lines], "line STRING"), mode
    )


def as_counter(counts_df):
    return Counter({(word, neighbor): n for word, neighbor, n in counts_df.collect()})


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "punct",
            [
                ["dont", "stopnow"],
                ["in", "44", "bc"],
                ["“théseus”"],
                ["a", "b", "c"],
                [],
                [],
            ],
        ),
        (
            "letters",
            [["dont", "stopnow"], ["in", "bc"], ["thseus"], ["a", "b", "c"], [], []],
        ),
    ],
)
def test_tokenization_modes(spark, mode, expected):
    lines = ["Don't stop--now!", "In 44 B.C.", "“Théseus”", "a\xa0b\tc", "...", None]
    assert [
        row.tokens for row in tokenize_lines(spark, lines, mode).collect()
    ] == expected


def test_whitespace_punctuation_and_case_handling_matches_python(spark):
    # Exclude unassigned code points: Spark may use a newer Unicode version than Python.
    line = "x".join(
        char for char in map(chr, range(0x3100)) if unicodedata.category(char) != "Cn"
    )
    assert tokenize_lines(spark, [line]).first().tokens == split_words(line)


def test_unknown_tokenization_mode_raises_value_error(spark):
    with pytest.raises(ValueError, match="mode"):
        words("line", "vowels")


def test_cooccurrence_counts_for_single_sentence(spark):
    counts = as_counter(cooccurrence_counts(tokenize_lines(spark, [SENTENCE])))
    assert (counts["theseus", "to"], counts["theseus", "me"]) == (2, 1)
    assert (counts["to", "theseus"], counts["to", "to"]) == (1, 1)
    assert (len(counts), counts.total()) == (73, 81)


@pytest.mark.parametrize(
    ("max_distance", "n_pairs", "total"),
    [(1, 9, 9), (2, 17, 17), (3, 22, 24), (1000, 38, 45)],
)
def test_skipgram_counts_for_single_sentence(spark, max_distance, n_pairs, total):
    counts = as_counter(
        count_pairs(skipgram_pairs(tokenize_lines(spark, [SENTENCE]), max_distance))
    )
    assert (len(counts), counts.total()) == (n_pairs, total)


def test_ranking_handles_repeated_words_short_lines_and_ties(spark):
    tokens_df = tokenize_lines(spark, SHORT_LINES)
    assert rows(top_cooccurring(tokens_df, 2)) == [
        ("a", "a", 1, 2),
        ("a", "b", 2, 1),
        ("b", "a", 3, 1),
        ("b", "c", 1, 2),
        ("c", "a", 2, 1),
        ("c", "b", 1, 2),
    ]
    successors_df = rank_neighbors(count_pairs(adjacent_pairs(tokens_df)), 10)
    assert rows(successors_df) == [
        ("a", "b", 1, 1),
        ("a", "c", 1, 2),
        ("b", "a", 2, 1),
        ("c", "c", 1, 1),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("abcÉ.'  \t", max_size=30), max_size=12))
def test_counts_match_python_reference(spark, lines):
    tokens_df = tokenize_lines(spark, lines)
    assert as_counter(cooccurrence_counts(tokens_df)) == count_cooccurrence(lines)
    expected_skipgrams = Counter(
        pair
        for line in map(split_words, lines)
        for d in (1, 2)
        for pair in zip(line, line[d:])
    )
    assert as_counter(count_pairs(skipgram_pairs(tokens_df, 2))) == expected_skipgrams


@pytest.mark.parametrize(
    "shard_tokens", [1, 200], ids=["all shards crowded", "some shards crowded"]
)
def test_oversized_shards_use_partial_aggregation(
    spark, monkeypatch, as_if_large, configure, shard_tokens
):
    monkeypatch.setattr(cooccurrence, "MAX_SHARD_TOKENS", shard_tokens)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tokens_df = tokenize_lines(spark, MIXED_LINES)
    expected = count_cooccurrence(MIXED_LINES)
    top_df = top_cooccurring(tokens_df, 3)
    assert physical_plan(top_df).count("MapInArrow") == 2
    assert rows(top_df) == rank_pairs(expected, 3)
    assert rows(flatten_neighbors(cooccurrence_lists(tokens_df))) == rank_pairs(
        expected
    )
    assert as_counter(cooccurrence_counts(tokens_df, 5)) == {
        pair: n for pair, n in expected.items() if n >= 5
    }


@pytest.mark.parametrize(
    "shard_tokens", [3, 10**6], ids=["summed in place", "sent to all cores"]
)
def test_lines_are_deduplicated_and_counts_can_exceed_32_bits(
    spark, monkeypatch, shard_tokens
):
    monkeypatch.setattr(cooccurrence, "MAX_SHARD_TOKENS", shard_tokens)
    corpus = DistinctLines.of(tokenize_lines(spark, ["a b a"] * 1000 + ["a c"]))
    assert rows(corpus.rows) == [("a b a", 3, 1000), ("a c", 2, 1)]
    scaled_corpus = DistinctLines(
        corpus.rows.selectExpr("text", "length", "bigint(pow(copies, 4)) AS copies"), 5
    )
    assert rows(top_cooccurring(scaled_corpus, 3)) == [
        ("a", "a", 10**12, 1),
        ("a", "b", 10**12, 2),
        ("a", "c", 1, 3),
        ("b", "a", 2 * 10**12, 1),
        ("c", "a", 1, 1),
    ]


def test_very_long_line_is_counted_without_truncation(spark):
    vocabulary = [f"w{i:04d}" for i in range(3000)]
    top_rows = rows(
        top_cooccurring(
            tokenize_lines(spark, [" ".join(vocabulary + ["w2999"] * 2)]), 1
        )
    )
    assert top_rows == [(word, "w2999", 3, 1) for word in vocabulary[:-1]] + [
        ("w2999", "w2999", 2, 1)
    ]


def test_long_neighbor_lists_are_chunked(spark):
    tokens_df = tokenize_lines(spark, [f"hub w{i}" for i in range(12_000)])
    neighbor_lists_df = cooccurrence_lists(tokens_df).filter("word = 'hub'")
    chunks = rows(neighbor_lists_df)
    assert [(offset, len(neighbors)) for _, offset, neighbors in chunks] == [
        (0, 10_000),
        (10_000, 2_000),
    ]
    assert [item.neighbor for chunk in chunks for item in chunk[2]] == sorted(
        f"w{n}" for n in range(12_000)
    )
    assert rows(collect_neighbor_lists(flatten_neighbors(neighbor_lists_df))) == chunks
