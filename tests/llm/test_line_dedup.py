import random
import re
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from lexitide.llm import line_dedup
from lexitide.llm.edit_distance import anchored_distance
from lexitide.llm.line_dedup import FuzzyDedupConfig, dedup_lines, drop_duplicate_lines
from lexitide.llm.simhash import simhash
from lexitide.sources import scratch
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def normal_form(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def levenshtein_distance(a: str, b: str) -> int:
    return duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchall()[0][0]


def is_near_duplicate(a: str, b: str) -> bool:
    max_edits = max(len(a), len(b)) // 10
    return abs(len(a) - len(b)) <= max_edits and levenshtein_distance(a, b) <= max_edits


def reference_simhashes(spark, lines: list[str]) -> list[list[int]]:
    """Compute each line's SimHash by bitwise majority vote over Spark's hashes of its distinct words."""
    word_sets = [set(normal_form(line).split()) for line in lines]
    vocabulary_df = spark.createDataFrame(
        [(word,) for word in set().union(*word_sets)], "word STRING"
    )
    hashes_df = vocabulary_df.selectExpr(
        "word", "transform(sequence(0, 3), n -> xxhash64(n, xxhash64(word)))"
    )
    hashes_by_word = dict(hashes_df.collect())

    def bitwise_majority(hashes: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(60)
            if 2 * sum(word_hash >> bit & 1 for word_hash in hashes) > len(hashes)
        )

    return [
        [
            bitwise_majority([hashes_by_word[word][i] for word in words])
            for i in range(4)
        ]
        for words in word_sets
    ]


@pytest.mark.parametrize("max_words", [1023, 2**30 - 1])
def test_simhash_packed_counters_match_bitwise_majority(spark, max_words):
    rng = random.Random(0)
    lines = [
        generate_sentence(rng, n_words) for n_words in (1, 2, 30, 31, 32, 63, 1023)
    ]
    tokenized_df = create_documents_df(spark, map(normal_form, lines)).selectExpr(
        "doc_id AS node", "split(text, ' ') AS words"
    )
    actual = rows(simhash(tokenized_df, max_words, n_longs=4))
    assert actual == list(enumerate(map(tuple, reference_simhashes(spark, lines))))


def test_edit_distance_fast_paths_match_reference(spark):
    rng = random.Random(1)
    pairs = [("abcdefghij", "abcdefghix"), ("abcdefghi", "abcdefghx")]
    for _ in range(200):
        words = normal_form(generate_sentence(rng, 12)).split()
        position = rng.randrange(13)
        edited_words = (
            words[:position]
            + rng.choice([[], ["a"], ["abcdefg"]])
            + words[position + rng.randrange(2) :]
        )
        pairs.append(
            (
                " ".join(words),
                replace_random_words(rng, " ".join(edited_words), rng.randrange(2)),
            )
        )
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    result_df = pairs_df.select("*", FuzzyDedupConfig().links(pairs_df.a, pairs_df.b))
    assert rows(result_df) == sorted(
        (*pair, is_near_duplicate(*pair)) for pair in pairs
    )


def test_anchored_distance_is_upper_bound_and_tight_for_near_duplicates(spark):
    rng, pairs = random.Random(3), []
    for _ in range(60):
        words = generate_sentence(rng, 250).split()
        edited_words = list(words)
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + rng.randrange(4)] = generate_sentence(
                rng, rng.choice([1, 2, 20])
            ).split()
        pairs.append((" ".join(words), " ".join(edited_words)))
    unrelated_pairs = [
        tuple("".join(rng.choices(["a" * 20, "b"], k=rng.randrange(40))) for _ in "ab")
        for _ in range(200)
    ]
    long_line = generate_sentence(rng, 50_000)
    all_pairs = [
        *pairs,
        *unrelated_pairs,
        (long_line, f"é{long_line[:90_000]}é{long_line[90_000:-1]}"),
    ]
    pairs_df = spark.createDataFrame(all_pairs, "a STRING, b STRING")
    *bounds, long_line_bound = (
        row[0]
        for row in pairs_df.select(
            anchored_distance(pairs_df.a, pairs_df.b, F.lit(5000))
        ).collect()
    )
    exact_distances = [levenshtein_distance(*pair) for pair in all_pairs[:-1]]
    assert all(bound >= distance for bound, distance in zip(bounds, exact_distances))
    assert sum(bounds[:60]) <= 1.15 * sum(exact_distances[:60]) and long_line_bound == 3


def inject_typos(text: str, positions: Iterable[int]) -> str:
    """Simulate typos by replacing the character at each of ``positions`` with a digit."""
    typo_positions = set(positions)
    return "".join("7" if i in typo_positions else char for i, char in enumerate(text))


@pytest.mark.parametrize("n_chars", [1000, 1010, 6400])
def test_long_lines_fall_back_to_exact_distance_when_both_bounds_exceed_threshold(
    spark, n_chars
):
    line = normal_form(generate_sentence(random.Random(5), 1200))[:n_chars]
    # Delete every tenth character so that no anchor matches.
    variant = "".join(char for i, char in enumerate(line) if i % 10 != 5)
    pairs = [(line, variant), (line, inject_typos(variant, [0]))]
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    actual = [
        row[0]
        for row in pairs_df.select(
            FuzzyDedupConfig().links(pairs_df.a, pairs_df.b)
        ).collect()
    ]
    assert actual == [is_near_duplicate(*pair) for pair in pairs] == [True, False]


def test_detects_near_duplicates_at_threshold_regardless_of_edit_positions(spark):
    rng, pairs = random.Random(4), []
    for n_words in (3, 5, 10, 20, 50, 110) * 20:
        lines = [normal_form(generate_sentence(rng, n_words)) for _ in range(5)]
        max_edits = [len(line) // 10 for line in lines]
        variants = [
            replace_random_words(rng, lines[0], max(n_words // 10, 1)),
            inject_typos(lines[1], rng.sample(range(len(lines[1])), max_edits[1])),
            inject_typos(lines[2], range(9, len(lines[2]), 10)),
            lines[3][max_edits[3] :].strip(),
            inject_typos(lines[4], rng.sample(range(len(lines[4])), max_edits[4] + 1)),
        ]
        pairs += zip(lines, variants)
    expected = {doc_id for doc_id, pair in enumerate(pairs) if is_near_duplicate(*pair)}
    modified_df = dedup_lines(create_documents_df(spark, map("\n".join, pairs))).where(
        "n_removed > 0"
    )
    actual = {row.doc_id for row in modified_df.collect()}
    assert len(expected) > 400 and actual <= expected
    assert len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize("small_bucket_lines", [1, 32])
def test_dedup_lines_matches_brute_force(
    spark, as_if_large, monkeypatch, small_bucket_lines
):
    monkeypatch.setattr(line_dedup, "_SMALL_BUCKET_LINES", small_bucket_lines)
    monkeypatch.setattr(line_dedup, "_LINES_PER_PASS", 60)
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 7)
    rng = random.Random(2)
    original = generate_sentence(rng, 60)
    long_line = generate_sentence(rng, 1200)
    chain = [generate_sentence(rng, 60)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 1))
    # Reordering the words gives a line with the same SimHash fingerprint that is not a near-duplicate.
    reordered = " ".join(reversed(original.split()))
    lines = [
        replace_random_words(rng, line, rng.randint(0, 3))
        for line in (original, reordered)
        for _ in range(30)
    ]
    lines += [
        *chain,
        long_line,
        replace_random_words(rng, long_line, 9),
        *(generate_sentence(rng, 9) for _ in range(27)),
    ]
    lines += ["Sign up, Now!", "sign  up now", "SIGN UP NOW\r", "", "---"] * 4
    rng.shuffle(lines)

    normalized_lines = list(map(normal_form, lines))

    def is_duplicate_pair(a: int, b: int) -> bool:
        return normalized_lines[a] and is_near_duplicate(
            normalized_lines[a], normalized_lines[b]
        )

    line_ids = range(len(lines))
    component_ids = reference_connected_components(
        line_ids,
        (pair for pair in combinations(line_ids, 2) if is_duplicate_pair(*pair)),
    )
    line_ids_by_doc = [line_ids[start : start + 5] for start in line_ids[::5]]
    retained_by_doc = [
        [lines[i] for i in doc_line_ids if component_ids[i] == i]
        for doc_line_ids in line_ids_by_doc
    ]
    assert sum(map(len, retained_by_doc)) < len(set(normalized_lines)) - 40
    deduped_df = dedup_lines(
        create_documents_df(
            spark,
            [
                "\n".join(lines[i] for i in doc_line_ids)
                for doc_line_ids in line_ids_by_doc
            ],
        )
    )
    assert rows(deduped_df) == [
        (doc_id, "\n".join(doc_lines), 5, 5 - len(doc_lines))
        for doc_id, doc_lines in enumerate(retained_by_doc)
    ]


def test_drop_duplicate_lines_removes_emptied_documents_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_store = scratch._store_and_measure

    def store_spy(method, df, aggregates):
        plans.append(physical_plan(df))
        return original_store(method, df, aggregates)

    monkeypatch.setattr(scratch, "_store_and_measure", store_spy)
    records = [
        (None, "a"),
        (1, "A!\nb\nb"),
        (1, "A!\nb\nb"),
        (2, "b\n\n--"),
        (3, None),
        (4, ""),
        (5, "--"),
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(
            spark.createDataFrame(records, "doc_id BIGINT, text STRING")
        )
    )
    expected = [(None, "a"), (1, "b"), (1, "b"), (3, None), (4, ""), (5, "--")]
    assert rows(deduped_df) == [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join([*plans, physical_plan(deduped_df)])
    )
