import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexitide.llm import minhash
from lexitide.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]


def test_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_DOCUMENTS", 25)
    rng = random.Random(0)
    base_text, common_prefix, long_text, *chain = (
        generate_sentence(rng, n_words) for n_words in (110, 60, 3000, 60)
    )
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        replace_random_words(rng, long_text, 60),
        "One\tTWO",
        "one two",
        "É",
        "é",
    ]
    texts += [replace_random_words(rng, base_text, 2) for _ in range(80)]
    texts += [
        f"{common_prefix} {generate_sentence(rng, rng.randint(8, 40))}"
        for _ in range(80)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    rng.shuffle(texts)
    expected = brute_force_dedup(texts)
    assert 60 < sum(is_retained for *_, is_retained in expected) < len(texts) - 60
    assert rows(cluster_near_duplicates(create_documents_df(spark, texts))) == expected


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_jaccard_estimate_is_unbiased(spark, bits):
    config = MinHashConfig(bits=bits)
    rng = random.Random(bits)
    originals = [generate_sentence(rng, 200) for _ in range(100)]
    variants = [
        replace_random_words(rng, text, n_edits)
        for n_edits, text in enumerate(originals)
    ]
    a, b = (
        np.array(config.sketch(pa.array(texts))[1].to_pylist())
        for texts in (originals, variants)
    )
    mismatch_counts = config.differing_in_arrays(a, b)
    exact_jaccard = [
        len(x & y) / len(x | y)
        for x, y in zip(map(shingles, originals), map(shingles, variants))
    ]
    errors = config.estimate(mismatch_counts) - exact_jaccard
    assert (
        a.shape == (100, 4 * bits) and abs(errors.mean()) < 0.02 and errors.std() < 0.07
    )

    pairs_df = spark.createDataFrame(
        zip(range(100), a.tolist(), b.tolist()), "n INT, a ARRAY<LONG>, b ARRAY<LONG>"
    )
    assert rows(
        pairs_df.select("n", config.differing_in_columns(F.col("a"), F.col("b")))
    ) == list(enumerate(mismatch_counts))


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rng = random.Random(1)
    a, b, c, d = (generate_sentence(rng, 80) for _ in range(4))
    records = [(5, a), (5, a), (7, replace_random_words(rng, a, 1)), (None, a), (5, b)]
    records += [(None, c), (None, c), (8, d), (9, None), (10, "")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(records, "doc_id BIGINT, text STRING")
    )
    expected = [(None, c), *sorted([(5, a), (5, b)]), (8, d), (9, None), (10, "")]
    assert rows(drop_near_duplicates(docs_df)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]
