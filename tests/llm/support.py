"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two   words \t\r\n\v\f end  ",
    "it's 1234 O'CLOCK!!! don't\x00stop",
    "ΟΔΟΣ İstanbul é ǅ ß ́x",
    "no\xa0break  \xa0wide　 line  next\x85 sep\x1c end",
    "漢字かな交じり文。 \U0001f600\U0001f600 ﻿mark é  é",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
]
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "node group key row others kept score spans ids lines positions document place part n_words component_id "
    "clean_text new_text readable sketch bucket tile start length a.b"
).split()


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with two partitions. IDs are sequential from 0 unless ``ids`` is given."""
    records = list(enumerate(texts) if ids is None else zip(ids, texts))
    return spark.createDataFrame(records, "doc_id BIGINT, text STRING").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = ()
) -> list[str]:
    syllables = syllables or [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words)).capitalize() + "."


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_words(rng, 1)[0]
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
