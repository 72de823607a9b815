"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns and keep ``n_chars`` in sync with the text. The cheap quality filter runs first to reduce shuffle
volume. PII is redacted after deduplication so that placeholder tags cannot create false duplicates.

The first stage drops null and empty texts. Every stage still accepts them, as well as null or duplicate ids,
arbitrarily named extra columns and empty tables; see each operator for how these are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexitide.llm.line_dedup import drop_duplicate_lines
from lexitide.llm.minhash import drop_near_duplicates
from lexitide.llm.pii import redact_pii
from lexitide.llm.quality import filter_by_quality
from lexitide.llm.queries import build_packing_manifest, read_corpus
from lexitide.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents left with no words."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their token ids."""
    return build_packing_manifest(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, stage, spark, docs, sf_dir)
    return docs
