"""Queries that run each operator over the full tables in a source folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.llm.bpe import encode_texts
from lexitide.llm.embedding_dedup import cluster_embeddings
from lexitide.llm.language import fit_language_filters, identify_languages
from lexitide.llm.line_dedup import dedup_lines
from lexitide.llm.minhash import cluster_near_duplicates
from lexitide.llm.packing import pack_documents
from lexitide.llm.pii import BASE_RECOGNIZERS, detect_pii
from lexitide.llm.quality import assess_quality
from lexitide.llm.token_counts import UnigramModel, count_tokens
from lexitide.llm.toxicity import fit_toxicity, score_toxicity
from lexitide.llm.vocabularies import tokenizer_file
from lexitide.sources.files import Folder
from lexitide.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
_MIN_BYTES_PER_CORE = 4 << 20


def read_corpus(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read all columns of a table, repartitioning it if it is too small for the scan to use every core."""
    folder = Folder(spark, source)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(folder.path(f"{name}.parquet"))
    return (
        df.repartition(n_cores)
        if folder.size(f"{name}.parquet") < n_cores * _MIN_BYTES_PER_CORE
        else df
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus(spark, source))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of the two thirds that are not ``held_out``."""
    docs = read_corpus(spark, source)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, source, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
        "worst_word",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus(spark, source))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's links and cluster, linking same-label pairs with cosine similarity of at least 0.93."""
    return cluster_embeddings(read_corpus(spark, source, "embeddings"))


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and unigram tokens, using a 32,000-piece vocabulary."""
    model = UnigramModel.read(
        tokenizer_file("piece_bpe_32k.model", tokenizers), ranked=True
    )
    return count_tokens(read_corpus(spark, source), model)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule, and keep flag."""
    return assess_quality(read_corpus(spark, source)).drop("clean_text")


def bpe_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizers)
    return encode_texts(
        read_corpus(spark, source), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the three quarters that are not ``held_out``."""
    docs = read_corpus(spark, source)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_manifest` on all documents."""
    return build_packing_manifest(read_corpus(spark, source), tokenizers)


def build_packing_manifest(
    docs: DataFrame, tokenizers: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json", tokenizers), length=1024, separator=0
    )
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*columns, "ids") if with_ids else pieces.select(*columns)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP, card and phone spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_corpus(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
