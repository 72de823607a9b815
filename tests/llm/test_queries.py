"""End-to-end query tests on sample, empty and edge-case tables. The address is fictitious."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexitide.llm import queries
from lexitide.llm.vocabularies import tokenizer_file
from tests.llm.support import with_conflicting_columns
from tests.support import rows

LEADING_COLUMNS = {
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicate_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.token_counts: "doc_id bigint, n_pre_tokens bigint, n_tokens bigint",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.near_duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.bpe_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.packed_pieces: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
}
TEXT = "1.2.3.4 é a@b.cc password=a1b2c3d4"
IDS = [None, 1, 1, 2, 2, 3]

parametrize_queries = pytest.mark.parametrize(
    "query", LEADING_COLUMNS, ids=lambda query: query.__name__
)


def write_corpus(spark, directory, docs=(), labels=(), embeddings=()) -> str:
    tables = {
        "documents": (docs, "doc_id BIGINT, text STRING, lang STRING"),
        "labels": (labels, "doc_id BIGINT, toxic INT"),
        "embeddings": (embeddings, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"),
    }
    for name, (records, schema) in tables.items():
        df = with_conflicting_columns(spark.createDataFrame(list(records), schema))
        df.coalesce(1).write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        docs=zip(
            IDS,
            ["no id", "same", "same", None, "", TEXT],
            ["en", "en", "en", "de", None, None],
        ),
        labels=zip(IDS, [1, 0, 0, 1, None, 1]),
        embeddings=zip(
            IDS, [[1.0], [1.0], [1.0], None, [], [2.0]], [1, 1, 1, 1, 1, None]
        ),
    )


@parametrize_queries
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty, query):
    result_df = query(spark, empty)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


@parametrize_queries
def test_returns_one_result_per_edge_case_row(spark, odd, query):
    assert [row[0] for row in rows(query(spark, odd))] == IDS


def test_digests_match_operator_outputs(spark, odd):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    word_tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    token_ids = word_tokenizer.encode(TEXT).ids
    assert rows(queries.bpe_digests(spark, odd))[-1] == (
        (
            3,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(word_tokenizer.decode(token_ids)),
        )
    )
    packed_ids = np.array([*byte_tokenizer.encode(TEXT).ids, 0], "<u4")
    assert rows(queries.packed_pieces(spark, odd))[-1][:5] == (
        3,
        0,
        len(packed_ids),
        zlib.crc32(packed_ids),
        len(packed_ids),
    )
    base_spans = "email:10:16,ip:0:7"
    *_, no_pii_row, pii_row = rows(queries.personal_data(spark, odd))
    assert (no_pii_row, pii_row) == (
        (2, 0, 0, 0, 0, sha256_hex(""), ""),
        (3, 1, 1, 0, 0, sha256_hex(base_spans), f"{base_spans},secret:17:34"),
    )


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    source = str(data_dir / "sf0.01")
    languages = (
        queries.document_languages(spark, source)
        .join(queries.read_corpus(spark, source), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in languages
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in languages if row.held_out])
        >= 0.98
    )

    labels_df = queries.read_corpus(spark, source, "labels")
    scores = queries.toxicity_scores(spark, source).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert (
        np.mean([row.predicted for row in scores if row.held_out and row.toxic]) >= 0.7
    )
    assert (
        np.mean([row.predicted for row in scores if row.held_out and not row.toxic])
        <= 0.03
    )
