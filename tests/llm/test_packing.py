import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexitide.llm.packing import assemble_sequences, pack_documents
from lexitide.llm.vocabularies import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_sentence
from tests.support import rows

VOCABULARY = tokenizer_file("byte_bpe_50k.json")


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_chunks_fill_sequences_contiguously_and_reconstruct_every_document(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_sentence(rng, 30_000)]
    texts += [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=rng.randrange(90)))
        for _ in range(400)
    ]
    chunks = pack_documents(
        create_documents_df(spark, texts).repartition(3), VOCABULARY, length=64
    ).collect()

    position, tokens_by_doc = 0, defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 64)
        assert 0 < chunk.length == len(unpack_token_ids(chunk.ids)) <= 64 - chunk.offset
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
        position += chunk.length
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)


@pytest.mark.parametrize(("n_docs", "last_size"), [(3, 1), (4, 4), (5, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_docs, last_size
):
    chunks_df = pack_documents(
        create_documents_df(spark, ["a b"] * n_docs), VOCABULARY, length=8, separator=7
    )
    first, last = rows(assemble_sequences(chunks_df, length=8, padding=9))
    token_ids = [*Tokenizer.from_file(str(VOCABULARY)).encode("a b").ids, 7] * n_docs
    assert unpack_token_ids(first[2] + last[2]) == (token_ids + [9])[: 8 + last_size]
    assert (first[1], last[1]) == (8, len(token_ids) - 8)
    assert first[3] == [(0, 0, 0, 3), (3, 1, 0, 3), (6, 2, 0, 2)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            create_documents_df(spark, []), tokenizer_file("word_bpe_49k.json")
        )
