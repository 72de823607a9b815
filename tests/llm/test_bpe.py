import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from lexitide.llm.arrays import WordCache
from lexitide.llm.bpe import Merges, decode_ids, encode_texts
from lexitide.llm.vocabularies import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_sentence,
)
from tests.support import rows

VOCABULARY = tokenizer_file("word_bpe_49k.json")


def test_encode_and_decode_match_tokenizers_library(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 20_000),
        "".join(generate_words(rng, 20_000)),
    ]
    texts += [
        char * length + suffix
        for char in "a!.😂"
        for length in (2, 3, 63, 64, 65, 1001)
        for suffix in ("", "b")
    ]
    texts += [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=80)) for _ in range(300)
    ]
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected_ids)
    ]
    encoded_df = encode_texts(
        create_documents_df(spark, texts), VOCABULARY, with_decoded=True
    )
    assert rows(encoded_df) == expected
    assert rows(decode_ids(encoded_df, VOCABULARY)) == [
        (doc_id, decoded) for doc_id, _, decoded in expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_batched_merges_match_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    for _ in range(30):
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) <= 5:
            vocab[left + right] = len(vocab)
            merges.append([left, right])
    words = [rng.choices("aaab", k=rng.randint(1, 60)) for _ in range(30)]
    symbols, word_indices = np.array(
        [
            (vocab[char], word_index)
            for word_index, word in enumerate(words)
            for char in word
        ]
    ).T
    for word in words:
        while candidates := [
            (merges.index(word[i : i + 2]), i)
            for i in range(len(word))
            if word[i : i + 2] in merges
        ]:
            i = min(candidates)[1]
            word[i : i + 2] = ["".join(word[i : i + 2])]
    expected = [
        (vocab[token], word_index)
        for word_index, word in enumerate(words)
        for token in word
    ]
    assert list(zip(*Merges.of(merges, vocab).apply(symbols, word_indices))) == expected


def test_decode_skips_null_and_invalid_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [0, None, -1, 10**6, 1])],
        "doc_id LONG, ids ARRAY<INT>",
    )
    assert rows(decode_ids(encoded_df, VOCABULARY)) == [(0, ""), (1, ""), (2, '! "')]


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="word ends"):
        encode_texts(
            create_documents_df(spark, []), tokenizer_file("byte_bpe_50k.json")
        )
    with pytest.raises(ValueError, match="later merge"):
        Merges.of([["ab", "a"], ["a", "b"]], {"a": 0, "b": 1, "ab": 2, "aba": 3})


def test_word_cache_computes_repeated_word_once_and_stays_correct_after_eviction():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=200)
    for size in range(1, 40):
        assert cache(pa.array(["the", "x" * size])).to_pylist() == [3, size]
    assert cache_misses.count("the") == 1
