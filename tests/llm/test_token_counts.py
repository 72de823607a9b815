import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lexitide.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    UnigramModel,
    count_tokens,
)
from lexitide.llm.vocabularies import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_sentence,
)
from tests.support import rows

VOCABULARY = tokenizer_file("piece_bpe_32k.model")


def viterbi_count(
    word: str,
    piece_scores: dict[str, float],
    unknown_score: float,
    byte_fallback: bool = True,
) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 16, 0), end)
            if word[start:end] in piece_scores
        ]
        candidates = [
            (best[start][0] + piece_scores[word[start:end]], best[start][1] + 1)
            for start in starts
        ]
        if word[end - 1] not in piece_scores:
            candidates.append(
                (
                    best[-1][0] + unknown_score,
                    best[-1][1] + (len(word[end - 1].encode()) if byte_fallback else 1),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def test_segmentation_is_optimal_not_greedy():
    model = UnigramModel.of(
        {"a": -3, "b": -3, "c": -3, "d": -3, "abc": -20, "ab": -1, "cd": -1, "da": -6}
    )
    assert model.count(pa.array(["abcd", "abc", "", "ab", "da", "aé"])).tolist() == [
        2,
        2,
        0,
        1,
        1,
        3,
    ]


@pytest.mark.parametrize("seed", range(10))
def test_batch_counts_match_per_word_viterbi_with_shared_prefixes_and_ties(seed):
    rng = random.Random(seed)
    piece_scores = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))): -rng.randint(1, 4)
        for _ in range(25)
    }
    words = ["".join(rng.choices("aabbé😀", k=rng.randrange(12))) for _ in range(300)]
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
    byte_fallback = bool(seed % 2)
    expected = [
        viterbi_count(word, piece_scores, unknown_score, byte_fallback)
        for word in words
    ]
    assert (
        UnigramModel.of(piece_scores, byte_fallback).count(pa.array(words)).tolist()
        == expected
    )


def test_document_token_counts_match_python_reference(spark):
    rng = random.Random(0)
    tokenizer = SentencePieceProcessor(model_file=str(VOCABULARY))
    piece_scores = {
        tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
        for piece_id in range(259, tokenizer.vocab_size())
    }
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 10_000),
        "".join(generate_words(rng, 1000)),
    ]
    words_by_doc = [text.split(" ") if text else [] for text in texts]
    expected_counts = [
        sum(
            viterbi_count(WORD_START + word, piece_scores, unknown_score)
            for word in words
        )
        for words in words_by_doc
    ]
    actual = rows(
        count_tokens(create_documents_df(spark, texts), UnigramModel.read(VOCABULARY))
    )
    assert actual == list(
        zip(range(len(texts)), map(len, words_by_doc), expected_counts)
    )


def test_ranked_model_approximates_sentencepiece_token_count():
    text = generate_sentence(random.Random(1), 2000)
    estimated_counts = UnigramModel.read(VOCABULARY, ranked=True).count(
        pa.array(WORD_START + word for word in text.split())
    )
    exact_count = len(SentencePieceProcessor(model_file=str(VOCABULARY)).encode(text))
    assert estimated_counts.sum() == pytest.approx(exact_count, rel=0.05)
