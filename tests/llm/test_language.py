"""Tests for language identification. Each synthetic language builds words from its own set of syllables."""

import random

import numpy as np
import pytest

from lexitide.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstжш" for vowel in "aeiouä"]
LANGUAGES = {f"l{i}": random.Random(i).sample(SYLLABLES, 20) for i in range(10)}


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words, LANGUAGES[language]))


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    training_records = [
        (language, generate_text(rng, language, 100))
        for language in LANGUAGES
        for _ in range(30)
    ]
    training_records += [
        ("l0", generate_text(rng, "l1", 100)),
        (None, "zzz"),
        ("l2", None),
        ("digits", "123"),
    ]
    return fit_language_filters(
        with_conflicting_columns(
            spark.createDataFrame(training_records, LABELLED_SCHEMA)
        ),
        slot_bits=16,
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(1)
    languages = list(LANGUAGES) * 10
    texts = [generate_text(rng, language, 12).upper() + "!" for language in languages]
    predictions = rows(identify_languages(create_documents_df(spark, texts), filters))
    assert sorted(filters.languages) == list(LANGUAGES)
    assert [language for _, language, _ in predictions] == languages
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_scores_long_text_without_truncation(spark, filters):
    rng = random.Random(2)
    text = f"{generate_text(rng, 'l3', 100_000)} {generate_text(rng, 'l9', 200_000)}"
    assert (
        identify_languages(create_documents_df(spark, [text]), filters)
        .first()
        .lang_pred
        == "l9"
    )


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, filters):
    noise_mask = np.random.default_rng(0).random(len(filters.slots)) < 0.85
    slots = filters.slots.copy()
    slots[noise_mask, 0] |= 1
    true_language = filters.languages[1]
    rng = random.Random(3)
    out_of_vocab_text = " ".join(
        "".join(rng.choices("cfhjqvwxyz", k=6)) for _ in range(300)
    )
    docs_df = create_documents_df(
        spark, [f"{generate_text(rng, true_language, 300)} {out_of_vocab_text}"]
    )
    saturated_filters = LanguageFilters(filters.languages, slots)
    prediction = identify_languages(docs_df, saturated_filters).first()
    assert (
        prediction.lang_pred == true_language
        and prediction.score < saturated_filters.false_positive_rates()[0]
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    predictions = rows(
        identify_languages(
            create_documents_df(spark, [None, "", " \n", "12 + 3 = 😀", "漢"]), filters
        )
    )
    assert predictions[:4] == [(doc_id, "und", 0) for doc_id in range(4)]
    assert predictions[4][1] in LANGUAGES


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = fit_language_filters(
        spark.createDataFrame([("a", "same"), ("b", "same same")], LABELLED_SCHEMA),
        slot_bits=14,
    )
    assert rows(identify_languages(create_documents_df(spark, ["same"]), filters)) == [
        (0, "b", 1)
    ]


def test_language_is_undetermined_without_training_labels(spark):
    filters = fit_language_filters(
        spark.createDataFrame([(None, "text")], LABELLED_SCHEMA)
    )
    assert rows(identify_languages(create_documents_df(spark, ["text"]), filters)) == [
        (0, "und", 0)
    ]
