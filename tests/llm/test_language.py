"""Tests for compression-based language identification."""

import random

import pytest

from aerowake.llm.language import LanguageModel, identify_languages, learn_languages
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, random_text

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {
    "en": "etaoinshrdlcumwfgy",
    "de": "enisratdhulcgmobüä",
    "el": "αετοσνιρπκμλυηωδγχ",
}
VOCABULARIES = {
    lang: random_text(0, 500, alphabet).split() for lang, alphabet in ALPHABETS.items()
}


def random_language_text(seed, num_words, lang):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


TRAINING_ROWS = [
    (n, random_language_text(n, 80, lang), lang)
    for n, lang in enumerate([*ALPHABETS] * 60)
]


@pytest.fixture(scope="module")
def learned(spark):
    return learn_languages(
        make_documents_df(
            spark, TRAINING_ROWS + EDGE_CASE_DOCUMENTS[:12] + EDGE_CASE_DOCUMENTS[-1:]
        )
    )


def predict_languages(spark, model, texts):
    rows = [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
    return sorted(identify_languages(make_documents_df(spark, rows), model).collect())


def test_identifies_unseen_texts_case_insensitively_without_truncation(spark, learned):
    expected_langs = [*ALPHABETS] * 20
    texts = [
        random_language_text(1000 + n, 40, lang)
        for n, lang in enumerate(expected_langs)
    ]
    mixed_language_text = (
        f"{random_language_text(1, 2000, 'en')} {random_language_text(2, 30_000, 'de')}"
    )
    predictions = predict_languages(
        spark,
        learned,
        [*texts, texts[1].upper().replace(" ", "!! "), mixed_language_text],
    )
    assert [row.best_lang for row in predictions] == [*expected_langs, "de", "de"]
    assert [row.lang for row in predictions[:-1]] == [*expected_langs, "de"]


def test_rejects_low_margin_predictions(spark, learned):
    (prediction,) = predict_languages(spark, learned, [random_text(1, 50, "漢字語文")])
    assert (
        prediction.rejected
        and prediction.lang is None
        and prediction.best_lang in ALPHABETS
    )


def test_preserves_edge_case_rows_and_returns_null_for_text_without_letters(
    spark, learned
):
    assert set(learned.dictionaries) == set(ALPHABETS)
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), learned
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.margin <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.best_lang is None} == {
        900,
        901,
        902,
        910,
    }


def test_dictionaries_respect_size_limit_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, TRAINING_ROWS)
    model = learn_languages(docs, sample_documents=10, model_bytes=3000)
    assert 2000 < sum(map(len, model.dictionaries.values())) <= 3000
    assert (
        learn_languages(docs.union(docs), sample_documents=10, model_bytes=3000)
        == model
    )


def test_handles_empty_model_single_language_and_empty_input(spark, learned):
    assert predict_languages(
        spark, learn_languages(make_documents_df(spark)), ["text"]
    )[0][1:3] == (None, 0)
    assert predict_languages(spark, LanguageModel({"en": b" a"}), ["text"])[0][1:3] == (
        "en",
        1,
    )
    assert predict_languages(spark, learned, []) == []
