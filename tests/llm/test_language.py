"""Tests for language identification, using synthetic languages."""

import random
from string import ascii_lowercase

import pytest

from barwright.llm.language import BloomFilterConfig, fit_language_filters
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_tuples


def generate_language_text(language, seed, num_words):
    rng = random.Random(language)
    return generate_text(
        seed,
        num_words,
        ["".join(rng.sample(ascii_lowercase + "äжλ", 2)) for _ in range(12)],
    )


def ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    grams = [
        word[i : i + n]
        for word in padded
        for n in BloomFilterConfig().orders
        for i in range(len(word) - n + 1)
    ]
    return [gram for gram in grams if gram != " "]


def test_scores_match_exact_sets_with_more_than_eight_languages(spark):
    train_rows = [
        (i, generate_language_text(f"l{i}", i, 300), f"l{i}") for i in range(11)
    ]
    test_rows = [
        (100 + i, generate_language_text(f"l{i}", -i - 1, 30).upper(), "wrong")
        for i in range(11)
    ]
    test_rows.append((120, generate_language_text("l9", "long", 30_000), None))
    model = fit_language_filters(
        documents(spark, [*train_rows, (50, "unlabelled"), (51, None, "l0")]),
        min_share=0,
    )

    edge_cases = [*EDGE_CASE_ROWS, (9010, "12 + 3 = 15 ́")]
    rows = collect_tuples(
        model.predict(documents(spark, test_rows + edge_cases)),
        "doc_id",
        "lang_pred",
        "score",
    )
    predictions = {doc_id: result for doc_id, *result in rows}
    vocabularies = {lang: set(ngrams(text)) for _, text, lang in train_rows}
    for doc_id, text, _ in test_rows:
        grams = ngrams(text)
        score, lang = max(
            (sum(gram in vocabularies[lang] for gram in grams) / len(grams), lang)
            for lang in vocabularies
        )
        assert predictions[doc_id] == [lang, pytest.approx(score, abs=1e-4)]
    assert len(rows) == len(test_rows) + len(edge_cases)
    assert {
        doc_id for doc_id, result in predictions.items() if result == ["und", 0]
    } == {9001, 9002, 9003, 9010}


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(spark):
    large_vocab_text = generate_text(
        0, 1000, [a + b for a in "бвгдзклмнп" for b in "аеиоу"]
    )
    train_df = documents(
        spark,
        [
            (1, large_vocab_text, "crowded"),
            (2, generate_language_text("sparse", 0, 30), "sparse"),
        ],
    )
    model = fit_language_filters(train_df, shape=BloomFilterConfig(slot_bits=12))
    assert model.false_positive_rates()[0] > 0.8
    test_df = documents(
        spark, [(i, generate_language_text("sparse", i, 200)) for i in range(1, 9)]
    )
    assert set(collect_tuples(model.predict(test_df), "lang_pred")) == {("sparse",)}


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert collect_tuples(
        fit_language_filters(docs_df).predict(docs_df), "lang_pred", "score"
    ) == [("und", 0)]
