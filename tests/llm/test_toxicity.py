"""Tests for the lexicon automaton, context windows and model training. All insults are synthetic test data."""

import random
from itertools import product

import pytest

from barwright.llm import lexicon
from barwright.llm.lexicon import ContextWindow, LexiconAutomaton, Term
from barwright.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import EDGE_CASE_ROWS, documents, edit_distance, generate_text
from tests.support import make_df, collect_tuples


def scores(spark, model, texts):
    scores_by_id = dict(
        collect_tuples(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("max_transitions", [10**7, 50])
def test_automaton_returns_edit_distance_to_closest_term(monkeypatch, max_transitions):
    monkeypatch.setattr(lexicon, "_MAX_TRANSITIONS", max_transitions)
    rng = random.Random(0)
    terms = [
        Term("".join(rng.choices("abc", k=length)))
        for length in (3, 4, 5, 5, 6, 8, 9, 9, 10)
    ]
    words = [
        "".join(word)
        for length in range(1, 7)
        for word in product("abc", repeat=length)
    ]
    words += [
        "".join(
            rng.choice([letter] * 9 + ["", "x", letter * 2]) for letter in t.spelling
        )
        for t in terms * 60
    ]
    automaton = LexiconAutomaton(terms)
    for batch in (words[::2], words[1::2]):
        for word, (_, matches) in zip(
            batch, automaton.scan(batch, ContextWindow()), strict=True
        ):
            distances = [
                edits
                for term in terms
                if (edits := edit_distance(word, term.spelling)) <= term.allowed_edits
            ]
            assert [match["edits"] for match in matches] == sorted(distances)[:1]


def test_automaton_matches_stems_and_obfuscated_terms_but_skips_benign_words():
    automaton = LexiconAutomaton(
        [Term("nitwit"), Term("dolt*"), Term("dolton", 0, 0), Term("outwit", 0, 0)]
    )
    text = "😀 N1TW1T, nitwitt! dolt doltish Dolton outwit"
    [(word_count, matches)] = automaton.scan([text], ContextWindow())
    assert word_count == 6
    assert [
        (text[match["start"] : match["end"]], match["edits"]) for match in matches
    ] == [
        ("N1TW1T", 0),
        ("nitwitt", 1),
        ("doltish", 0),
    ]


def test_mentions_score_below_threshold_and_direct_abuse_above(spark):
    abusive_texts = [
        "you utter nitwit",
        "what a nitwit",
        "what a nittwit",
        'he said "go". A nitwit is "here"',
    ]
    mentions = [
        'the sign read "what a nitwit" in red',
        "she never called him a nitwit",
        "> you nitwit\nPlease stop",
    ]
    targeted, plain, misspelt, between_quotes, *quoted = scores(
        spark, ToxicityModel([Term("Nitwit")]), abusive_texts + mentions
    )
    assert targeted > plain > misspelt > 0.3 > max(quoted) > 0
    assert between_quotes > 0.3


def test_fit_learns_toxic_terms_and_ignores_benign_words_in_near_duplicates(spark):
    insults = ["grobnitz", "snarfhead", "blorkish"]
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, 40)
            + " "
            + (" ".join(rng.sample(insults, 2)) if n < 60 else "grobnity"),
        )
        for n in range(400)
    ]
    rows += [(400 + n, f"pineapple grobnitz blorkish {n}") for n in range(5)]
    labels = [
        *((n, int(n < 60 or n >= 400)) for n, _ in rows),
        (9001, 1),
        (9002, 0),
        (9005, None),
        (None, 1),
        (0, 0),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs_df,
        make_df(spark, "doc_id bigint, toxic int", labels),
        sample_documents=200,
    )

    assert {term.spelling for term in model.terms if term.weight} == set(insults)
    suffixes = ["snarfhead blorkish", "you snarfhed blorkissh", "pineapple grobnity"]
    assert [
        score >= 0.3
        for score in scores(
            spark, model, [f"{generate_text(-1, 40)} {suffix}" for suffix in suffixes]
        )
    ] == [1, 1, 0]
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert non_toxic_df.count() == 340 + len(EDGE_CASE_ROWS)


def test_fit_learns_stem_from_shared_three_letter_prefix(spark):
    variants = [
        f"gox{first}{second}"
        for first, second in product("abcdefghijklmnopqrst", "aeu")
    ]
    rows = [
        (n, f"{generate_text(n, 40)} {variants[n] if n < len(variants) else ''}")
        for n in range(400)
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(n < len(variants))) for n, _ in rows],
    )
    model = fit_toxicity(documents(spark, rows), labels_df)

    assert {term.spelling for term in model.terms if term.weight} == {"gox*"}
    unseen_variant_score, clean_score = scores(
        spark, model, [f"{generate_text(-1, 40)} goxzy", generate_text(-1, 40)]
    )
    assert unseen_variant_score > 0.3 > clean_score


def test_fit_uses_only_known_terms_with_single_class_labels(spark):
    labels_df = make_df(spark, "doc_id bigint, toxic int", [(9005, 0)])
    model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS), labels_df, known_terms=[Term("nitwit")]
    )
    assert [
        score > 0 for score in scores(spark, model, ["nitwit", "hello", "", None])
    ] == [True, False, False, False]
