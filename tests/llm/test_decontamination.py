"""Tests for detecting benchmark n-grams in documents. The questions and answers are synthetic."""

import pytest

from barwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_df, records, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK = [
    (10, "Which river runs through the old town?", "The Élan"),
    (9, "through the old town at dusk", None),
    (None, "", "forty-two"),
    (4, "?!", None),
]
TEXTS = {
    1: "😀 Say, WHICH river -- runs_through the old town at noon? the Élan!",
    2: "Which river runs, and through the old; the élan, the Élans",
    3: "forty two",
    4: f"{EDGE_CASE_ROWS[-2][1]} (forty\ntwo)",
}
OPTIONS = {"fields": ("question", "answer"), "window_words": 4}


@pytest.mark.parametrize("automaton_bytes", [10**6, 70])
def test_matches_map_to_original_text_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    docs_df = documents(spark, [*TEXTS.items(), *EDGE_CASE_ROWS])
    rows = records(
        find_contamination(
            docs_df,
            make_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
            automaton_bytes=automaton_bytes,
            **OPTIONS,
        )
    )
    matches_by_id = {
        row["doc_id"]: (
            row["n_hit"],
            row["item_ids"],
            [row["text"][span["start"] : span["end"]] for span in row["spans"]],
        )
        for row in rows
    }
    assert len(rows) == len(TEXTS) + len(EDGE_CASE_ROWS)
    assert {
        doc_id: matches
        for doc_id, matches in matches_by_id.items()
        if matches != (0, [], [])
    } == {
        1: (
            10,
            ["10", "9"],
            ["WHICH river -- runs_through the old town at", "the Élan"],
        ),
        3: (2, [""], ["forty two"]),
        4: (2, [""], ["forty\ntwo"]),
    }
    word_counts = {row["doc_id"]: row["n_words"] for row in rows}
    assert [word_counts[doc_id] for doc_id in (1, 4, 9001, 9002, 9003)] == [
        13,
        70_002,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(("items", "dropped"), [(BENCHMARK, {1, 3, 4}), ([], set())])
def test_only_contaminated_rows_are_dropped(spark, items, dropped):
    docs_df = documents(spark, [*TEXTS.items(), *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items), **OPTIONS
    )
    assert collect_tuples(clean_df) == [
        row for row in collect_tuples(docs_df) if row[0] not in dropped
    ]
