"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.identifiers import mentions
from barwright.llm.personal_data import find_personal_data
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_df, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    digits = extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é😀٣0",
    "a@b",
    ".org",
    "1.2",
    "255",
    "256",
    "+49 30",
    "5550",
    "4111 1111 1111 1111",
]


def expected_spans(text):
    """Return the validated spans matched by the reference regexes, ordered by rule and start offset."""
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    actual = [
        (mention["kind"], mention["start"], mention["end"])
        for mention in mentions(text)
        if mention["kind"]
    ]
    assert sorted(actual) == sorted(expected_spans(text))


def test_scans_long_repetitive_text_without_truncation():
    repetitive_text = " ; ".join(
        fragment * 200_000 for fragment in ("a", "7", "1 ", "a-", "+", "@a")
    )
    assert [
        mention["kind"]
        for mention in mentions(f"{repetitive_text} ; {'0' * 5000}1.2.3.4")
        if mention["kind"]
    ] == ["ip"]


def test_bootstrapping_finds_unseen_identifiers_over_multiple_iterations(spark):
    local_numbers = [f"030 555 01{number:02}" for number in range(12)]
    texts = [
        *(f"Please call +49 30 5550 {1000 + number} today" for number in range(30)),
        *(f"Please call {number} soon" for number in local_numbers),
        *(f"Our fax: {number}" for number in local_numbers),
        *(f"Badge number EMP{number:04}" for number in range(9)),
        *(f"Invoice 555{number:05} is due" for number in range(9)),
        *["Dial +49 30 5550 9999"] * 20,
        "Dial 77712345",
        "😀 Our fax: 089/5550199, or write to ann@example.org",
    ]
    seeds_df = make_df(
        spark,
        "value string, kind string",
        [(f"emp{number:04}", "badge") for number in range(8)],
    )
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    result = find_personal_data(docs_df, seeds_df)

    redacted_df = result.redacted()
    assert redacted_df.dtypes == docs_df.dtypes
    rows = collect_tuples(redacted_df, "doc_id", "text")
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert {row[:2] for row in EDGE_CASE_ROWS} < set(rows)
    assert {
        text
        for doc_id, text in rows
        if doc_id in range(len(texts)) and "Invoice 555" not in text
    } == {
        *[
            "Please call [PHONE] today",
            "Please call [PHONE] soon",
            "Our fax: [PHONE]",
            "Badge number [BADGE]",
        ],
        *["Dial [PHONE]", "Dial 77712345", "😀 Our fax: [PHONE], or write to [EMAIL]"],
    }
    last_doc_spans = dict(collect_tuples(result.spans()))[len(texts) - 1]
    assert [
        (span["kind"], span["start"], span["end"], span["proven"])
        for span in last_doc_spans
    ] == [
        ("email", 36, 51, True),
        ("phone", 11, 22, False),
    ]
    assert ("fax <number>", "phone") in collect_tuples(
        result.patterns, "pattern", "kind"
    )
