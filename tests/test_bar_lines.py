"""Tests for bar file parsing. All malformed lines are synthetic test data."""

import pytest

from barwright import schemas
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.sources.bar_lines import (
    deduplicate_parsed_bars,
    parse_lines,
    filter_unparsed_lines,
)
from tests.support import assert_has_rows, make_df, collect_tuples

JSON_VALUE_FIELDS = '"open":1,"high":2,"low":0.5,"close":1.000005,"volume":-7.9'
VALID_LINES = {
    "csv": [
        "2025-03-31,1,2,0.5,1.000005,-7.9",
        "2025-03-31 02:00:00+02:00,001,2.0,0.5,1.0000149999999999999999999999999999999999999,-7",
        "2025-03-30 19:00:00-05:00,1,2,0.5,1.00001,-7.99999999999999999999",
    ],
    "json": [
        f'{{"date":"2025-03-31",{JSON_VALUE_FIELDS}}}',
        f' {{ "note" : [1, {{"open": "x"}}], {JSON_VALUE_FIELDS}, "date" : "2025-03-31 02:00:00+02:00" }} ',
        '{"date":"2025-03-31","open":1e0,"high":0.2E1,"low":5e-1,"close":1.00001,"volume":-0.75e1}',
        f'{{"date":"2025-03-31","open":1{"0" * 50}e-50,"high":2,"low":0.5,"close":1.000014{"9" * 50},"volume":-7}}',
        f'{{"a \\" 1, ":2,"date":"2025-03-31",{JSON_VALUE_FIELDS}{"9" * 2000}}}',
    ],
}
INVALID_DATES = [
    *[
        "2025-02-30",
        "31.03.2025",
        "2025-3-31",
        "2025-03-31 09:00:00",
        "2025-03-31T09:00:00+02:00",
    ],
    *[
        "2025-03-31 24:00:00+00:00",
        "2025-03-31 09:00:60+00:00",
        "2025-03-31 09:00:00Z",
        "0000-01-01",
    ],
]
INVALID_LINES = {
    "csv": [
        *[
            None,
            "",
            "date,open,high,low,close,volume",
            "﻿2025-03-31,1,2,3,4,5",
            "2025-03-31,1,2,3,4",
        ],
        *(
            f"2025-03-31,1,2,3,4,{volume}"
            for volume in [
                "5,6",
                "5 ",
                "5\n",
                "+5",
                "5.",
                ".5",
                "1e3",
                '"5"',
                "NaN",
                "",
            ]
        ),
        *(f"2025-03-31,1,2,3,4,{volume}" for volume in ["1234567890123", "٥"]),
        *(f"{day},1,2,3,4,5" for day in INVALID_DATES),
    ],
    "json": [
        *[
            None,
            "",
            "null",
            "{}",
            VALID_LINES["json"][0][:-1],
            VALID_LINES["json"][0].upper(),
            VALID_LINES["json"][0].replace('"', "'"),
        ],
        *(
            template.format(VALID_LINES["json"][0])
            for template in ["{0}{0}", "{0},{0}", "[{0}]", "{0} junk", "{0}]", "﻿{0}"]
        ),
        *(
            VALID_LINES["json"][0].replace("-7.9", volume)
            for volume in ['"7"', "null", "NaN", "true", "[7]", "1e12", "07", "7,"]
        ),
        *(f'{{"date":"{day}",{JSON_VALUE_FIELDS}}}' for day in INVALID_DATES),
        f'{{"date":20250331,{JSON_VALUE_FIELDS}}}',
        *(
            f'{{"date":"2025-03-31",{JSON_VALUE_FIELDS}{suffix}}}'
            for suffix in [",1:2", "e999999999999", ',"x":1.', ',"x":-']
        ),
    ],
}


def parse_texts(spark, file_format, texts):
    rows = [
        (1, line_no, "AAA", "1D", file_format, text)
        for line_no, text in enumerate(texts, 1)
    ]
    return parse_lines(make_df(spark, schemas.LANDED_LINES, rows), file_format)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_equivalent_representations_parse_to_same_bar(spark, file_format):
    bars_df = parse_texts(spark, file_format, VALID_LINES[file_format]).select("bar.*")
    assert_has_rows(
        bars_df,
        [("2025-03-31", 1, 2, 0.5, 1.00001, -7)] * len(VALID_LINES[file_format]),
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_rejects_malformed_lines_without_dropping_valid_bars(spark, file_format):
    parsed_df = parse_texts(
        spark, file_format, [VALID_LINES[file_format][0], *INVALID_LINES[file_format]]
    )
    assert_has_rows(
        filter_unparsed_lines(parsed_df).select("line_no", "line"),
        list(enumerate(INVALID_LINES[file_format], 2)),
    )
    assert collect_tuples(deduplicate_parsed_bars(parsed_df), "volume") == [(-7,)]


def test_parses_json_numbers_without_floating_point_precision_loss(spark):
    prices = '"open":9.8765432109876543e11,"high":1.00001499999999999999e0,"low":1e-999999999999,"close":-5e-6'
    parsed_df = parse_texts(
        spark,
        "json",
        [f'{{"date":"2025-03-31",{prices},"volume":7.99999999999999999e0}}'],
    )
    assert_has_rows(
        parsed_df.select("bar.*"),
        [("2025-03-31", "987654321098.76543", "1.00001", 0, "-0.00001", 7)],
    )


def test_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError, match="Unknown bar file format"):
        parse_texts(spark, "xml", [])
