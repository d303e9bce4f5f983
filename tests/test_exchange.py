"""Tests for data import and export: label exports, SQL and databases."""

import pytest

from barwright import schemas
from barwright.sources.labels_csv import export_labels, read_labels
from barwright.sources.sql import run_sql
from tests.support import assert_has_rows, make_df, collect_tuples

BARS = [
    (
        "1969-12-31 23:59:59.999999",
        "AAA",
        "1H",
        -9_999_999_999_999.9,
        None,
        0.00001,
        0,
        2**63 - 1,
    ),
    ("2025-03-30 01:30", "AAA", "1H", 1, 2, 3, 4, None),
    ("2025-03-30 01:30", "AAA ", "1H", 1, 2, 3, 4, 5),
    ("2025-03-30 01:30", "AAA", "1h", 1, 2, 3, 4, 6),
    ("2025-03-30 02:30", "x' OR '1'='1", "", 1, 2, 3, 4, 7),
]


def test_export_overwrites_previous_export_and_preserves_arbitrary_text(
    spark, tmp_path
):
    schema = "label_id bigint, note string"
    notes = [
        None,
        "",
        " ",
        '""',
        "null",
        "\\",
        "a,b",
        "#x",
        "x\r\ny\rz\n",
        "﻿",
        "\x00",
        "形 📉",
        "long " * 9_000,
    ]
    assert (
        export_labels(make_df(spark, schema, [(99, "old")]), tmp_path / "labels") == 1
    )
    assert export_labels(
        make_df(spark, schema, list(enumerate(notes))), tmp_path / "labels"
    ) == len(notes)
    assert_has_rows(
        read_labels(spark, tmp_path / "labels", schema), list(enumerate(notes))
    )
    assert all(
        file.read_bytes().startswith(b"label_id,note\n")
        for file in (tmp_path / "labels").glob("*.csv")
    )


def test_export_writes_nothing_for_empty_input(spark, tmp_path):
    assert (
        export_labels(make_df(spark, schemas.SETUP_LABELS, []), tmp_path / "labels")
        == 0
    )
    assert not (tmp_path / "labels").exists()


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep")
    with pytest.raises(FileExistsError, match="notes"):
        export_labels(make_df(spark, schemas.SETUP_LABELS, [(1,)]), tmp_path)
    assert (tmp_path / "notes.csv").read_text() == "keep"


@pytest.mark.parametrize(
    ("marker", "parameters"),
    [("?", ["x' OR '1'='1"]), (":name", {"name": "x' OR '1'='1"})],
)
def test_parameter_binding_prevents_sql_injection(spark, marker, parameters):
    bars_df = make_df(spark, schemas.BARS, BARS)
    assert collect_tuples(
        run_sql(
            spark,
            f"SELECT volume FROM ohlc WHERE symbol = {marker}",
            parameters,
            ohlc=bars_df,
        )
    ) == [(7,)]


def test_run_sql_leaves_session_temp_views_unchanged(spark):
    session = spark.newSession()
    session.range(3).createTempView("ohlc")
    count_df = run_sql(
        session,
        "SELECT count(*) FROM ohlc",
        ohlc=session.range(5),
        vwap=session.range(1),
    )
    assert count_df.first()[0] == 5
    assert session.table("ohlc").count() == 3
    assert not session.catalog.tableExists("vwap")
