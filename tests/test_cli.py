"""End-to-end CLI tests, from loading an empty store to generating reports."""

import pyarrow.parquet as pq
import pytest

from barwright import schemas
from barwright.cli import main
from barwright.queries import all_queries
from tests.awkward_tables import write_tables
from tests.support import assert_has_rows, write_table

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return main([str(argument) for argument in arguments])


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    store_dir = tmp_path / "store"
    landing_dir = write_tables(
        tmp_path / "landing",
        instruments=[
            ("IDX", "index", "IDX", "X", "EUR", None, "FUT"),
            ("FUT", "future"),
        ],
        load_plan=[("1m", "1 min", 60, 30, 3, 1), ("1H", "1 hour", 3600, 1461, 1, 1)],
        landed_bars=[
            (
                1,
                "IDX",
                "1H",
                None,
                0,
                0,
                "2025-04-01 10:00",
                5,
                8,
                4,
                6,
                0,
                "2025-04-02",
            ),
            (
                2,
                "FUT",
                "1m",
                "202506",
                0,
                0,
                "2025-04-01 10:00",
                7,
                7,
                7,
                7,
                1,
                "2025-04-02",
            ),
        ],
        landed_lines=[(1, 1, "IDX", "1D", "csv", "2025-04-01,5,3,4,6,0")],
        bar_updates=[(1, "FUT", "2025-04-01 10:01", 9, 9, 9, 9, 1, "2025-04-02")],
    )
    commands = [
        ("load-history", store_dir, landing_dir, "--journal", tmp_path / "journal"),
        (
            "load-futures",
            store_dir,
            landing_dir,
            "--as-of",
            "2025-04-02",
            "--symbol",
            "FUT",
        ),
        ("load-files", store_dir, landing_dir, "--format", "csv"),
        ("backfill-vwap", store_dir, "--pair", "IDX=FUT"),
        ("apply-updates", store_dir, landing_dir),
        (
            "resample",
            store_dir,
            "--source",
            "1m",
            "--target",
            "30m",
            "--width",
            "30 minutes",
        ),
        ("compact", store_dir),
        (
            "load-all",
            store_dir,
            landing_dir,
            "--as-of",
            "2025-04-02",
            "--output",
            tmp_path / "coverage",
        ),
        (
            "quality",
            store_dir,
            "--as-of",
            "2025-04-02",
            "--work-dir",
            tmp_path / "details",
        ),
        ("overview", store_dir, "--symbol", "IDX", "--as-of", "2025-04-02"),
        (
            "sql",
            store_dir,
            "SELECT max(vwap) FROM vwap WHERE symbol = :symbol",
            "--param",
            "symbol=IDX",
        ),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)

    assert_has_rows(
        spark.read.parquet(str(tmp_path / "coverage")).select(
            *schemas.SERIES_KEY, "bar_count"
        ),
        [
            ("FUT", "1m", 2),
            ("FUT", "30m", 1),
            ("IDX", "1D", 1),
            ("IDX", "1H", 1),
            ("IDX", "3H", 1),
        ],
    )
    assert pq.read_table(next(tmp_path.glob("details/*/invalid_bars"))).num_rows == 1
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("invalid_count", "|recent", "|8.00000"))


def test_lists_queries_and_runs_query_by_name(awkward_dir, tmp_path, capsys):
    assert run("list") == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(all_queries())
    assert (
        run(
            "query",
            "recent_bars",
            awkward_dir,
            "--as-of",
            "2030-01-01",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 0


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "nonsense", "in"], "no query 'nonsense'"),
        (["query", "null_counts", "in", "--as-of", "2025-01-01"], "takes no as_of"),
        (["backfill-vwap", "store"], "either --pair or"),
        (["stream", "basis", "in", "job"], "needs --instruments-in"),
        (["load-all", "store", "absent"], "no landing folder absent"),
        (["query", "null_counts", "absent"], "Path does not exist"),
        (["overview", "absent"], "No table has been created"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    assert run(*arguments) == 1
    assert complaint in capsys.readouterr().err
