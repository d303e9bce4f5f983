"""Test that rows per task stay bounded as the input grows. All bars are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from barwright import schemas
from barwright.operators.indicators import smoothed_close_and_range
from barwright.operators.landing import UsablePages
from barwright.operators.revisions import get_bars_as_of
from barwright.session import BLOCK_BARS, HOT_KEY_ROWS, SORT_ROWS, overridden
from barwright.sources.keyed_table import rewrite_settings
from barwright.sources.tables import BarTable
from tests.support import (
    assert_has_rows,
    assert_same_frames,
    make_flat_bars,
    make_df,
    random_walk,
    collect_tuples,
)


def get_max_rows_per_task(df):
    rows = collect_tuples(df.withColumn("task", spark_partition_id()))
    return max(Counter(row[-1] for row in rows).values())


@pytest.mark.parametrize("hot_key_rows", [20, 10_000])
def test_as_of_query_has_bounded_task_size_with_hot_key(spark, hot_key_rows):
    def make_landed_row(ts, load_id, close, landed_at):
        return (load_id, "AAA", "1D", None, 0, 0, ts, 1, 1, 1, close, 1, landed_at)

    hot_ts, *other_timestamps = (bar[0] for bar in make_flat_bars([1] * 1500))
    rows = [
        make_landed_row(ts, load_id, 7, "2030-01-01")
        for load_id, ts in enumerate(other_timestamps, 1000)
    ]
    rows += [
        make_landed_row(hot_ts, n, n, "2030-01-01" if n <= 300 else "2030-01-03")
        for n in range(500)
    ]
    with overridden(spark, {SORT_ROWS.name: 60, HOT_KEY_ROWS.name: hot_key_rows}):
        snapshot = get_bars_as_of(
            make_df(spark, schemas.LANDED_BARS, rows), "2030-01-02"
        )
        assert get_max_rows_per_task(snapshot) <= 120
        expected = [(hot_ts, 300, True), *((ts, 7, False) for ts in other_timestamps)]
        assert_has_rows(snapshot.select("ts", "close", "revised_later"), expected)


def test_smoothing_long_series_has_bounded_task_size(spark):
    bars = make_df(spark, schemas.BARS, make_flat_bars(random_walk(0, 2000)))
    expected = smoothed_close_and_range(bars)
    with overridden(spark, {SORT_ROWS.name: 60, BLOCK_BARS.name: 3}):
        smoothed = smoothed_close_and_range(bars)
    assert get_max_rows_per_task(smoothed) <= 150
    assert_same_frames(smoothed, expected)


@pytest.mark.parametrize(("hot_key_rows", "repeats"), [(40, 400), (10_000, 3)])
def test_load_deduplication_has_bounded_task_size(spark, hot_key_rows, repeats):
    def make_landed_row(ts, load_id, seq, close):
        return (load_id, "AAA", "1D", None, 0, seq, ts, 1, 1, 1, close, 1, "2030-01-01")

    hot_ts, *other_timestamps = (bar[0] for bar in make_flat_bars([1] * 2000))
    rows = [make_landed_row(ts, 0, seq, 7) for seq, ts in enumerate(other_timestamps)]
    rows += [
        make_landed_row(hot_ts, load_id, 0, load_id)
        for load_id in range(1, repeats + 1)
    ]
    rows += [
        make_landed_row(hot_ts, 1000, 0, None),
        make_landed_row(None, 1000, 1, 1),
        make_landed_row(None, 1000, 2, 1),
    ] * 2
    landed = make_df(spark, schemas.LANDED_BARS, rows).repartition(3)
    requests = make_df(spark, schemas.FETCH_REQUESTS, [])
    with overridden(spark, {SORT_ROWS.name: 60, HOT_KEY_ROWS.name: hot_key_rows}):
        deduplicated, rejects = UsablePages(
            landed, requests, {"1D": 1}
        ).winners_and_rejects()
    assert get_max_rows_per_task(deduplicated) <= 150
    assert_has_rows(
        deduplicated.select("ts", "close"),
        [(hot_ts, repeats), *((ts, 7) for ts in other_timestamps)],
    )
    assert_has_rows(
        rejects.select("seq", "reject_reason"),
        [(0, "null_value"), (1, "no_time"), (2, "no_time")],
    )


def test_table_create_and_upsert_have_bounded_task_size(spark, tmp_path):
    def get_max_rows_written_per_task():
        rows_by_task = Counter()
        for file in tmp_path.rglob("part-*.parquet"):
            rows_by_task[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
        return max(rows_by_task.values())

    table = BarTable(spark, tmp_path)
    bars = make_df(spark, schemas.BARS, make_flat_bars(random_walk(0, 2000)))
    corrected = bars.withColumn("volume", lit(77).cast("long"))
    original_conf = {name: spark.conf.get(name) for name in rewrite_settings(spark)}
    with overridden(spark, {SORT_ROWS.name: 100}):
        table.create(bars)
        assert get_max_rows_written_per_task() <= 200
        table.upsert(corrected)
    # A year of daily bars is stored in one file, which cannot be split across tasks.
    assert get_max_rows_written_per_task() <= 366
    assert_same_frames(table.read(), corrected)
    assert {name: spark.conf.get(name) for name in original_conf} == original_conf
