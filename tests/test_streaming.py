"""Test streaming jobs across micro-batches and restarts, and with out-of-order messages."""

import json
import uuid
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, input_file_name

from barwright import schemas
from barwright.functions.clock import TradingHours, to_instant
from barwright.queries import get_equivalent_sql, live
from barwright.session import TABLE_SHARDS, overridden
from barwright.sources import keyed_table
from barwright.sources.keyed_table import KeyedTable
from barwright.streaming import events, views
from barwright.streaming.ingest import LandedIngest
from barwright.streaming.job import read_file_stream, replay
from tests.awkward_tables import SCHEMAS
from tests.support import (
    assert_has_rows,
    assert_matches_sql,
    list_data_files,
    remove_last_commit,
    make_df,
    read_records,
    collect_tuples,
    write_table,
)


def make_bar_update(update_id, time_of_day, high=10, volume=1, symbol="AAA", delay=0):
    """Build a bar update at the given UTC time on 1 April 2025. Hours outside 0-23 roll over to other days."""
    hours, minutes = map(int, time_of_day.split(":"))
    ts = to_instant("2025-04-01") + timedelta(hours=hours, minutes=minutes)
    return (
        update_id,
        symbol,
        ts,
        10,
        high,
        10,
        10,
        volume,
        ts + timedelta(seconds=delay),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an input batch, processes it with a new job instance and returns the output."""

    def run_batch(job_type, rows, schema=schemas.BAR_UPDATES, **options):
        write_table(tmp_path / "inbox" / f"{uuid.uuid4().hex}.parquet", schema, rows)
        job = job_type(spark, tmp_path / "job", **options)
        job.catch_up(read_file_stream(spark, tmp_path / "inbox", schema))
        return job.result()

    return run_batch


@pytest.mark.parametrize(
    ("job_type", "query", "table"),
    [
        (LandedIngest, live.stream_ingest_landed, "landed_bars"),
        (views.LiveCandles, live.stream_resample, "bar_updates"),
        (views.LiveSessionVwap, live.stream_session_vwap, "bar_updates"),
        (views.FeedCoverage, live.stream_feed_coverage, "bar_updates"),
        (views.LiveLargestMoves, live.stream_largest_moves, "bar_updates"),
        (views.ActivityRuns, live.stream_activity_runs, "bar_updates"),
        (events.QualityAlerts, live.stream_quality_alerts, "bar_updates"),
    ],
)
def test_result_is_unaffected_by_out_of_order_input_and_batch_retry(
    deliver, awkward_dir, tmp_path, job_type, query, table
):
    rows = read_records(awkward_dir, table)
    deliver(job_type, rows[::2], SCHEMAS[table])
    remove_last_commit(tmp_path / "job")
    assert_matches_sql(
        deliver(job_type, rows[1::2], SCHEMAS[table]),
        get_equivalent_sql(query),
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("job_type", "table"),
    [(LandedIngest, "landed_bars"), (views.LiveCandles, "bar_updates")],
)
def test_empty_batch_produces_no_output(deliver, job_type, table):
    assert deliver(job_type, [], SCHEMAS[table]).isEmpty()


def test_correction_can_lower_candle_high(deliver):
    initial = deliver(
        views.LiveCandles,
        [make_bar_update(2, "09:00", high=99), make_bar_update(3, "09:29", high=12)],
    )
    assert collect_tuples(initial, "high") == [(99,)]
    updated = deliver(
        views.LiveCandles,
        [make_bar_update(4, "09:00", high=11), make_bar_update(1, "09:29", high=50)],
    )
    assert collect_tuples(updated, "high", "source_bars") == [(12, 2)]


def test_zero_volume_correction_removes_session(deliver):
    assert collect_tuples(
        deliver(views.LiveSessionVwap, [make_bar_update(1, "09:00", high=13)]), "vwap"
    ) == [(11,)]
    assert deliver(
        views.LiveSessionVwap, [make_bar_update(2, "09:00", volume=0)]
    ).isEmpty()


def test_session_spanning_two_utc_dates_is_fully_recomputed(deliver):
    hours = TradingHours("America/Chicago")
    deliver(views.LiveSessionVwap, [make_bar_update(1, "15:00", high=13)], hours=hours)
    session = deliver(
        views.LiveSessionVwap, [make_bar_update(2, "28:59", high=19)], hours=hours
    )
    assert_has_rows(
        session.select("session_date", "bar_count", "vwap"), [("2025-04-01", 2, 12)]
    )


def test_largest_moves_are_reranked_when_correction_narrows_range(deliver):
    updates = [
        make_bar_update(1, "09:00", high=11),
        make_bar_update(2, "33:00", high=12),
        make_bar_update(3, "33:01", high=13),
    ]
    assert_has_rows(
        deliver(views.LiveLargestMoves, updates, count=2).select("move_rank", "high"),
        [(1, 13), (2, 12)],
    )
    reranked = deliver(views.LiveLargestMoves, [make_bar_update(4, "33:01")], count=2)
    assert_has_rows(reranked.select("move_rank", "high"), [(1, 12), (2, 11)])


def test_late_bar_merges_activity_runs_across_midnight(deliver):
    assert (
        deliver(
            views.ActivityRuns,
            [make_bar_update(1, "23:45"), make_bar_update(2, "24:05")],
        ).count()
        == 2
    )
    merged = deliver(views.ActivityRuns, [make_bar_update(3, "23:55")])
    assert_has_rows(merged, [("AAA", "2025-04-01 23:45", "2025-04-02 00:05", 3)])


def test_stream_join_matches_across_batches_and_evicts_expired_state(
    spark, deliver, tmp_path
):
    pairs = make_df(spark, "symbol string, volume_symbol string", [("AAA", "FUT")])
    assert deliver(
        events.IndexFuturePairs, [make_bar_update(1, "09:00")] * 2, pairs=pairs
    ).isEmpty()
    futures = [
        make_bar_update(2, "09:00", symbol="FUT", delay=300),
        make_bar_update(3, "09:00", symbol="FUT", delay=300.000001),
    ]
    joined = deliver(
        events.IndexFuturePairs,
        [make_bar_update(1, "09:00"), *futures, make_bar_update(4, "12:00")],
        pairs=pairs,
    )
    assert collect_tuples(joined, "index_update_id", "future_update_id") == [(1, 2)]

    write_table(
        tmp_path / "inbox" / "last.parquet",
        schemas.BAR_UPDATES,
        [make_bar_update(5, "12:01")],
    )
    stream = read_file_stream(spark, tmp_path / "inbox", schemas.BAR_UPDATES)
    query = events.IndexFuturePairs(spark, tmp_path / "job", pairs).start(
        stream, availableNow=True
    )
    query.awaitTermination()
    [join_state] = [
        op
        for op in query.lastProgress.stateOperators
        if op.operatorName == "symmetricHashJoin"
    ]
    # The three morning messages are evicted. The two noon messages are near a time bucket boundary,
    # so each is stored twice per salt.
    assert (join_state.numRowsRemoved, join_state.numRowsTotal) == (3 * 6, 4 * 6)

    write_table(
        tmp_path / "inbox" / "late.parquet",
        schemas.BAR_UPDATES,
        [make_bar_update(6, "09:00")],
    )
    assert events.IndexFuturePairs(spark, tmp_path / "job", pairs).catch_up(stream) == 1
    assert [
        json.loads(path.read_text()) for path in tmp_path.glob("job/late_rows/*.json")
    ] == [{"rows": 1}]


def test_stream_join_spreads_hot_key_across_tasks(spark, deliver, monkeypatch):
    monkeypatch.setattr(
        events.IndexFuturePairs,
        "settings",
        lambda job: {"spark.sql.shuffle.partitions": 8},
    )
    pairs = make_df(spark, "symbol string, volume_symbol string", [("AAA", "FUT")])
    skewed_updates = [
        make_bar_update(i, "09:00", symbol="AAA" if i % 10 else "FUT")
        for i in range(1000)
    ]
    joined = deliver(events.IndexFuturePairs, skewed_updates, pairs=pairs)
    rows_per_task = [
        count
        for [count] in collect_tuples(
            joined.groupBy(input_file_name()).count(), "count"
        )
    ]
    assert sum(rows_per_task) == 900 * 100
    assert max(rows_per_task) <= sum(rows_per_task) / 4


def test_files_accessed_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    original_scan, files_read = KeyedTable._scan, []

    def spy_scan(table, root, folders=None):
        df = original_scan(table, root, folders)
        files_read[-1].update(df.inputFiles())
        return df

    def process_and_count_files(rows):
        files_before = list_data_files(tmp_path)
        files_read.append(set())
        view.process(make_df(spark, schemas.BAR_UPDATES, rows), len(files_read))
        return len(files_read[-1]) + len(list_data_files(tmp_path) - files_before)

    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    monkeypatch.setattr(keyed_table, "_LOOSE_FILES", 2)
    view = views.LiveLargestMoves(spark, tmp_path)
    view.lists.create()
    history = [
        make_bar_update(0, f"{24 * day}:00", symbol=name)
        for day in range(-9, 1)
        for name in ("AAA", *"BCDEF")
    ]
    with overridden(spark, {TABLE_SHARDS.name: 2}):
        assert process_and_count_files(history) > 40
    file_counts = [
        process_and_count_files([make_bar_update(minute, f"09:0{minute}")])
        for minute in range(1, 5)
    ]
    assert max(file_counts[2:]) <= max(file_counts[:2]) < 15
    assert view.result().filter("symbol = 'AAA'").count() == 10


@pytest.mark.parametrize(
    "job_type", [views.LiveSessionVwap, views.LiveCandles, views.ActivityRuns]
)
def test_views_handle_min_and_max_dates(deliver, job_type):
    timestamps = ["0001-01-01 12:00", "9999-12-31 12:00", "9999-12-31 23:59"]
    rows = [
        (update_id, "AAA", ts, 10, 10, 10, 10, 1, "2025-04-01")
        for update_id, ts in enumerate(timestamps)
    ]
    assert deliver(job_type, rows).count() == (
        2 if job_type is views.LiveSessionVwap else 3
    )


def test_replay_processes_appended_messages_and_rejects_different_feed(spark, tmp_path):
    def replay_and_count_candles(*messages):
        feed = make_df(spark, schemas.BAR_UPDATES, list(messages))
        return replay(
            views.LiveCandles(spark, tmp_path), feed, "received_at", batches=1
        ).count()

    assert replay_and_count_candles(make_bar_update(1, "09:00")) == 1
    assert (
        replay_and_count_candles(
            make_bar_update(1, "09:00"), make_bar_update(2, "10:00")
        )
        == 2
    )
    with pytest.raises(ValueError, match="another feed"):
        replay_and_count_candles(make_bar_update(2, "10:00"))


def test_state_is_stored_on_disk_on_a_cluster(deliver, tmp_path, monkeypatch):
    monkeypatch.setattr(events, "runs_in_one_process", lambda spark: False)
    for _ in range(2):
        assert collect_tuples(
            deliver(events.QualityAlerts, [make_bar_update(1, "09:00", volume=None)]),
            "update_id",
        ) == [(1,)]
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_duplicates_are_dropped_within_partitions_before_shuffle(spark):
    duplicates = spark.range(20_000, numPartitions=4).select(
        (col("id") % 2).alias("update_id")
    )
    assert_has_rows(events.drop_local_duplicates(duplicates), [(0,), (1,)] * 4)


def test_replay_uses_multiple_batches_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        coverage = live.stream_feed_coverage(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        coverage, get_equivalent_sql(live.stream_feed_coverage), awkward_dir
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_live_candle_width_must_evenly_divide_a_day(spark, tmp_path):
    with pytest.raises(ValueError, match="divide a day"):
        views.LiveCandles(spark, tmp_path, width=timedelta(hours=5))
