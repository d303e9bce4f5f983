"""Tests for lookup joins with skewed keys and for as-of joins."""

import pytest
from pyspark.sql.functions import col, expr, floor, spark_partition_id, when

from barwright.operators.joins import LookupTable, asof_join, lookup_join
from barwright.operators.skew import HotKeys
from barwright.session import BROADCAST_BYTES, HOT_KEY_ROWS, overridden
from tests.support import (
    assert_has_rows,
    assert_same_frames,
    make_df,
    get_physical_plan,
)

NO_BROADCAST = {BROADCAST_BYTES.name: -1, HOT_KEY_ROWS.name: 100}


@pytest.fixture
def facts(spark):
    """Create a skewed fact table where half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id") % 999)
    return spark.range(12_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    """Create a lookup table whose join key type (int) is narrower than the fact table's (bigint)."""
    return make_df(
        spark,
        "key int, name string",
        [(key, f"n{key}") for key in [None, 7, *range(900)]],
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, facts, lookup, settings, how):
    with overridden(spark, settings):
        assert_same_frames(
            lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
        )


@pytest.mark.parametrize("payload", ["repeat('x', 1000)", "array_repeat(key, 500)"])
def test_broadcasts_lookup_only_when_measured_size_is_within_threshold(
    spark, facts, lookup, payload
):
    with overridden(spark, {BROADCAST_BYTES.name: 100_000}):
        assert "Broadcast" in get_physical_plan(lookup_join(facts, lookup, "key"))
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, lookup.withColumn("name", expr(payload)), "key")
        )


def test_hot_key_is_salted_across_partitions(spark, facts, lookup):
    with overridden(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            lookup_join(facts, lookup, "key")
            .filter("key = 0")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) <= 6_000 / 3


def test_hot_key_from_single_input_partition_is_salted_across_partitions(spark, lookup):
    facts = spark.range(6_000, numPartitions=1).withColumn(
        "key", floor(col("id") / 6_000)
    )
    with overridden(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            lookup_join(facts, lookup, "key").groupBy(spark_partition_id()).count()
        )
        assert max(count for _, count in partition_counts_df.collect()) <= 6_000 / 3


def test_detects_hot_keys_from_lookup_count_column(spark, facts):
    with overridden(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable(facts.groupBy("key").count(), "key").join(
            facts, counted_in="count"
        )
        partition_sizes = [
            size
            for _, size in joined_df.filter("key = 0")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes)
        == facts.filter("key = 0").count()
        >= 3 * max(partition_sizes)
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    with overridden(spark, {HOT_KEY_ROWS.name: 1}):
        assert HotKeys.of(spark.range(200_000), ["id"]).total_parts == 0


def test_rejects_join_types_that_would_duplicate_salted_rows(facts, lookup):
    with pytest.raises(ValueError, match="not supported"):
        lookup_join(facts, lookup, "key", "full")


@pytest.mark.usefixtures("finely_split")
def test_asof_join_matches_latest_row_regardless_of_age_or_null_values(spark):
    key_schema = "symbol string, timeframe string, ts timestamp"
    right_rows = [
        ("A", "1m", "2020-01-01", 1),
        ("A", "1m", "2024-01-01", None),
        ("B", "1m", "2010-01-01", 3),
    ]
    expected = [
        ("A", "1m", "2019-12-31 23:59", None),
        ("A", "1m", "2020-01-01", 1),
        ("A", "1m", "2023-12-31", 1),
        ("A", "1m", "2024-06-01", None),
        ("A", "1H", "2023-12-31", None),
    ]
    assert_has_rows(
        asof_join(
            make_df(spark, key_schema, expected),
            make_df(spark, f"{key_schema}, value int", right_rows),
        ),
        expected,
    )
