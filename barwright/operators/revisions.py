"""Revision history and point-in-time snapshots of bars, including versions overwritten by upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from barwright.functions.clock import Instant, to_instant
from barwright.functions.columns import any_of, unbounded_frame, alias_columns
from barwright.operators.landing import filter_storable_rows, cast_to_storage_types
from barwright.operators.skew import HotKeys
from barwright.operators.timeline import BLOCK, Timeline
from barwright.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    DELIVERY_ORDER,
    SERIES_KEY,
    VALUE_FIELDS,
    VALUE_COLUMNS,
)
from barwright.session import checkpoint, get_sort_task_count

_VERSION_COLUMNS = (
    *BAR_KEY,
    "version_no",
    "values.*",
    "deliveries",
    "from_load_id",
    "to_load_id",
)


def build_revision_history(landed: DataFrame) -> DataFrame:
    """Return one row per bar version, defined as a run of consecutive deliveries with the same stored values.

    ``from_load_id`` is the load that introduced the version and ``to_load_id`` is the one that superseded it.
    Most bars have only a few deliveries and use a single window. Hot keys, whose deliveries are too
    many for one task to sort, are range-partitioned instead.
    """
    deliveries = filter_storable_rows(landed).select(
        *BAR_KEY, *DELIVERY_ORDER, *VALUE_COLUMNS
    )
    hot_keys = HotKeys.of(deliveries, BAR_KEY)
    if not hot_keys.total_parts:
        return _build_versions_single_window(deliveries)
    is_hot = hot_keys.parts() > 1
    hot_versions = _build_versions_by_range(
        deliveries.filter(is_hot), hot_keys.total_parts
    )
    return _build_versions_single_window(deliveries.filter(~is_hot)).unionByName(
        hot_versions
    )


def _with_stored_values(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn(
        "values", struct(*alias_columns(cast_to_storage_types()))
    ).drop(*VALUE_COLUMNS)


def _build_versions_single_window(deliveries: DataFrame) -> DataFrame:
    window = Window.partitionBy("ts", *SERIES_KEY).orderBy(*DELIVERY_ORDER)
    has_changed = ~col("values").eqNullSafe(lag("values").over(window))
    version_starts = (
        # Duplicate deliveries share a dense rank, so they are counted once.
        _with_stored_values(deliveries)
        .withColumns(
            {"position": dense_rank().over(window).cast("long"), "changes": has_changed}
        )
        .withColumn("end", F.max("position").over(unbounded_frame(window)) + 1)
        .filter("changes")
    )
    return version_starts.withColumns(
        {
            "version_no": row_number().over(window),
            "deliveries": coalesce(lead("position").over(window), col("end"))
            - col("position"),
            "from_load_id": col("load_id"),
            "to_load_id": lead("load_id").over(window),
        }
    ).select(*_VERSION_COLUMNS)


def _build_versions_by_range(deliveries: DataFrame, num_partitions: int) -> DataFrame:
    partitioned = _with_stored_values(
        deliveries.distinct().repartitionByRange(
            num_partitions, *BAR_KEY, *DELIVERY_ORDER
        )
    )
    # Range boundaries are sampled, so the checkpoint is needed to keep each delivery's block assignment stable.
    versions = Timeline(BAR_KEY, DELIVERY_ORDER).runs(
        checkpoint(partitioned.withColumn(BLOCK, spark_partition_id())),
        "values",
        deliveries=(F.sum, lit(1)),
        first=(F.min, struct(*DELIVERY_ORDER)),
        from_load_id=(F.min, "load_id"),
    )
    timeline = Timeline(BAR_KEY, order=("first",))
    versions_with_offsets = timeline.carry(
        versions,
        summary={"versions": count("*"), "first_load": F.min("from_load_id")},
        carried={
            "versions_before": timeline.rows_before("versions"),
            "next_block_load": lead("first_load").over(timeline.over_blocks),
        },
    )
    return versions_with_offsets.withColumns(
        {
            "version_no": (
                col("versions_before") + row_number().over(timeline.in_block)
            ).cast("int"),
            "to_load_id": coalesce(
                lead("from_load_id").over(timeline.in_block), col("next_block_load")
            ),
        }
    ).select(*_VERSION_COLUMNS)


def get_bars_as_of(landed: DataFrame, as_of: Instant) -> DataFrame:
    """Return a point-in-time snapshot of bars from deliveries up to ``as_of``, avoiding look-ahead bias.

    ``revised_later`` flags bars whose latest delivery overall has different stored values.
    Deliveries are repartitioned into tasks of bounded size before sorting, with hot keys salted across several.
    """
    is_known = (col("landed_at") <= to_instant(as_of)).alias("is_known")
    deliveries = filter_storable_rows(landed).select(
        *BAR_KEY, *DELIVERY_ORDER, *VALUE_COLUMNS, is_known
    )
    keys = ["ts", *SERIES_KEY]
    hot_keys = HotKeys.of(deliveries, keys)
    num_partitions = get_sort_task_count(landed.sparkSession, landed.count())
    # Include the input partition ID in the salt so that duplicate deliveries are also distributed.
    salt = pmod(xxhash64(*DELIVERY_ORDER, spark_partition_id()), hot_keys.parts())
    delivery = struct(*DELIVERY_ORDER, struct(*VALUE_COLUMNS).alias("values"))
    bars = (
        deliveries.withColumn("part", salt)
        .repartition(num_partitions, *keys, "part")
        .groupBy(*keys, "part")
        .agg(
            F.max(when(col("is_known"), delivery)).alias("known"),
            F.max(delivery).alias("newest"),
        )
    )
    if hot_keys.total_parts:
        unsalted_groups = bars.repartition(num_partitions, *keys).groupBy(*keys)
        bars = unsalted_groups.agg(
            F.max("known").alias("known"), F.max("newest").alias("newest")
        )
    storage_type = f"struct<{VALUE_FIELDS}>"
    return (
        bars.filter(col("known").isNotNull())
        .withColumns(
            {
                "then": col("known.values").cast(storage_type),
                "now": col("newest.values").cast(storage_type),
            }
        )
        .select(*BAR_KEY, "then.*", "known.load_id", "now")
        .withColumn(
            "revised_later",
            any_of(col(name) != col("now")[name] for name in VALUE_COLUMNS),
        )
        .select(*BAR_COLUMNS, "load_id", "revised_later")
    )
