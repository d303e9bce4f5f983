"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from barwright.functions.columns import explode_part_indices, sum_of
from barwright.operators.skew import HotKeys
from barwright.operators.timeline import Timeline, in_time_blocks
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import BROADCAST_BYTES, checkpoint_and_measure

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# A stream cannot be counted in advance, so every key is salted into a fixed number of buckets.
_STREAM_SALT_BUCKETS = 16
# Spark's memory overhead per field and per hash table row.
_FIELD_BYTES = 8
_ROW_BYTES = 32


class LookupTable:
    """A lookup table with few rows per key, for joins with large, skewed fact tables.

    The table is eagerly checkpointed and its size estimated on construction. It is broadcast if it fits in
    ``spark.barwright.broadcastBytes``. Otherwise a shuffle join is used, and each hot key in the fact table
    is salted in proportion to its row count.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]) -> None:
        self.keys = [on] if isinstance(on, str) else list(on)
        self.rows, metrics = checkpoint_and_measure(
            rows, size=F.sum(estimate_row_size(rows.schema))
        )
        self.is_small = (metrics["size"] or 0) <= BROADCAST_BYTES.of(rows.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "inner", counted_in: str | None = None
    ) -> DataFrame:
        """Join ``facts`` to the lookup table. Filter first: Spark does not push predicates below a salted join.

        ``counted_in`` optionally names a lookup column with the fact row count per key, which avoids
        scanning ``facts`` to detect hot keys.
        """
        if how not in _LOOKUP_JOIN_TYPES:
            raise ValueError(
                f"A lookup join keeps or drops rows of its left side; {how!r} is not supported"
            )
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        hot_keys = (
            HotKeys.of(self.rows, self.keys, F.sum(counted_in)) if counted_in else None
        )
        return skew_join(facts, self.rows, self.keys, how, hot_keys)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join to a table with few rows per key that is too large to broadcast, salting the hot keys of ``facts``."""
    if facts.isStreaming:
        num_salts = lit(_STREAM_SALT_BUCKETS)
    elif (hot_keys := hot_keys or HotKeys.of(facts, keys)).total_parts:
        num_salts = hot_keys.parts()
    else:
        return facts.join(lookup.hint("merge"), list(keys), how)
    # Timestamps and IDs vary the salt within an input partition; the partition ID varies it for duplicate rows.
    # Neither depends on row order, so the salt is deterministic across task retries.
    hash_columns = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, TimestampType | IntegralType)
    ]
    salt_hash = F.hash(lit(0), *hash_columns).cast("long") + spark_partition_id()
    salted_facts = facts.withColumn("_salt", pmod(salt_hash, num_salts).cast("int"))
    replicated_lookup = lookup.withColumn("_salt", explode_part_indices(num_salts))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, potentially skewed table to a single-use :class:`LookupTable`."""
    return LookupTable(lookup, on).join(facts, how)


def filter_by_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the rows whose symbol appears in ``symbols``."""
    return lookup_join(rows, symbols.select("symbol"), "symbol", "left_semi").select(
        *rows.columns
    )


def asof_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row in the same series at or before its ``ts``.

    The non-key columns of ``right`` are added, and are null if there is no match. The lookback is unbounded.
    The key (symbol, timeframe, timestamp) must be non-null and unique on each side. Both sides are unioned
    and scanned in one ordered pass, which avoids a range join.
    """
    payload = [name for name in right.columns if name not in BAR_KEY]
    right_structs = right.select(
        *BAR_KEY, lit(False).alias("_is_left"), struct("ts", *payload).alias("_right")
    )
    merged = left.withColumn("_is_left", lit(True)).unionByName(
        right_structs, allowMissingColumns=True
    )
    latest = Timeline(SERIES_KEY, order=("ts", "_is_left")).running(
        in_time_blocks(merged), _latest=(F.max, "_right")
    )
    return latest.filter("_is_left").select(
        *left.columns, *(f"_latest.{name}" for name in payload)
    )


def estimate_row_size(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a broadcast table. Nested values are sized by their JSON encoding."""
    sizes = [lit(_ROW_BYTES + _FIELD_BYTES * len(schema)).cast("long")]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(coalesce(octet_length(field.name), lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(octet_length(to_json(struct(field.name))))
    return sum_of(sizes)
