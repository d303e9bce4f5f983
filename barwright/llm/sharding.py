"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Documents with the same ``position`` form a group that is never split, and groups are ordered by position. A binary
search finds the smallest capacity at which greedy packing fits into the requested number of shards. A group that
exceeds the capacity gets its own shard, which would be the largest anyway, so the remaining shards stay balanced.

The search is exact without collecting every group to the driver. It starts from the totals of up to about a thousand
position ranges and assumes a range can be split anywhere, which gives a lower bound on the capacity. Spark then
subdivides only the ranges near the shard boundaries, and the search repeats until every boundary is between groups.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barwright.llm.corpus import row_key, text_or_empty, unpack_rows
from barwright.llm.numbering import with_row_numbers
from barwright.operators.joins import skew_join
from barwright.session import checkpoint_compactly

_POSITION_BITS = 64
# With many shards, reduce the fan-out so that each step collects at most about 2^17 aggregate rows.
_STEP_BITS = 17
_MIN_FAN_OUT_BITS = 3


class _PositionRange(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total size and row count."""

    first: int
    last: int
    size: int
    rows: int


class _ShardBoundary(NamedTuple):
    """A shard boundary just before the range at index ``run``, or within that range if ``inside`` is true."""

    run: int
    inside: bool


def stored_bytes() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one byte for its separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def text_position(seed: int = 0) -> Column:
    """Hash the text to a pseudorandom position shared by identical texts. Null is treated as an empty string."""
    return xxhash64(lit(seed), text_or_empty())


def assign_shards(
    manifest: DataFrame, num_shards: int, fan_out_bits: int = 10
) -> DataFrame:
    """Add a zero-based ``shard`` and consecutive ``slot`` within it to narrow rows with long ``position`` and ``size``.

    Slots start at 0 and are ordered by position, then by the other columns; duplicate rows get distinct slots. A null
    position or size is treated as 0. Trailing shards may be empty if there are only a few groups.
    ``fan_out_bits`` limits how many subranges a range is split into per step and does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    filled_columns = {
        name: coalesce(col(name).cast("long"), lit(0)) for name in ("position", "size")
    }
    manifest = checkpoint_compactly(
        manifest.drop("shard", "slot").withColumns(filled_columns)
    )
    sharded = manifest.withColumn(
        "shard",
        _shard_for_position(_compute_shard_starts(manifest, num_shards, fan_out_bits)),
    )
    return with_row_numbers(
        sharded,
        "slot",
        ["position", *manifest.drop("position").columns],
        within=["shard"],
    )


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    position: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to full documents, by default balancing bytes and keeping identical texts together."""
    key = row_key(docs).alias("key")
    size = stored_bytes() if size is None else size
    position = text_position() if position is None else position
    assignments = assign_shards(
        docs.select(key, size.alias("size"), position.alias("position")), num_shards
    )
    distinct_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    sharded = skew_join(
        assignments.select("key", "shard", "slot"), distinct_docs, ["key"]
    )
    return unpack_rows(sharded, shard=col("shard"), slot=col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Within a shard, file name order matches slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def _compute_shard_starts(
    manifest: DataFrame, num_shards: int, fan_out_bits: int
) -> list[int]:
    """Return the start position of every shard except the first."""
    ranges = _aggregate_ranges(
        manifest, shiftright("position", _POSITION_BITS - fan_out_bits)
    )
    for step in count(1):
        boundaries = _find_minimax_boundaries(ranges, num_shards)
        if not any(boundary.inside for boundary in boundaries):
            return [ranges[boundary.run].first for boundary in boundaries]
        # Unused capacity in each shard shifts all later boundaries, so they drift like a random walk.
        to_split = _find_splittable_ranges(
            ranges, boundaries, reach=step * math.isqrt(num_shards)
        )
        bits = min(
            max(_STEP_BITS - len(to_split).bit_length(), _MIN_FAN_OUT_BITS),
            fan_out_bits,
        )
        ranges = sorted(
            [
                *(r for r in ranges if r not in to_split),
                *_aggregate_ranges(manifest, _subrange_start(to_split, bits)),
            ]
        )


def _find_splittable_ranges(
    ranges: Sequence[_PositionRange], boundaries: Sequence[_ShardBoundary], reach: int
) -> set[_PositionRange]:
    """Return the multi-group ranges that are at a shard boundary or within ``reach`` rows of a range that is."""
    offsets = list(accumulate((r.rows for r in ranges), initial=0))
    spans = (
        (
            bisect_right(offsets, offsets[i] - reach),
            bisect_left(offsets, offsets[i + 1] + reach),
        )
        for i, _ in boundaries
    )
    return {
        r
        for start, end in spans
        for r in ranges[max(start - 1, 0) : end]
        if r.first != r.last
    }


def _find_minimax_boundaries(
    ranges: Sequence[_PositionRange], num_shards: int
) -> list[_ShardBoundary]:
    offsets = list(accumulate((r.size for r in ranges), initial=0))

    def try_pack(capacity: int) -> list[_ShardBoundary] | None:
        boundaries, packed_size = [], 0
        for _ in range(num_shards):
            index = bisect_right(offsets, packed_size + capacity) - 1
            end = packed_size + capacity
            if index < len(ranges) and ranges[index].first == ranges[index].last:
                needs_own_shard = offsets[index] == packed_size
                index += needs_own_shard
                end = offsets[index]
            if index == len(ranges):
                return boundaries
            boundaries.append(_ShardBoundary(index, end > offsets[index]))
            packed_size = end
        return None

    return try_pack(
        bisect_left(
            range(offsets[-1] + 1),
            True,
            key=lambda capacity: try_pack(capacity) is not None,
        )
    )


def _subrange_start(ranges: set[_PositionRange], fan_out_bits: int) -> Column:
    """Return the lower bound of the subrange containing a row's position, or null if it is outside ``ranges``.

    A range covers all positions with a common bit prefix. It is split on the next bits, or per group if it is small.
    """
    prefixes_by_shift = defaultdict(list)
    for r in ranges:
        suffix_bits = (r.first ^ r.last).bit_length()
        subrange_bits = (
            0 if r.rows <= 2 ** fan_out_bits else max(suffix_bits - fan_out_bits, 0)
        )
        prefixes_by_shift[suffix_bits, subrange_bits].append(r.first >> suffix_bits)
    return coalesce(
        *(
            when(
                shiftright("position", shift).isin(prefixes),
                shiftleft(shiftright("position", sub_shift), sub_shift),
            )
            for (shift, sub_shift), prefixes in prefixes_by_shift.items()
        )
    )


def _aggregate_ranges(manifest: DataFrame, range_key: Column) -> list[_PositionRange]:
    grouped = manifest.filter(range_key.isNotNull()).groupBy(range_key.alias("part"))
    totals = grouped.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.count("*")
    ).drop("part")
    return sorted(_PositionRange(*row) for row in totals.collect())


def _shard_for_position(starts: Sequence[int], first_shard: int = 0) -> Column:
    """Build a binary search expression that maps a row's position to its shard."""
    if not starts:
        return lit(first_shard)
    mid = len(starts) // 2
    left = _shard_for_position(starts[:mid], first_shard)
    right = _shard_for_position(starts[mid + 1 :], first_shard + mid + 1)
    return when(col("position") < starts[mid], left).otherwise(right)
