"""Data skew detection: finding hot keys with too many rows for a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from barwright.session import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

_MIN_BUCKETS = 1024
# A bucket is hot only if its row count exceeds this multiple of the average bucket's.
_HOT_FACTOR = 4


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The number of tasks to split each key of a table across to mitigate skew.

    Rows are counted per hash bucket rather than per key. There are about as many buckets as shuffle partitions,
    so counting takes one narrow scan whose shuffle and result sizes do not grow with the data. The few other keys
    that share a hot key's bucket are split as well, which does not affect results.
    """

    bucket: Column
    parts_by_bucket: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], count_expr: Column | None = None
    ) -> Self:
        """Detect hot keys by counting rows, or by using the aggregate ``count_expr`` for pre-aggregated input."""
        spark = df.sparkSession
        num_buckets = max(SHUFFLE_PARTITIONS.of(spark), _MIN_BUCKETS)
        # Cast so that another table's keys hash identically even if their types are wider or narrower.
        typed_keys = [col(name).cast(df.schema[name].dataType) for name in keys]
        bucket = pmod(xxhash64(*typed_keys), lit(num_buckets)).cast("int")

        counts = dict(
            df.groupBy(bucket)
            .agg(count("*") if count_expr is None else count_expr)
            .collect()
        )
        threshold = max(
            HOT_KEY_ROWS.of(spark), _HOT_FACTOR * sum(counts.values()) / num_buckets, 1
        )
        return cls(
            bucket,
            {
                bucket_id: math.ceil(size / threshold)
                for bucket_id, size in counts.items()
                if size > threshold
            },
        )

    @property
    def total_parts(self) -> int:
        """The total number of tasks needed for all hot keys, or zero if there are none."""
        return sum(self.parts_by_bucket.values())

    def parts(self) -> Column:
        """Return the number of tasks for each row's key, which is 1 unless the key is hot."""
        if not self.parts_by_bucket:
            return lit(1)
        parts_map = map_from_arrays(
            lit(list(self.parts_by_bucket)), lit(list(self.parts_by_bucket.values()))
        )
        return coalesce(parts_map[self.bucket], lit(1))
