"""Consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from barwright.functions.columns import preceding_frame
from barwright.operators.joins import lookup_join
from barwright.session import checkpoint_compactly


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers in the given order, restarting for each ``within`` group. Intended for narrow rows.

    After a range sort, each partition numbers its own rows. Only the per-partition counts need a cumulative sum.
    """
    sort_keys = [*within, *order_by]
    id_columns = {
        "_task": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_rows = checkpoint_compactly(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns)
    )

    group_keys = [*within, "_task"]
    partition_stats = sorted_rows.groupBy(*group_keys).agg(
        F.min("_serial").alias("first"), count("*").alias("rows")
    )
    preceding_count = coalesce(
        F.sum("rows").over(
            preceding_frame(Window.partitionBy(*within).orderBy("_task"))
        ),
        lit(0),
    )
    rows_with_offsets = lookup_join(
        sorted_rows,
        partition_stats.select(
            *group_keys, (preceding_count - col("first")).alias("_shift")
        ),
        group_keys,
    )
    return rows_with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )
