"""Top-N selection and deduplication by key. Both operators reduce their input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, numbered from 1 in ``rank_col``.

    For small ``n``, Spark's window group limit keeps only each map task's top rows. For larger ``n``, the
    top rows are first selected per input partition, so that a single task never sorts a large group.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part", rank_col)
    return take_top_n(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols``. Tied rows must be identical.

    Sorting is fastest when the highest-cardinality key column comes first.
    """
    return top_n_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_newest"
    ).drop("_newest")
