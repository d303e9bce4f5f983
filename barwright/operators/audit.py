"""Landing zone audits: load outcomes and duplication in the landed data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from barwright.functions.clock import utc_date
from barwright.functions.columns import alias_columns, cumulative_frame
from barwright.schemas import LOAD_KEY


def load_audit(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Reconcile the request log with the landed rows, returning one row per load of a series.

    ``outcome`` is, in order of precedence, ``failed`` (a request ended in an error), ``interrupted``
    (a request has no status), ``empty``, ``gap`` (rows landed after an empty page) or ``ok``.
    """
    status = col("status")
    request_stats = requests.groupBy(*LOAD_KEY).agg(
        count("*").alias("requests"),
        count_if(status == "error").alias("errors"),
        count_if(status.isNull()).alias("unanswered"),
    )
    bar_counts = landed.groupBy(*LOAD_KEY).agg(
        count_distinct("bar_time").alias("distinct_bars")
    )

    metric_columns = [
        "requests",
        "landed_rows",
        "repeated_rows",
        "distinct_bars",
        "first_empty_page",
    ]
    outcome = (
        when(col("errors") > 0, "failed")
        .when(col("unanswered") > 0, "interrupted")
        .when(col("landed_rows") == 0, "empty")
        .when(col("last_page") > col("first_empty_page"), "gap")
        .otherwise("ok")
    )
    return (
        _aggregate_page_stats(landed)
        .join(bar_counts, list(LOAD_KEY))
        .join(request_stats, list(LOAD_KEY), "full")
        .fillna(0, metric_columns)
        .select(*LOAD_KEY, *metric_columns, outcome.alias("outcome"))
    )


def _aggregate_page_stats(landed: DataFrame) -> DataFrame:
    """Compute each load's row count, duplicate count, first empty page and last non-empty page."""
    page, row_count = col("page"), col("rows")
    page_counts = landed.groupBy(*LOAD_KEY, "page").agg(
        count("*").alias("rows"), count_distinct("seq").alias("positions")
    )

    def build_page_struct(page_number: Column, has_rows: bool) -> Column:
        counts = {
            name: col(name) if has_rows else lit(0).cast("long")
            for name in ("rows", "positions")
        }
        return struct(page_number.cast("long").alias("page"), *alias_columns(counts))

    # The first empty page is either page 0 or follows a non-empty page, so only those need zero-count placeholders.
    page_structs = array(
        build_page_struct(page, True),
        build_page_struct(lit(0), False),
        build_page_struct(page.cast("long") + 1, False),
    )
    return (
        page_counts.select(*LOAD_KEY, inline(page_structs))
        .groupBy(*LOAD_KEY, "page")
        .agg(F.sum(row_count).alias("rows"), F.sum("positions").alias("positions"))
        .groupBy(*LOAD_KEY)
        .agg(
            F.sum(row_count).alias("landed_rows"),
            (F.sum(row_count) - F.sum("positions")).alias("repeated_rows"),
            F.min(when((row_count == 0) & (page >= 0), page))
            .cast("int")
            .alias("first_empty_page"),
            F.max(when(row_count > 0, page)).alias("last_page"),
        )
    )


def landing_redundancy(landed: DataFrame, precision: int = 14) -> DataFrame:
    """Count landed rows per timeframe and UTC day, with approximate daily and cumulative distinct bar counts.

    Each day is aggregated into a HyperLogLog sketch of ``2**precision`` registers (0.8% standard error by
    default). The cumulative count merges the sketches without rescanning the rows.
    """
    sketch = hll_sketch_agg(xxhash64("symbol", "bar_time"), precision)
    cumulative_sketch = hll_union_agg("sketch").over(
        cumulative_frame(Window.partitionBy("timeframe").orderBy("landed_date"))
    )
    return (
        landed.filter(col("bar_time").isNotNull())
        .groupBy("timeframe", utc_date("landed_at").alias("landed_date"))
        .agg(count("*").alias("landed_rows"), sketch.alias("sketch"))
        .withColumns(
            {
                "day_bars": hll_sketch_estimate("sketch"),
                "bars_to_date": hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )
