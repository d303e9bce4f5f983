"""Run user-supplied SQL against the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Sequence | Mapping = (),
    **tables: DataFrame
) -> DataFrame:
    """Run a query with ``tables`` registered as temp views under their keyword names, such as ``ohlc`` and ``vwap``.

    ``parameters`` bind to ``?`` markers by position or ``:name`` markers by name, and are never interpolated
    into the SQL text. The views exist only while the query is resolved; any existing temp views with the
    same names are restored afterwards.
    """
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(
            statement,
            args=(
                dict(parameters)
                if isinstance(parameters, Mapping)
                else list(parameters)
            ),
        )
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
