"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size, not with its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, posexplode, when

from barwright.operators.joins import lookup_join
from barwright.session import (
    checkpoint,
    checkpoint_compactly,
    get_shared_dir,
    checkpoint_to_parquet,
)
from barwright.sources.folders import Location


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, the endpoints of an undirected edge. No row is returned for the roots themselves.
    """
    spark = edges.sparkSession
    endpoint_columns = edges.columns
    links = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    with Location(spark, get_shared_dir(spark)).working_folder() as checkpoint_dir:
        for iteration in count():
            path = (checkpoint_dir / str(iteration)).path
            links = checkpoint_to_parquet(
                links.filter(col("node") != col("root")).distinct(), path
            )
            if _is_star_forest(links):
                return checkpoint(spark.read.schema(links.schema).parquet(path))
            links = _small_star(checkpoint_compactly(_large_star(links)))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.select(
        posexplode(array("root", "node")).alias("points", "member")
    )
    is_unconverged = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(links, min_neighbours, "root", "left").select(
        "node", least("root", "smallest").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return lookup_join(links, min_neighbours, "node").select(
        child.alias("node"), col("smallest").alias("root")
    )
