"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the component size. Neighbours are
    only ever aggregated to their minimum, so high-degree nodes are not a bottleneck. Each iteration is materialized
    to shared storage.
    """
    endpoint_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    ).filter("node != root")
    while True:
        edges_df = materialize(edges_df.distinct(), "components")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return not degrees_df.filter("points = 1 AND edges > 1").count()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return lookup_join(edges_df, _min_neighbours(edges_df), ["node"], "inner").select(
        source_node.alias("node"), col("lowest").alias("root")
    )
