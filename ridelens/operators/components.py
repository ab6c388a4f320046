"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in path length, and the edge count never increases.
"""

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

from ridelens.operators.broadcasts import repartition_for_skew_join
from ridelens.scratch import materialize


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node ID in the connected component of ``node_col``, including itself.

    ``edges`` must have two columns of node IDs, which can be of any orderable type.
    """
    roots = _contract_to_stars(edges).toDF(node_col, "component")
    return nodes.join(roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every edge connects a ``high`` node directly to the ``low`` root of its component."""
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("least")
    )
    joined = edges.join(
        repartition_for_skew_join(min_neighbours), col("low") == col("via"), "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(repartition_for_skew_join(min_neighbours), "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
