"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so a high-degree node's edges are never collected in one
place. The edge count never grows, and the number of iterations is logarithmic in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import lookup_join
from storelens.sources.scratch import RollingCheckpoint


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == "high") & (F.col("links") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for an edge list with two non-null columns.

    The root is the smallest node of the component. Roots themselves get no row.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    checkpoint = RollingCheckpoint()
    current = checkpoint.advance(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current):
        current = checkpoint.advance(_small_star(_large_star(current)))
    return current.toDF("node", "root")
