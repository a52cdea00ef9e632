"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A path of n edges takes
about log n iterations, and the edge count never increases between iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.operators.joins import skew_join
from billdock.sources.scratch import IterationCheckpoint


def edges_by_key(df: DataFrame, node_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Build `(node, other)` edges connecting nodes that share non-null values in `key_cols`.

    Each node is connected only to the key's minimum node, so a key shared by n nodes yields n - 1 edges.
    """
    members = df.select(*key_cols, F.col(node_col).alias("node")).dropna()
    node_bounds = members.groupBy(*key_cols).agg(
        F.min("node").alias("other"), F.max("node").alias("_highest")
    )
    shared_keys = node_bounds.filter(F.col("other") != F.col("_highest"))
    return (
        skew_join(members, shared_keys, key_cols, "inner")
        .filter(F.col("node") != F.col("other"))
        .select("node", "other")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node connected to another. The component id is its minimum node."""
    oriented = input_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    checkpoint = IterationCheckpoint(input_edges.sparkSession)
    edges = checkpoint.replace(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(_large_star(edges)))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return leaves.unionByName(roots)


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id: the minimum node in its component, or its own node if it has no edges."""
    components = connected_components(edges).toDF(node_col, output_col)
    return skew_join(df, components, node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, min_neighbours, "high")
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
