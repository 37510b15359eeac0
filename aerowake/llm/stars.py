"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import aggregate_for_skewed_join, checkpoint_with_metrics
from aerowake.workspace import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of the graph with edges ``a, b``.

    The root is the smallest node in the component. Adjacency lists are never collected: each node's
    minimum neighbour is aggregated and joined back, so high-degree nodes are spread across tasks.
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low"))
    while True:
        min_neighbours, metrics = checkpoint_with_metrics(
            _find_min_neighbours(edges), unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = materialize(_small_star(_large_star(edges, min_neighbours)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's minimum smaller neighbour, if any. At convergence, it is the only neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg(F.min("low").alias("lowest"), (F.count("*") > 1).alias("unsettled"))
        .filter("lowest < node")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.select(F.col("node").alias("low"), "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_skewed_join(
        edges, "high", F.min("low").alias("lowest")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = edges.join(min_neighbours, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
    return new_edges.distinct()
