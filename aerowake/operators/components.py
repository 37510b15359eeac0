"""Connected components by iterative graph contraction.

Follows Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions"
(2018). In each step every node merges into the neighbour with the smallest hash. This shrinks
both chains and hubs by a constant factor, so the number of steps is logarithmic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another by ``edges`` (columns ``a``, ``b``) to its ``component``.

    A component is identified by one of its nodes. The graph is contracted until the measured size
    of the remaining edges fits in a single task, which then labels them in memory.
    """
    merge_history = []
    remaining_edges = materialize_with_size(_deduplicate_edges(edges))
    while not remaining_edges.is_small:
        merge_targets = materialize_with_size(
            _find_merge_targets(remaining_edges.frame, step=len(merge_history))
        )
        merge_history.append(merge_targets.frame)
        contracted = remaining_edges.frame
        for endpoint in ("a", "b"):
            contracted = lookup_join(
                contracted.withColumnRenamed(endpoint, "node"),
                merge_targets,
                ["node"],
                "inner",
            )
            contracted = contracted.drop("node").withColumnRenamed("target", endpoint)
        remaining_edges = materialize_with_size(_deduplicate_edges(contracted))

    schema = remaining_edges.frame.toDF("node", "component").schema
    labels = remaining_edges.frame.groupBy().applyInArrow(_label_components, schema)
    for merge_targets in reversed(merge_history):
        members = lookup_join(
            merge_targets, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = members.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per connected component and join the results back to ``nodes``."""
    members = lookup_join(nodes, connected_components(edges), ["node"])
    members = members.withColumn("component", F.coalesce("component", "node"))
    return lookup_join(
        members, members.groupBy("component").agg(*agg_exprs), ["component"], "inner"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    links = edges.filter(F.col("a") != F.col("b"))
    return links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(links: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _label_components(links: pa.Table) -> pa.Table:
    """Label connected components in memory with a vectorized union-find.

    Attaches larger roots to smaller ones and compresses paths until no edge spans two trees.
    """
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
