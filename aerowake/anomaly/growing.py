"""Parallel training of isolation trees for any number of models.

Trees are grown in blocks, one task per model and block. Regardless of training set size, each
block receives only a hash-sampled pool slightly larger than its trees can use. The trees are
therefore independent of row order, partitioning and task retries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.schemas import FEATURES, NODE_SCHEMA

# Forest hyperparameters: number of trees, maximum samples per tree, and random seed.
TREE_COUNT = 100
MAX_SAMPLE_SIZE = 256
SEED = 42

_TREES_PER_BLOCK = 25
_TREE_SCHEMA = (
    "model_id bigint, tree_id bigint, "
    f"nodes array<struct<{NODE_SCHEMA}>>, layout array<struct<node_no int, members array<bigint>>>"
)


def grow_trees(
    samples: DataFrame,
    id_column: str | None = None,
    trees: int = TREE_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Grow ``trees`` trees for each ``model_id`` and return one row per tree.

    ``samples`` has one row per model and ``icao24``, with the features and the model's ``samples``
    count. Each output row contains the tree's ``nodes`` and their ``layout``: the node number (the
    children of k are 2k and 2k + 1) and, for leaves, the ``id_column`` values of their samples.
    """
    max_block_samples = _TREES_PER_BLOCK * MAX_SAMPLE_SIZE
    # Oversample by ten standard deviations so the probability of an undersized pool is below 1e-20.
    pool_size = max_block_samples + 10 * math.sqrt(max_block_samples) + 100

    def grow_block(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("lot")
        model_id, block, population_size = (
            pool[c][0].as_py() for c in ("model_id", "block", "samples")
        )
        tree_ids = np.arange(
            block * _TREES_PER_BLOCK, min((block + 1) * _TREES_PER_BLOCK, trees)
        )
        rng = np.random.default_rng([seed, block])
        sample_idx = _draw_sample_indices(population_size, len(tree_ids), rng)
        points = np.column_stack([pool[name].to_numpy() for name in FEATURES])
        nodes, layout = _grow_tree_block(
            points[sample_idx], pool["member"].to_numpy()[sample_idx], rng
        )
        model_ids = np.full_like(tree_ids, model_id)
        return pa.table(
            {
                "model_id": model_ids,
                "tree_id": tree_ids,
                "nodes": nodes,
                "layout": layout,
            }
        )

    sample_id = F.col(id_column) if id_column else F.lit(0).cast("bigint")
    uniform_hash = F.col("lot") / 2.0**64 + 0.5
    num_partitions = samples.sparkSession.sparkContext.defaultParallelism
    return (
        samples.withColumn(
            "block", F.explode(F.lit(list(range(math.ceil(trees / _TREES_PER_BLOCK)))))
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "block", "icao24"))
        .filter(uniform_hash * F.col("samples") <= pool_size)
        .select(
            "model_id", "block", "samples", "lot", sample_id.alias("member"), *FEATURES
        )
        .repartition(num_partitions, "model_id", "block")
        .groupBy("model_id", "block")
        .applyInArrow(grow_block, _TREE_SCHEMA)
    )


def _draw_sample_indices(
    population_size: int, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample without replacement for each tree, returning indices into a shuffled pool.

    Indices are drawn from the full population, and the distinct values are then renumbered from
    zero. This keeps the sample overlap between trees the same as it would be without a pool.
    """
    sample_size = min(MAX_SAMPLE_SIZE, population_size)
    draws = np.array(
        [
            rng.choice(population_size, sample_size, replace=False)
            for _ in range(num_trees)
        ]
    )
    return np.unique(draws, return_inverse=True)[1].reshape(draws.shape)


def _grow_tree_block(
    points: np.ndarray, sample_ids: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, pa.Array]:
    """Grow a block of trees breadth-first; ``points`` has shape (trees, samples, features)."""
    num_trees, sample_size, num_features = points.shape
    max_depth = math.ceil(math.log2(sample_size))
    stride = 2 << max_depth
    points, sample_ids = points.reshape(-1, num_features), sample_ids.ravel()

    # Node k of tree t is at index t * stride + k; ``node_idx`` tracks each point's current node.
    count = np.zeros(num_trees * stride, np.int32)
    feature = np.full(num_trees * stride, -1, np.int32)
    threshold = np.zeros(num_trees * stride)
    node_idx, active = np.repeat(
        np.arange(num_trees) * stride + 1, sample_size
    ), np.arange(num_trees * sample_size)
    for _ in range(max_depth):
        active = active[np.argsort(node_idx[active])]
        level, starts = np.unique(node_idx[active], return_index=True)
        low, high = (
            ufunc.reduceat(points[active], starts) for ufunc in (np.minimum, np.maximum)
        )
        split_feature = np.argmax((high > low) + rng.random(low.shape), axis=1)
        low, high = (
            bound[np.arange(len(level)), split_feature] for bound in (low, high)
        )
        split_value = np.minimum(
            low + rng.random(len(level)) * (high - low), np.nextafter(high, low)
        )
        can_split = high > low
        feature[level[can_split]], threshold[level[can_split]] = (
            split_feature[can_split],
            split_value[can_split],
        )
        count[level] = np.diff(starts, append=len(active))

        active = active[feature[node_idx[active]] >= 0]
        node = node_idx[active]
        node_idx[active] += node % stride + (
            points[active, feature[node]] > threshold[node]
        )

    leaf_counts = np.bincount(node_idx, minlength=len(count)).astype(np.int32)
    count = np.maximum(count, leaf_counts)
    used_nodes = np.flatnonzero(count)
    is_leaf = feature[used_nodes] < 0
    compact_idx = (
        np.cumsum(count.reshape(num_trees, -1) > 0, axis=1, dtype=np.int32).ravel() - 1
    )
    left = compact_idx.take(used_nodes + used_nodes % stride, mode="clip")
    nodes = {
        "feature_no": feature[used_nodes],
        "threshold": threshold[used_nodes],
        "left_child": np.where(is_leaf, -1, left),
        "right_child": np.where(is_leaf, -1, left + 1),
        "n_samples": count[used_nodes],
    }
    layout = {
        "node_no": (used_nodes % stride).astype(np.int32),
        "members": _to_list_array(
            sample_ids[np.lexsort([sample_ids, node_idx])], leaf_counts[used_nodes]
        ),
    }
    nodes_per_tree = np.bincount(used_nodes // stride)
    nodes, layout = (
        pa.record_batch(columns).to_struct_array() for columns in (nodes, layout)
    )
    return _to_list_array(nodes, nodes_per_tree), _to_list_array(layout, nodes_per_tree)


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
