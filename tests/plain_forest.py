"""Naive reference implementation of isolation forests, used to validate the library's results."""

import math

import numpy as np
import pyarrow as pa

from aerowake.anomaly.forest import Model
from aerowake.schemas import FEATURES


def extract_features(table: pa.Table) -> np.ndarray:
    """Return a feature matrix with one row per record, filling missing values with 0."""
    return np.nan_to_num(np.column_stack([table[name].to_numpy() for name in FEATURES]))


def average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def score_by_traversal(model: Model, points: np.ndarray) -> np.ndarray:
    """Compute the model's anomaly scores by traversing each tree node by node."""
    scaled = (points - model.feature_means) / model.feature_scales
    path_lengths = np.zeros(len(points))

    def traverse(nodes: list[dict], node_index: int, row_indices: np.ndarray) -> None:
        node = nodes[node_index]
        if node["feature_no"] < 0:
            path_lengths[row_indices] += average_path_length(node["n_samples"])
            return
        path_lengths[row_indices] += 1
        left_mask = scaled[row_indices, node["feature_no"]] <= node["threshold"]
        traverse(nodes, node["left_child"], row_indices[left_mask])
        traverse(nodes, node["right_child"], row_indices[~left_mask])

    for tree in model.trees.to_pylist():
        traverse(tree, 0, np.arange(len(points)))
    raw_scores = -(
        2 ** (-path_lengths / len(model.trees) / average_path_length(model.sample_size))
    )
    return raw_scores - model.score_offset


def score_with_reference_forest(
    train_points: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return raw scores for ``points`` from 100 trees built recursively on ``train_points``."""
    rng = np.random.default_rng(1)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def split(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        split(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(100):
        split(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / 100 / average_path_length(sample_size)))


def correlation_with_reference(
    scores: pa.ChunkedArray, train_table: pa.Table, scored_table: pa.Table
) -> float:
    """Return the Pearson correlation between ``scores`` and those of an independently trained forest."""
    expected = score_with_reference_forest(
        extract_features(train_table), extract_features(scored_table)
    )
    return np.corrcoef(scores.to_numpy(), expected)[0, 1]
