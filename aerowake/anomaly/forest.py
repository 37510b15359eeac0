"""The isolation forest model and vectorized scoring of record batches within a task.

Scores follow Liu, Ting and Zhou, "Isolation Forest" (2008). Trees aren't traversed node by node:
as in Lucchese et al., "QuickScorer" (2015), each feature value selects a bitmask of reachable
leaves. The bitwise AND of the masks has one set bit per tree, identifying the record's leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EULER_GAMMA = 0.5772156649
_WORD_BITS = 64

# Masks are combined in tiles of this many records and words so they fit in the CPU cache.
_TILE_RECORDS, _TILE_WORDS = 1024, 64


@dataclass(frozen=True, eq=False)
class Model:
    """A scaler, an isolation forest trained on the scaled features, and an anomaly threshold."""

    model_id: int
    saved_at: datetime
    sample_size: int
    score_offset: float
    feature_means: list[float]
    feature_scales: list[float]
    trees: pa.Array

    @classmethod
    def from_tree_rows(cls, rows: pa.Table) -> "Model":
        """Build a model from one row per tree, each including the model-level columns."""
        metadata = {
            field.name: rows[field.name][0].as_py() for field in fields(cls)[:-1]
        }
        return cls(**metadata, trees=rows.sort_by("tree_id")["nodes"].combine_chunks())

    @classmethod
    def all_from_tree_rows(cls, rows: pa.Table) -> list["Model"]:
        """Build one model per distinct ``model_id`` in ``rows``, in order of appearance."""
        model_ids = rows["model_id"]
        return [
            cls.from_tree_rows(rows.filter(pc.equal(model_ids, key)))
            for key in model_ids.unique()
        ]


def expected_depth(num_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``num_samples`` points."""
    n = np.maximum(num_samples, 3)
    depth = 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(num_samples > 2, depth, num_samples == 2)


class Forest:
    """A model compiled to bitmask lookup tables, for scoring matrices with one row per record."""

    def __init__(self, model: Model):
        self._model = model
        tree_idx, low, high, path_length, last_split = _extract_leaves(
            model.trees, len(model.feature_means)
        )
        bit = (
            np.arange(len(tree_idx)) - np.searchsorted(tree_idx, tree_idx)
        ) % _WORD_BITS
        word = np.cumsum(bit == 0) - 1

        # A word with no set bit maps to a sentinel slot that doesn't contribute to the result.
        slots = word * (_WORD_BITS + 1) + bit
        num_slots = (word[-1] + 1) * (_WORD_BITS + 1)
        self._path_length = np.zeros(num_slots)
        self._last_split = np.full(num_slots, -1, np.int8)
        self._path_length[slots], self._last_split[slots] = path_length, last_split

        self._cuts = [np.unique(bounds) for bounds in high.T]
        self._tiles = []
        for start in range(0, word[-1] + 1, _TILE_WORDS):
            tile = slice(*np.searchsorted(word, [start, start + _TILE_WORDS]))
            masks = [
                _build_leaf_masks(
                    thresholds,
                    low[tile, feature],
                    high[tile, feature],
                    word[tile] - start,
                    bit[tile],
                )
                for feature, thresholds in enumerate(self._cuts)
            ]
            self._tiles.append((np.unique(word[tile]) * (_WORD_BITS + 1), masks))

    def mean_path(self, features: np.ndarray) -> np.ndarray:
        """Return each record's mean path length across all trees."""
        total = np.zeros(len(features))
        for batch, slots in self._reached(features):
            total[batch] += self._path_length.take(slots).sum(axis=1)
        return total / len(self._model.trees)

    def anomaly_score(self, mean_path: np.ndarray) -> np.ndarray:
        """Convert mean path lengths to scores; negative means anomalous."""
        expected_path = expected_depth(self._model.sample_size)
        return -np.exp2(-mean_path / expected_path) - self._model.score_offset

    def isolating_trees(self, features: np.ndarray) -> np.ndarray:
        """Count, per record and feature, the trees whose last split was on that feature."""
        votes = np.zeros(features.shape, np.int32)
        for batch, slots in self._reached(features):
            last_split = self._last_split.take(slots)
            for feature in range(features.shape[1]):
                votes[batch, feature] += (last_split == feature).sum(axis=1)
        return votes

    def _reached(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        scaled = (features - self._model.feature_means) / self._model.feature_scales
        ranks = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(self._cuts, scaled.T)
        ]
        for word_offsets, masks in self._tiles:
            mask_rows = [
                rank_to_row.take(rank) for (rank_to_row, _), rank in zip(masks, ranks)
            ]
            for start in range(0, len(features), _TILE_RECORDS):
                batch = slice(start, start + _TILE_RECORDS)
                feature_masks = (
                    table.take(row[batch], axis=0)
                    for (_, table), row in zip(masks, mask_rows)
                )
                leaf_mask = next(feature_masks)
                for mask in feature_masks:
                    leaf_mask &= mask
                yield batch, word_offsets + np.bitwise_count(leaf_mask - np.uint64(1))


def _extract_leaves(trees: pa.Array, num_features: int) -> tuple[np.ndarray, ...]:
    """Return each leaf's tree index, bounds ``(low, high]``, path length and last split feature."""
    nodes = trees.flatten()
    feature, threshold, left, right, sample_counts = (
        nodes.field(name).fill_null(-1).to_numpy()
        for name in (
            "feature_no",
            "threshold",
            "left_child",
            "right_child",
            "n_samples",
        )
    )
    tree_idx = trees.value_parent_indices().to_numpy()
    root = np.searchsorted(tree_idx, tree_idx)
    high = np.full((len(nodes), num_features), np.inf)
    low = -high
    depth = np.zeros(len(nodes))
    last_split = np.full(len(nodes), -1)

    level = np.unique(root)
    while len(parents := level[feature[level] >= 0]):
        split_feature = feature[parents]
        split_value = threshold[parents]
        left_children = root[parents] + left[parents]
        right_children = root[parents] + right[parents]
        for children in (left_children, right_children):
            low[children], high[children] = low[parents], high[parents]
            depth[children], last_split[children] = depth[parents] + 1, split_feature
        high[left_children, split_feature] = np.minimum(
            high[parents, split_feature], split_value
        )
        low[right_children, split_feature] = np.maximum(
            low[parents, split_feature], split_value
        )
        level = np.concatenate([left_children, right_children])

    is_leaf = (feature < 0) & (low < high).all(axis=1)
    path_length = depth + expected_depth(sample_counts)
    return tuple(
        column[is_leaf] for column in (tree_idx, low, high, path_length, last_split)
    )


def _build_leaf_masks(
    thresholds: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    word: np.ndarray,
    bit: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's lookup from threshold rank to mask row, and its leaf mask table."""
    start_ranks, end_ranks = (
        np.searchsorted(thresholds, bound, side="right") for bound in (low, high)
    )
    boundaries = np.unique(np.concatenate([[0], start_ranks, end_ranks]))
    bit_flips = np.zeros((len(boundaries), word[-1] + 1), np.uint64)
    leaf_bit = 1 << bit.astype(np.uint64)
    for ranks in (start_ranks, end_ranks):
        np.bitwise_xor.at(
            bit_flips, (np.searchsorted(boundaries, ranks), word), leaf_bit
        )
    rank_to_row = (
        np.searchsorted(boundaries, np.arange(len(thresholds) + 1), side="right") - 1
    )
    return rank_to_row, np.bitwise_xor.accumulate(bit_flips)
