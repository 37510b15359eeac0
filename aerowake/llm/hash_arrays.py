"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

A table has one file per shard, and a key belongs to shard ``key % shards``. Within a shard, the
key's leading bits select a bucket from a small directory, and only the following bits are stored.
Most keys share a few distinct rows of counts, so the rows are dictionary-encoded.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aerowake.llm.task_files import create_file, memory_map_file
from aerowake.llm.words import factorize_hashes, hash_columns, find_run_starts

MAX_MAPPED_SHARDS = 4096

_KEYS_PER_BUCKET = 16


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def write_shard(
    folder: str,
    shard: int,
    keys: np.ndarray,
    columns: Sequence[np.ndarray],
    key_type: type,
) -> None:
    """Write sorted, distinct ``keys`` and their values to a shard file.

    A 64-bit ``key_type`` stores keys losslessly. With 32 bits, about three in a billion lookups
    of a missing key return another key's values, regardless of table size.
    """
    bucket_bits = max(1, (len(keys) // _KEYS_PER_BUCKET).bit_length())
    buckets, remainders = _split_key_bits(keys, bucket_bits, np.dtype(key_type))
    unique_hashes, row_ids = factorize_hashes(hash_columns(columns))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[row_ids] = np.arange(len(row_ids))
    values = np.column_stack(
        [column[unique_indices].astype(np.int64) for column in columns]
    )
    arrays = {
        "directory": downcast_unsigned(
            np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1))
        ),
        "keys": remainders,
        "rows": downcast_unsigned(row_ids),
        "values": downcast_unsigned(values.ravel()),
    }
    list_arrays = [
        pa.ListArray.from_arrays([0, len(array)], array) for array in arrays.values()
    ]
    batch = pa.record_batch(list_arrays, list(arrays))
    with create_file(_shard_path(folder, shard)) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)


class HashArrays:
    """Lookup table reader. Shards are memory-mapped lazily, and workers share their pages."""

    def __init__(self, folder: str, shards: int, width: int):
        self._folder = folder
        self._shards = shards
        self._width = width
        self._arrays = lru_cache(MAX_MAPPED_SHARDS)(self._map)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of values per key, with zeros for missing keys."""
        results = [np.zeros((1, self._width), np.uint8)]
        offset = 1
        result_indices = np.zeros(len(keys), np.int64)
        for shard, key_indices in _group_by_shard(keys, self._shards):
            directory, stored_keys, row_ids, values = self._arrays(shard)
            if len(stored_keys):
                pos, found = _search_buckets(
                    directory, stored_keys, keys.take(key_indices)
                )
                hits = np.flatnonzero(found)
                results.append(
                    values.reshape(-1, self._width).take(
                        row_ids.take(pos[hits]), axis=0
                    )
                )
                result_indices[key_indices[hits]] = np.arange(
                    offset, offset + len(hits)
                )
                offset += len(hits)
        return np.concatenate(results).take(result_indices, axis=0).astype(np.int64)

    def _map(self, shard: int) -> list[np.ndarray]:
        batch = pa.ipc.open_file(
            memory_map_file(_shard_path(self._folder, shard))
        ).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]


def _group_by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard that the keys map to, with the indices of its keys in ascending order."""
    shard_ids = downcast_unsigned(keys % shards)
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise([*find_run_starts(shard_ids[order]), len(keys)]):
        yield int(shard_ids[order[start]]), order[start:end]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:05d}.arrow"


def _split_key_bits(
    keys: np.ndarray, bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its leading ``bits`` and as many following bits as fit in ``dtype``."""
    remainders = (keys << bits) >> (64 - 8 * dtype.itemsize)
    return (keys >> (64 - bits)).astype(np.int64), remainders.astype(dtype)


def _search_buckets(
    directory: np.ndarray, stored_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search of each key's bucket; return positions and a found mask."""
    buckets, targets = _split_key_bits(
        keys, (len(directory) - 2).bit_length(), stored_keys.dtype
    )
    pos = directory[buckets].astype(np.int64)
    end = directory[buckets + 1]
    remaining = end - pos
    while (half := remaining >> 1).any():
        pos += half * (stored_keys.take(pos + half, mode="clip") <= targets)
        remaining -= half
    return pos, (pos < end) & (stored_keys.take(pos, mode="clip") == targets)
