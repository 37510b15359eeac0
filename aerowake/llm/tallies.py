"""N-gram counts, pre-aggregated within tasks and shuffled as compressed blocks.

There are nearly as many n-grams as tokens, so shuffling them as rows would take many times the size
of the source text. Sorted, split into byte planes and compressed, they are smaller than the text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from aerowake.llm.hash_arrays import downcast_unsigned
from aerowake.llm.words import hash_columns, argsort_hashes, find_run_starts

# A block holds a list of compressed byte planes for each column.
BLOCK_TYPE = pa.list_(pa.list_(pa.binary()))
MAX_ROWS_PER_CHUNK = 3_000_000


@dataclass(frozen=True)
class Tally:
    """Distinct token sequences sorted by ``keys``, with one column per token position and count."""

    keys: np.ndarray
    tokens: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, tokens: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> "Tally":
        """Group by token sequence and sum the counts."""
        keys = hash_columns(tokens)
        order = argsort_hashes(keys)
        keys = keys.take(order)
        bounds = np.append(find_run_starts(keys), len(keys))
        first_indices = order.take(bounds[:-1])

        def sum_by_key(column: np.ndarray) -> np.ndarray:
            if not column.any():
                return np.zeros(len(first_indices), np.uint8)
            prefix_sums = np.zeros(len(order) + 1, np.int64)
            prefix_sums[1:] = column.take(order)
            return downcast_unsigned(
                np.diff(prefix_sums.cumsum(out=prefix_sums).take(bounds))
            )

        tokens = [column.take(first_indices) for column in tokens]
        return cls(
            keys.take(bounds[:-1]), tokens, [sum_by_key(column) for column in counts]
        )

    @classmethod
    def partial_sums(
        cls,
        blocks: Iterable[list],
        num_token_cols: int,
        num_count_cols: int,
        rows_at_once: int = MAX_ROWS_PER_CHUNK,
    ) -> Iterator["Tally"]:
        """Decompress and aggregate blocks, yielding a tally per chunk of about ``rows_at_once`` rows."""
        blocks, num_rows = iter(blocks), rows_at_once
        decompress = zstandard.ZstdDecompressor().decompress
        while num_rows >= rows_at_once:
            columns, num_rows = [
                [np.zeros(0, np.uint8)] for _ in range(num_token_cols + num_count_cols)
            ], 0
            while num_rows < rows_at_once and (block := next(blocks, None)):
                for column, planes in zip(columns, block):
                    column.append(
                        _from_byte_planes([decompress(plane) for plane in planes])
                    )
                columns[0][-1] = downcast_unsigned(
                    np.cumsum(columns[0][-1], dtype=np.uint64)
                )
                num_rows += len(columns[0][-1])
            columns = [np.concatenate(column) for column in columns]
            yield cls.of(columns[:num_token_cols], columns[num_token_cols:])

    def plus(self, other: "Tally") -> "Tally":
        """Merge two tallies, summing the counts of matching sequences."""
        tokens = [np.concatenate(pair) for pair in zip(self.tokens, other.tokens)]
        return Tally.of(
            tokens, [np.concatenate(pair) for pair in zip(self.counts, other.counts)]
        )

    def blocks(self, num_shards: int, span: int = 1, lane: int = 0) -> list[dict]:
        """Hash-partition the sequences into one compressed ``block`` per non-empty ``shard``.

        If ``span`` is greater than 1, each group of ``span`` adjacent shards shares a block, and
        ``lane`` selects the shard that receives the block and must redistribute it.
        """
        shard_ids = self.keys % num_shards
        if span > 1:
            shard_ids = (shard_ids // span * span + lane % span) % num_shards
        shard_ids = downcast_unsigned(shard_ids)
        order = _argsort(self.tokens[0])
        order = order.take(np.argsort(shard_ids.take(order), kind="stable"))
        columns = (shard_ids, *self.tokens, *self.counts)
        shard_ids, first_tokens, *other_columns = (
            column.take(order) for column in columns
        )
        starts = find_run_starts(shard_ids)
        deltas = first_tokens - np.roll(first_tokens, 1)
        deltas[starts] = first_tokens[starts]
        compress = zstandard.ZstdCompressor(level=1).compress
        column_planes = [_to_byte_planes(column) for column in (deltas, *other_columns)]

        def encode_block(rows: slice) -> list[list[bytes]]:
            return [
                [compress(plane) for plane in _trim_byte_planes(planes[:, rows])]
                for planes in column_planes
            ]

        row_ranges = pairwise([*starts, len(shard_ids)])
        return [
            {"shard": int(shard_ids[start]), "block": encode_block(slice(start, end))}
            for start, end in row_ranges
        ]


def _argsort(values: np.ndarray) -> np.ndarray:
    """Argsort small integers, shifting them into the high bits so they sort as fast as hashes."""
    unused_bits = 64 - int(values.max(initial=1)).bit_length()
    return argsort_hashes(values.astype(np.uint64) << unused_bits)


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split values into one row per byte position, least significant byte first."""
    return np.stack(
        [(column >> 8 * byte).astype(np.uint8) for byte in range(column.itemsize)]
    )


def _trim_byte_planes(planes: np.ndarray) -> np.ndarray:
    while len(planes) > 1 and not planes[-1].any():
        planes = planes[:-1]
    return planes


def _from_byte_planes(planes: Sequence[bytes]) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    column = np.frombuffer(planes[-1], np.uint8).astype(dtype)
    for plane in reversed(planes[:-1]):
        column <<= 8
        column |= np.frombuffer(plane, np.uint8)
    return column
