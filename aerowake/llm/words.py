"""Tokenize batches of text into words and n-grams, represented as NumPy arrays of 64-bit hashes."""

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables that mark which byte values are part of a word.
NON_WHITESPACE_TABLE = bytes(chr(code) not in string.whitespace for code in range(256))
ALPHANUMERIC_TABLE = bytes(code > 127 or chr(code).isalnum() for code in range(256))

CHUNK_BYTES = 1 << 20

_ROW_BYTES = 256
# Rows hashed at a time, small enough to stay in the CPU cache between mixing steps.
_CACHED_ROWS = 8192
_MAX_PACKED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // chunk_bytes
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            chunk = batch.slice(start, end - start)
            yield chunk, chunk["text"].to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    for shift, factor in _SPLITMIX_STEPS:
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one 64-bit hash per row across the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHED_ROWS):
        rows = slice(start, start + _CACHED_ROWS)
        for column in columns:
            hashes[rows] = mix64(
                hashes[rows] ^ column[rows].astype(np.uint64, copy=False)
            )
    return hashes


def count_bytes(texts: Sequence[bytes]) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort uniformly distributed values, about twice as fast as ``argsort``.

    Each value's index is packed into its low bits so that a plain vectorized sort can be used.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    presorted = hashes.take(order)
    return (
        order
        if (presorted[:-1] <= presorted[1:]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into that array."""
    order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[order])
    inverse_indices = np.empty(len(hashes), np.int64)
    inverse_indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(hashes))
    )
    return hashes[order[starts]], inverse_indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


class TokenizedTexts:
    """The word hashes of a batch of texts, stored in one flat array.

    ``hashes[bounds[i]:bounds[i + 1]]`` holds the ``counts[i]`` words of text ``i``.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes = NON_WHITESPACE_TABLE
    ):
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_byte_table), np.bool_)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - starts
        self.bounds = np.searchsorted(
            starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_spans(data, starts, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def windows(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams may cross text boundaries."""
        hashes = self.hashes.copy()
        for offset in range(1, ngram_size):
            hashes *= _GOLDEN_RATIO_64
            hashes[:-offset] += self.hashes[offset:]
        return hashes

    def in_repeats(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        text_indices = self.owners()
        valid_starts = np.flatnonzero(
            np.arange(len(text_indices)) + ngram_size <= self.bounds[1:][text_indices]
        )
        keys = hash_columns(
            [text_indices[valid_starts], self.windows(ngram_size)[valid_starts]]
        )
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        repeat_starts = valid_starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        is_covered = np.zeros(len(text_indices), np.bool_)
        for offset in range(ngram_size):
            is_covered[repeat_starts + offset] = True
        return is_covered


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps, falling back to per-word xxHash for very long ones."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * _GOLDEN_RATIO_64 ^ prefixes)
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_PACKED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        chunks = (
            uint64_view[starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
