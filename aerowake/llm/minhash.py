"""Shingling, MinHash signatures, and approximate and exact similarity checks for candidates."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from aerowake.llm.words import (
    TokenizedTexts,
    hash_columns,
    mix64,
    sorted_unique,
    iter_text_chunks,
)

_SHINGLES_PER_BATCH = 1024
# Number of standard deviations by which signature agreement may fall below the threshold.
_SLACK = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is about two in a million for a pair exactly
    at the threshold, and five in a billion for a pair at 80% similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, with A-Z lowercased."""
        words = TokenizedTexts([text.lower() for text in texts])
        shingle_hashes = mix64(words.windows(self.shingle_words))
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                sets.append(
                    sorted_unique(shingle_hashes[start : end - self.shingle_words + 1])
                )
            else:
                text_hash = xxhash.xxh3_64_intdigest(words.hashes[start:end].tobytes())
                sets.append(np.array([text_hash] if end > start else [], np.uint64))
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum under each universal hash ``a * x + b`` modulo 2 ** 32."""
        num_hashes = self.bands * self.band_rows
        random_bits = hash_columns(
            [np.full(num_hashes, self.seed), np.arange(num_hashes)]
        )[:, None]
        multipliers = random_bits.astype(np.uint32) | 1
        offsets = (random_bits >> 32).astype(np.uint32)
        signatures = np.full(
            (len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                hashed = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                hashed += offsets
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return signatures

    def fingerprints(self, texts: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Compute fingerprints of the binary ``text`` column.

        Returns ``passthrough_cols`` followed by ``n_shingles, digest, buckets, sketch``. Equal
        shingle sets have equal digests. There is one LSH bucket per band, and the sketch holds the
        low byte of each signature value.
        """

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, chunk in iter_text_chunks(batches):
                sets = self.shingle_sets(chunk)
                signatures = self.signatures(sets)
                band_ids = np.tile(np.arange(self.bands), len(sets))
                buckets = hash_columns(
                    [band_ids, *signatures.reshape(-1, self.band_rows).T]
                )
                columns = {name: batch[name] for name in passthrough_cols} | {
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": list(buckets.view(np.int64).reshape(-1, self.bands)),
                    "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
                }
                yield pa.record_batch(columns)

        fingerprint_ddl = (
            "n_shingles long, digest binary, buckets array<long>, sketch binary"
        )
        return texts.mapInArrow(
            compute_fingerprints,
            f"{texts.select(*passthrough_cols).schema.toDDL()}, {fingerprint_ddl}",
        )

    def look_alike(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a mask of the sketches similar enough to ``sketch`` to warrant an exact check."""
        threshold = self.percent / 100
        num_hashes = len(sketch)
        min_matches = num_hashes * threshold - _SLACK * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        return (other_sketches == sketch).sum(axis=1) >= min_matches

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)
