"""Train an unpruned modified Kneser-Ney model on a whole corpus.

The first pass counts the vocabulary and assigns ids by frequency. The second counts the
highest-order n-grams. Each lower order is derived from the one above: every distinct n-gram adds
one to its suffix's continuation count, and its own count to its context's statistics.

Every shuffle is partitioned by the hash of the whole sequence, after map-side aggregation. A
frequent word or context therefore costs one row per task, which avoids skew. Rows are aggregated
incrementally, so a shard's memory use doesn't grow with the number of upstream tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from aerowake.llm.frames import utf8
from aerowake.llm.hash_arrays import HashArrays, downcast_unsigned, write_shard
from aerowake.llm.ngram_model import (
    CONTEXT_COLUMNS,
    FIRST_WORD_ID,
    NgramModel,
    pad_starts,
    table_folder,
    tokenize,
)
from aerowake.llm.tallies import BLOCK_TYPE, Tally
from aerowake.llm.words import factorize_hashes, hash_columns, iter_text_chunks
from aerowake.session import session_defaults
from aerowake.sources.folders import Folder

ORDER = 3
TOKENS_PER_SHARD = 1_500_000
FAN_OUT = 4096

# Default discounts for when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_COUNT_CHUNK_BYTES = 8 << 20

# Delete a job's shuffle files once its tables are written, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Statistics of a finalized shard: the sum of its counts, and how many are 1, 2, 3, 4 and greater.
_STATS_COLUMNS = ("total", "ones", "twos", "threes", "fours", "more")
_MESSAGE_SCHEMA = pa.schema(
    [
        ("shard", "int32"),
        ("block", BLOCK_TYPE),
        *((name, "int64") for name in ("order", *_STATS_COLUMNS)),
    ]
)

# Finalizes a shard, given its id and tally. Returns its counts and the blocks for the next order.
ShardFinalizer = Callable[[int, Tally], tuple[np.ndarray, list[dict]]]


@dataclass(frozen=True)
class _ShardRouter:
    """Routes partial counts to shards, using a two-stage shuffle above ``fan_out`` shards.

    If every task wrote to every shard, the number of blocks would grow quadratically with corpus
    size and blocks would shrink to single n-grams. With two stages, each task writes to about
    ``sqrt(shards)`` partitions.
    """

    shards: int
    fan_out: int

    @property
    def span(self) -> int:
        return 1 if self.shards <= self.fan_out else math.ceil(math.sqrt(self.shards))

    def send(
        self, tokens: Sequence[np.ndarray], counts: Sequence[np.ndarray]
    ) -> list[dict]:
        """Aggregate counts into blocks for the shuffle.

        Intermediate partitions depend only on the partition id, so retries are deterministic.
        """
        partition_id = TaskContext.get().partitionId()
        return Tally.of(tokens, counts).blocks(self.shards, self.span, partition_id)


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Train a model on ``docs`` and write it to a new or empty ``folder`` shared by all executors.

    Tokens are the words, with A-Z lowercased, plus an end token. Null text is treated as empty,
    and duplicate rows are counted every time. Empty input gives a model with an empty vocabulary.
    ``tokens_per_shard`` bounds task memory, and with more than ``fan_out`` shards each order takes
    two shuffles instead of one. Neither setting affects the counts.
    """
    if Folder(docs.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(utf8())
    vocabulary_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocabulary_stats = _count_vocabulary(
        texts, folder, _ShardRouter(vocabulary_shards, fan_out)
    )
    num_tokens, *counts_of_counts = _collect_order_stats(vocabulary_stats)[0]
    shards = max(math.ceil(num_tokens / tokens_per_shard), vocabulary_shards)
    router = _ShardRouter(shards, fan_out)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashArrays(table_folder(folder, 0), vocabulary_shards, 2)
        for batch, _ in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            ngram_chunks = [
                _extract_ngrams(chunk, vocabulary, order)
                for _, chunk in iter_text_chunks([batch])
            ]
            yield _count_into_blocks(
                [np.concatenate(column) for column in zip(*ngram_chunks)], router
            )

    messages = texts.mapInArrow(count_ngrams, from_arrow_schema(_MESSAGE_SCHEMA))
    for n in range(order, 0, -1):
        messages = _finalize_order(messages, router, folder, n, is_highest=n == order)
    stats_by_order = _collect_order_stats(messages)

    total, ones, twos, *three_plus = stats_by_order[1]
    discounts = [
        estimate_discounts(stats_by_order[n][1:5]) for n in range(1, order + 1)
    ]
    root_stats = [total, ones, twos, sum(three_plus)]
    model = NgramModel(
        folder,
        num_tokens,
        sum(counts_of_counts),
        vocabulary_shards,
        shards,
        discounts,
        root_stats,
    )
    model.save()
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with a count of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_vocabulary(texts: DataFrame, folder: str, router: _ShardRouter) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            hashes = [tokenize(chunk)[0] for _, chunk in iter_text_chunks([batch])]
            yield _count_into_blocks([np.concatenate(hashes)], router)

    def assign_word_ids(shard: int, words: Tally) -> tuple[np.ndarray, list[dict]]:
        """Give frequent words small ids, which compress well, without a global sort."""
        counts = words.counts[0]
        ids = np.empty(len(words.keys), np.int64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            np.arange(len(ids)) * router.shards + shard
        )
        values = [ids + FIRST_WORD_ID, counts]
        write_shard(table_folder(folder, 0), shard, words.keys, values, np.uint64)
        return counts, []

    messages = texts.mapInArrow(count_words, from_arrow_schema(_MESSAGE_SCHEMA))
    return _finalize_shards(messages, router, 0, (1, 1), assign_word_ids)


def _extract_ngrams(
    texts: Sequence[bytes], vocabulary: HashArrays, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one column of ids per n-gram position."""
    hashes, lengths = tokenize(texts)
    unique_words, word_indices = factorize_hashes(hashes)
    ids = downcast_unsigned(vocabulary.look_up(hash_columns([unique_words]))[:, 0])
    padded, positions = pad_starts(ids[word_indices], lengths, order)
    return [padded[positions - offset] for offset in reversed(range(order))]


def _count_into_blocks(
    tokens: list[np.ndarray], router: _ShardRouter
) -> pa.RecordBatch:
    blocks = router.send(tokens, [np.ones(len(tokens[0]), np.uint8)])
    return pa.RecordBatch.from_pylist(blocks, _MESSAGE_SCHEMA)


def _finalize_order(
    messages: DataFrame, router: _ShardRouter, folder: str, order: int, is_highest: bool
) -> DataFrame:
    def finalize(shard: int, ngrams: Tally) -> tuple[np.ndarray, list[dict]]:
        write_shard(
            table_folder(folder, order), shard, ngrams.keys, ngrams.counts, np.uint32
        )
        observed = np.flatnonzero(ngrams.counts[0])
        counts = ngrams.counts[0][observed]
        tokens = [column[observed] for column in ngrams.tokens]
        if order == 1:
            return counts, []
        zeros = np.zeros(len(counts), np.uint8)
        suffixes = router.send(tokens[1:], [zeros + 1, *[zeros] * CONTEXT_COLUMNS])
        contexts = router.send(
            tokens[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]
        )
        return counts, suffixes + contexts

    widths = order, 1 if is_highest else 1 + CONTEXT_COLUMNS
    return _finalize_shards(messages, router, order, widths, finalize)


def _finalize_shards(
    messages: DataFrame,
    router: _ShardRouter,
    order: int,
    widths: tuple[int, int],
    finalize: ShardFinalizer,
) -> DataFrame:
    """Aggregate and finalize each shard's blocks in a single task.

    ``widths`` gives the number of token columns and count columns in a block. Statistics from
    earlier orders are passed through.
    """

    def combine_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_rows: list[dict] = []
        for partial_sum in Tally.partial_sums(_blocks(batches, stats_rows), *widths):
            yield pa.RecordBatch.from_pylist(
                partial_sum.blocks(router.shards), _MESSAGE_SCHEMA
            )
        yield pa.RecordBatch.from_pylist(stats_rows, _MESSAGE_SCHEMA)

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        stats_rows = []
        partial_sums = Tally.partial_sums(_blocks(batches, stats_rows), *widths)
        counts, next_blocks = finalize(shard, reduce(Tally.plus, partial_sums))
        counts_of_counts = np.bincount(
            np.minimum(counts, 5).astype(np.uint8), minlength=6
        )[1:]
        shard_stats = dict(
            zip(_STATS_COLUMNS, [int(counts.sum()), *counts_of_counts.tolist()])
        )
        stats_rows.append({"shard": shard, "order": order} | shard_stats)
        yield pa.RecordBatch.from_pylist(next_blocks + stats_rows, _MESSAGE_SCHEMA)

    for stage in (combine_blocks, reduce_shard) if router.span > 1 else (reduce_shard,):
        messages = messages.repartitionById(router.shards, "shard").mapInArrow(
            stage, messages.schema
        )
    return messages


def _blocks(
    batches: Iterable[pa.RecordBatch], stats_rows: list[dict]
) -> Iterator[list]:
    """Yield each message's block, appending messages without one to ``stats_rows``."""
    for batch in batches:
        for message in batch.to_pylist():
            if message["block"]:
                yield message["block"]
            else:
                stats_rows.append(message)


def _collect_order_stats(messages: DataFrame) -> dict[int, list[int]]:
    """Trigger the counting job and sum the shard statistics by n-gram order."""
    with session_defaults(messages.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return {
            order: sums
            for order, *sums in messages.groupBy("order").sum(*_STATS_COLUMNS).collect()
        }
