"""Document scoring with a persisted n-gram model whose tables are memory-mapped by workers.

If a worker can map all shards, texts are scored without a shuffle. For larger models, tokens are
shuffled to the shard of each of their n-grams and contexts in turn, so that each task maps only a
few shards.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import utf8
from aerowake.llm.hash_arrays import MAX_MAPPED_SHARDS, HashArrays
from aerowake.llm.ngram_model import START_ID, NgramModel, pad_starts, tokenize
from aerowake.llm.words import factorize_hashes, hash_columns, iter_text_chunks

_SCORE_CHUNK_BYTES = 2 << 20
_BASE_SMOOTHING = 0.1
_WORD_STATS_SCHEMA = "n_tokens long, n_known long, base_score double"


def score_documents(
    docs: DataFrame, model: NgramModel, mapped_shards: int = MAX_MAPPED_SHARDS
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each document.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a
    unigram model with add-0.1 smoothing. A model with up to ``mapped_shards`` shards needs no
    shuffle. A larger one shuffles the tokens about twice per order and produces the same scores.

    A null or empty text consists of only the end token. Out-of-vocabulary words have a nonzero
    probability, so scores are always finite; a model trained on no text scores 0. Rows are scored
    independently, including those with null or duplicate ids. Empty input returns no rows.
    """
    texts = docs.select("doc_id", utf8())
    if model.shards <= mapped_shards:
        scored = _score_without_shuffle(texts, model, with_ngrams=True)
    else:
        texts = texts.withColumn(
            "key", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
        )
        tokens = _score_tokens_sharded(texts.drop("doc_id"), model)
        mean_scores = tokens.groupBy("key").agg(F.avg(F.log10("chance")).alias("score"))
        scored = (
            _score_without_shuffle(texts, model, with_ngrams=False)
            .join(mean_scores, "key")
            .drop("key")
        )
        scored = scored.withColumn("score", F.col("score") * F.col("n_tokens"))
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _Chunk(NamedTuple):
    """A batch of tokenized texts.

    ``ids`` and ``counts`` describe the distinct words, and ``word_at`` maps each token to its
    index among them.
    """

    rows: pa.RecordBatch
    lengths: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    word_at: np.ndarray


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[_Chunk]:
    vocabulary = model.vocabulary()
    for batch, texts in iter_text_chunks(batches, _SCORE_CHUNK_BYTES):
        hashes, lengths = tokenize(texts)
        unique_hashes, word_indices = factorize_hashes(hashes)
        ids, counts = vocabulary.look_up(hash_columns([unique_hashes])).T
        yield _Chunk(batch.drop_columns("text"), lengths, ids, counts, word_indices)


def _score_without_shuffle(
    texts: DataFrame, model: NgramModel, with_ngrams: bool
) -> DataFrame:
    """Replace ``text`` with its unigram statistics, plus ``score`` if ``with_ngrams`` is set."""
    smoothed_total = model.tokens + _BASE_SMOOTHING * (model.vocabulary_size + 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [model.table(order + 1) for order in range(model.order)]
        for chunk in _iter_chunks(batches, model):
            base_scores = np.log10((chunk.counts + _BASE_SMOOTHING) / smoothed_total)
            is_known = np.minimum(chunk.counts, 1)
            per_token = {
                "n_known": is_known[chunk.word_at],
                "base_score": base_scores[chunk.word_at],
            }
            if with_ngrams:
                per_token["score"] = np.log10(_chances(chunk, model, tables))
            offsets = np.cumsum(chunk.lengths) - chunk.lengths
            sums = {
                name: np.add.reduceat(values, offsets)
                for name, values in per_token.items()
            }
            yield pa.record_batch(
                _batch_to_columns(chunk.rows) | {"n_tokens": chunk.lengths} | sums
            )

    fields = [
        texts.drop("text").schema.toDDL(),
        _WORD_STATS_SCHEMA,
        *["score double"] * with_ngrams,
    ]
    return texts.mapInArrow(score_batches, ", ".join(fields))


def _chances(chunk: _Chunk, model: NgramModel, tables: list[HashArrays]) -> np.ndarray:
    """Compute token probabilities order by order, starting from the uniform distribution.

    Each n-gram's table row also provides the context statistics for the next token.
    """
    padded, positions = pad_starts(chunk.ids[chunk.word_at], chunk.lengths, model.order)
    entries = tables[0].look_up(hash_columns([np.append(chunk.ids, START_ID)]))
    probs = model.interpolate(
        1, np.full(len(entries), model.uniform_chance), entries[:, 0]
    )

    probs = probs[chunk.word_at]
    entry_indices = np.full(len(padded), len(chunk.ids))
    entry_indices[positions] = chunk.word_at
    context_indices = entry_indices[positions - 1]
    for order in range(2, model.order + 1):
        context_stats = entries.take(context_indices, axis=0)[:, 1:]
        ngram_columns = [np.roll(padded, lag) for lag in reversed(range(order))]
        entries = tables[order - 1].look_up(hash_columns(ngram_columns))
        context_indices = positions - 1
        probs = model.interpolate(order, probs, entries[positions, 0], context_stats)
    return probs


class _LookupStage(NamedTuple):
    """A stage that looks up each token's n-gram of a given ``order``, or that n-gram's context."""

    order: int
    for_context: bool

    def keys(self, tokens: Mapping[str, pa.Array]) -> np.ndarray:
        lags = reversed(range(self.for_context, self.order))
        return hash_columns([np.asarray(tokens[f"back_{lag}"]) for lag in lags])

    def address(self, tokens: dict[str, pa.Array], n_shards: int) -> pa.RecordBatch:
        return pa.record_batch(
            tokens | {"shard": (self.keys(tokens) % n_shards).astype(np.int32)}
        )


def _score_tokens_sharded(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Return one row per token with its text's ``key`` and its final probability (``chance``)."""
    orders = range(2, model.order + 1)
    stages = [
        _LookupStage(1, False),
        *(
            _LookupStage(order, for_context)
            for order in orders
            for for_context in (False, True)
        ),
    ]

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lengths, ids, _, word_indices in _iter_chunks(batches, model):
            padded, positions = pad_starts(ids[word_indices], lengths, model.order)
            tokens = {
                f"back_{lag}": padded[positions - lag] for lag in range(model.order)
            } | {
                "key": batch["key"].take(np.repeat(np.arange(len(batch)), lengths)),
                "count": np.zeros(len(positions), np.int64),
                "chance": np.full(len(positions), model.uniform_chance),
            }
            yield stages[0].address(tokens, model.shards)

    lag_fields = ", ".join(f"back_{lag} long" for lag in range(model.order))
    schema = f"{lag_fields}, {texts.select('key').schema.toDDL()}, count long, chance double, shard int"
    tokens = texts.mapInArrow(explode_tokens, schema)
    for stage, next_stage in zip(stages, [*stages[1:], None]):
        tokens = _run_lookup_stage(tokens, model, stage, next_stage)
    return tokens


def _run_lookup_stage(
    tokens: DataFrame,
    model: NgramModel,
    stage: _LookupStage,
    next_stage: _LookupStage | None,
) -> DataFrame:
    """Shuffle tokens by shard and run the lookup for ``stage``.

    Adaptive query execution splits a partition skewed by a frequent word across multiple tasks
    that map the same shard.
    """

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table(stage.order - stage.for_context)
        for columns in map(_batch_to_columns, batches):
            entries = table.look_up(stage.keys(columns))
            if not stage.for_context:
                columns["count"] = entries[:, 0]
            if stage.for_context or stage.order == 1:
                lower_probs = np.asarray(columns["chance"])
                counts = np.asarray(columns["count"])
                columns["chance"] = model.interpolate(
                    stage.order, lower_probs, counts, entries[:, 1:]
                )
            yield (
                next_stage.address(columns, model.shards)
                if next_stage
                else pa.record_batch(columns)
            )

    shuffled = tokens.hint(
        "rebalance", model.shards, F.col("shard")
    ).sortWithinPartitions("shard")
    return shuffled.mapInArrow(look_up_batches, tokens.schema)


def _batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))
