"""Model diagnostics: rule agreement, pairwise comparison, feature drift and recalibration."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.anomaly.cutoffs import compute_exact_cutoffs
from aerowake.anomaly.forest import Model
from aerowake.anomaly.scaler import scaled_features
from aerowake.anomaly.scoring import summarize_scores
from aerowake.functions.periods import HOUR, period_start
from aerowake.functions.validity import has_values, is_trainable
from aerowake.operators.quality import build_feature_structs
from aerowake.schemas import FEATURES, column_names
from aerowake.sources.tables import create_empty_df
from aerowake.workspace import materialize, materialize_with_size

_PAIR_SUMS_SCHEMA = (
    "older_model_id bigint, newer_model_id bigint, records bigint, both_flag bigint, "
    "older_only bigint, newer_only bigint, gaps double"
)
_RAW_SCORES_SCHEMA = "model_id bigint, old_offset double, anomaly_score double"


def compute_rule_agreement(scored: DataFrame) -> DataFrame:
    """Count the records per country flagged by the model, the rules, both or neither."""
    model_flag = F.col("is_anomaly")
    rule_flag = F.col("rule_based_anomaly")
    return scored.groupBy("origin_country").agg(
        F.count("*").alias("records"),
        F.count_if(model_flag & rule_flag).alias("both_flags"),
        F.count_if(model_flag & ~rule_flag).alias("model_only"),
        F.count_if(~model_flag & rule_flag).alias("rule_only"),
        F.count_if(~model_flag & ~rule_flag).alias("unflagged"),
        (F.count_if(model_flag | rule_flag) / F.count("*")).alias("flagged_share"),
    )


def count_flags_by_population(scored: DataFrame) -> DataFrame:
    """Count model flags, grouping records by how they differ from the training data."""
    population = (
        F.when(F.col("on_ground"), "ground")
        .when(F.col("on_ground").isNull(), "unknown")
        .when(~has_values(*FEATURES), "imputed")
        .when(is_trainable(), "like_training")
        .otherwise("implausible")
    )
    return scored.groupBy(population.alias("population")).agg(
        F.count("*").alias("records"),
        F.count_if("is_anomaly").alias("model_flagged"),
        F.avg("anomaly_score").alias("avg_score"),
    )


def compute_feature_drift(
    flights: DataFrame, model: Model, z_threshold: float = 3
) -> DataFrame:
    """Compute the hourly mean and stddev of scaled airborne features (0 and 1 without drift)."""
    scaled = scaled_features(model.feature_means, model.feature_scales)

    def build_drift_metrics(feature: str) -> dict[str, Column]:
        return {
            "records": F.count("*"),
            "scaled_mean": F.avg(feature),
            "scaled_sd": F.stddev_pop(feature),
            "far_out": F.count_if(F.abs(feature) > z_threshold),
        }

    return (
        flights.filter(is_trainable())
        .withColumns(scaled)
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(build_feature_structs(build_drift_metrics).alias("features"))
        .select("hour_start", F.inline("features"))
    )


def compare_models(
    flights: DataFrame, model_blocks: Sequence[Sequence[Model]]
) -> DataFrame:
    """Compare models pairwise. Models must be ordered oldest first, in blocks that fit in a task.

    Each pass scores the records with one or two blocks and computes pairwise sums per batch.
    """

    def generate_passes() -> Iterator[DataFrame]:
        for block_idx, block in enumerate(model_blocks):
            yield _compute_pair_sums(flights, block, [])
            for newer_idx in range(block_idx + 1, len(model_blocks)):
                yield _compute_pair_sums(flights, block, model_blocks[newer_idx])

    counts = (F.sum(name).alias(name) for name in column_names(_PAIR_SUMS_SCHEMA)[2:-1])
    return (
        _run_passes_sequentially(flights, generate_passes(), _PAIR_SUMS_SCHEMA)
        .groupBy("older_model_id", "newer_model_id")
        .agg(*counts, (F.sum("gaps") / F.sum("records")).alias("mean_score_gap"))
    )


def recalibrate(
    samples: DataFrame, model_blocks: Sequence[Sequence[Model]]
) -> DataFrame:
    """Compute the offset at which each model flags the ``CONTAMINATION`` fraction of samples."""
    samples = materialize(samples) if len(model_blocks) > 1 else samples
    passes = (_compute_raw_scores(samples, block) for block in model_blocks)
    raw_scores = materialize_with_size(
        _run_passes_sequentially(samples, passes, _RAW_SCORES_SCHEMA)
    )
    baseline_counts = raw_scores.frame.groupBy("model_id", "old_offset").agg(
        F.count_if(F.col("anomaly_score") < F.col("old_offset")).alias("flagged_before")
    )
    return baseline_counts.join(compute_exact_cutoffs(raw_scores), "model_id").select(
        "model_id",
        "samples",
        "old_offset",
        F.col("cutoff").alias("new_offset"),
        "flagged_before",
        F.col("flagged").alias("flagged_after"),
    )


def _run_passes_sequentially(
    df: DataFrame, passes: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the passes over ``df``, run sequentially to avoid holding all models in memory."""
    results: list[DataFrame] = []
    for next_pass in passes:
        if results:
            results[-1] = materialize(results[-1])
        results.append(next_pass)
    return reduce(DataFrame.union, results, create_empty_df(df.sparkSession, schema))


def _compute_pair_sums(
    flights: DataFrame, block: Sequence[Model], newer_block: Sequence[Model]
) -> DataFrame:
    """Compute pairwise partial sums for ``block`` against ``newer_block`` (or itself, if empty)."""
    model_ids = np.array([model.model_id for model in (*block, *newer_block)])
    num_older = len(block)
    newer_start = num_older if newer_block else 0

    def summarize(scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        flags = scores < 0
        for older in range(num_older):
            newer = slice(max(older + 1, newer_start), None)
            both = (flags[older] & flags[newer]).sum(axis=1)
            exclusive = flags[older].sum() - both, flags[newer].sum(axis=1) - both
            diffs = np.abs(scores[older] - scores[newer]).sum(axis=1)
            sums = np.broadcast_arrays(
                model_ids[older],
                model_ids[newer],
                scores.shape[1],
                both,
                *exclusive,
                diffs
            )
            yield pa.record_batch(
                [column.copy() for column in sums], column_names(_PAIR_SUMS_SCHEMA)
            )

    return summarize_scores(
        flights, [*block, *newer_block], summarize, _PAIR_SUMS_SCHEMA
    )


def _compute_raw_scores(samples: DataFrame, models: Sequence[Model]) -> DataFrame:
    model_metadata = [(model.model_id, model.score_offset) for model in models]

    def to_record_batches(scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        for metadata, model_scores in zip(model_metadata, scores):
            metadata_columns = (
                pa.repeat(value, len(model_scores)) for value in metadata
            )
            yield pa.record_batch(
                [*metadata_columns, model_scores], column_names(_RAW_SCORES_SCHEMA)
            )

    zero_offset_models = [replace(model, score_offset=0.0) for model in models]
    return summarize_scores(
        samples, zero_offset_models, to_record_batches, _RAW_SCORES_SCHEMA
    )
