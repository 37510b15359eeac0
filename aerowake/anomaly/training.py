"""Model training: select samples, fit a scaler, build a forest and compute the score cutoff."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.anomaly.cutoffs import CONTAMINATION, compute_exact_cutoffs
from aerowake.anomaly.forest import Model
from aerowake.anomaly.growing import MAX_SAMPLE_SIZE, SEED, TREE_COUNT, grow_trees
from aerowake.anomaly.scaler import fit_scalers, scaled_features, explode_scaler
from aerowake.anomaly.scoring import with_anomaly_score
from aerowake.functions.validity import is_trainable
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_latest_per_key
from aerowake.schemas import FEATURES
from aerowake.workspace import materialize, materialize_with_size

MIN_SAMPLES = 50

_log = logging.getLogger(__name__)


class TooFewSamples(ValueError):
    """Raised when there are too few samples to train a model."""


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its training samples and the number of samples flagged as anomalies."""

    model: Model
    samples: DataFrame
    sample_count: int
    flagged: int

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean, scale and the overall training statistics."""
        stats = {
            "feature_means": self.model.feature_means,
            "feature_scales": self.model.feature_scales,
            "samples": self.sample_count,
            "score_offset": self.model.score_offset,
            "flagged": self.flagged,
        }
        return explode_scaler(spark.createDataFrame(pa.Table.from_pylist([stats])))


def select_training_samples(
    flights: DataFrame,
    ids: Sequence[str],
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the latest trainable record for each aircraft within each ``per`` group.

    Deduplicating by aircraft prevents frequent reporters from biasing the model. Timestamp ties
    are broken by the highest ``ids``. Columns in ``keep`` are passed through.
    """
    trainable_df = flights.filter(is_trainable())
    trainable_df = trainable_df.select(
        *ids, *per, "icao24", "position_time", *FEATURES, *keep
    )
    return get_latest_per_key(trainable_df, [*per, "icao24"], ["position_time", *ids])


def mark_samples(df: DataFrame, samples: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Add an ``in_training`` flag for rows found in ``samples``, using ``ids`` as join keys."""
    training_flags = samples.select(*ids, F.lit(True).alias("in_training"))
    return lookup_join(df, training_flags, ids, skewed=False).fillna(
        {"in_training": False}
    )


def training_readiness() -> Column:
    """Return no_data, too_few or ready based on the ``records`` and ``samples`` counts."""
    return (
        F.when(F.col("records") == 0, "no_data")
        .when(F.col("samples") < MIN_SAMPLES, "too_few")
        .otherwise("ready")
    )


def require_samples(sample_count: int) -> None:
    """Raise ``TooFewSamples`` if there are fewer than ``MIN_SAMPLES`` samples."""
    if sample_count < MIN_SAMPLES:
        raise TooFewSamples(
            f"found {sample_count} training samples, need at least {MIN_SAMPLES}"
        )


def new_model_id() -> int:
    """Generate a time-based ID to avoid collisions with earlier saves, including partial ones."""
    return time.time_ns() // 1000


def train(
    samples: DataFrame,
    tree_count: int = TREE_COUNT,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> TrainingResult:
    """Train a model on ``select_training_samples`` output without collecting it to the driver."""
    samples = materialize(samples)
    sample_count, means, scales = fit_scalers(samples).first()
    require_samples(sample_count)

    scaled_df = samples.withColumns(scaled_features(means, scales))
    trees = grow_trees(
        _with_single_model_id(scaled_df, sample_count), trees=tree_count, seed=seed
    )
    model = Model(
        model_id=new_model_id(),
        saved_at=datetime.now(UTC),
        sample_size=min(sample_count, MAX_SAMPLE_SIZE),
        score_offset=0.0,
        feature_means=means,
        feature_scales=scales,
        trees=trees.drop("layout")
        .toArrow()
        .sort_by("tree_id")["nodes"]
        .combine_chunks(),
    )

    raw_scores = with_anomaly_score(_with_single_model_id(samples, sample_count), model)
    cutoff_row = compute_exact_cutoffs(
        materialize_with_size(raw_scores.select("model_id", "anomaly_score")),
        contamination,
    ).first()
    flagged_pct = 100 * cutoff_row.flagged / sample_count
    _log.info(
        "trained on %d samples, %d flagged (%.1f%%)",
        sample_count,
        cutoff_row.flagged,
        flagged_pct,
    )
    return TrainingResult(
        replace(model, score_offset=cutoff_row.cutoff),
        samples,
        sample_count,
        cutoff_row.flagged,
    )


def build_forest_nodes(samples: DataFrame, id_column: str) -> DataFrame:
    """Build a forest on unscaled ``samples`` and return its nodes, with ``members`` for leaves."""
    materialized = materialize_with_size(samples)
    require_samples(materialized.rows)
    trees = grow_trees(
        _with_single_model_id(materialized.frame, materialized.rows), id_column
    )
    is_split = F.col("nodes.feature_no") >= 0
    return trees.select("tree_id", F.inline(F.arrays_zip("nodes", "layout"))).select(
        F.col("tree_id").cast("int").alias("tree_no"),
        "layout.node_no",
        F.get(F.lit(list(FEATURES)), "nodes.feature_no").alias("feature"),
        F.when(is_split, F.col("nodes.threshold")).alias("threshold"),
        "nodes.n_samples",
        F.when(~is_split, F.col("layout.members")).alias("members"),
    )


def _with_single_model_id(samples: DataFrame, sample_count: int) -> DataFrame:
    return samples.withColumns(
        {"model_id": F.lit(0).cast("bigint"), "samples": F.lit(sample_count)}
    )
