"""Grouped training: one model per country or per hour, all in a single job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.anomaly.cutoffs import compute_exact_cutoffs
from aerowake.anomaly.growing import MAX_SAMPLE_SIZE, grow_trees
from aerowake.anomaly.scaler import fit_scalers, scaled_features
from aerowake.anomaly.scoring import score_by_model
from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import (
    MIN_SAMPLES,
    new_model_id,
    require_samples,
    select_training_samples,
)
from aerowake.functions.periods import HOUR, period_start
from aerowake.operators.joins import lookup_join
from aerowake.schemas import FEATURES
from aerowake.workspace import Measured, materialize, materialize_with_size

_SAMPLE_COLUMNS = ("state_id", "icao24", *FEATURES)
_SCALER_COLUMNS = ("feature_means", "feature_scales")


@dataclass(frozen=True)
class _GroupTrainingResult:
    models: DataFrame
    trees: DataFrame
    scored: DataFrame


def score_by_country(flights: DataFrame, store: ModelStore) -> DataFrame:
    """Train and save per-country models, and score each training sample with its country's model.

    Countries with too few samples, and samples without a country, fall back to a global model
    whose ``model_country`` is null.
    """
    samples = materialize_with_size(
        select_training_samples(flights, ["state_id"], keep=["origin_country"])
    )
    require_samples(samples.rows)

    # Each sample is used to train the global model and, if it has a country, that country's model.
    model_countries = F.array_distinct(F.array(F.lit(None), F.trim("origin_country")))
    model_samples = samples.frame.select(
        *_SAMPLE_COLUMNS, F.explode(model_countries).alias("model_country")
    )
    model_samples = model_samples.withColumn(
        "model_id", F.xxhash64(F.lit(new_model_id()), "model_country")
    )
    scalers = materialize_with_size(
        fit_scalers(model_samples, "model_id", "model_country")
    )
    result = _train_group_models(
        model_samples.withColumn("teaches", F.lit(True)), scalers
    )
    store.save_all(result.models, result.trees)

    most_specific = F.max(F.struct("model_country", "anomaly_score", "is_anomaly"))
    scored = result.scored.filter(F.col("anomaly_score").isNotNull())
    return (
        scored.groupBy("state_id")
        .agg(most_specific.alias("own"))
        .select("state_id", "own.*")
    )


def backtest_hourly(flights: DataFrame) -> DataFrame:
    """Score each hour's samples with a model trained only on the previous hour."""
    hourly = flights.withColumn("hour_start", period_start("received_at", HOUR))
    samples = materialize(
        select_training_samples(hourly, ["state_id"], per=["hour_start"])
    )

    # Each sample is used to train its own hour's model and is scored by the previous hour's.
    hour = F.unix_seconds("hour_start")
    model_samples = samples.select(
        *_SAMPLE_COLUMNS, "hour_start", F.explode(F.lit([True, False])).alias("teaches")
    ).withColumn("model_id", F.when(F.col("teaches"), hour).otherwise(hour - HOUR))
    scalers = materialize_with_size(
        fit_scalers(model_samples.filter("teaches"), "model_id")
    )
    return (
        _train_group_models(model_samples, scalers)
        .scored.filter(~F.col("teaches"))
        .withColumn("trained_on", F.coalesce("samples", F.lit(0)))
        .select("state_id", "hour_start", "trained_on", "anomaly_score", "is_anomaly")
    )


def _train_group_models(samples: DataFrame, scalers: Measured) -> _GroupTrainingResult:
    """Train each ``model_id`` on the rows marked ``teaches``, and score all rows in one pass.

    Rows whose model has too few samples get a null score.
    """
    has_min_samples = F.col("samples") >= MIN_SAMPLES
    with_scalers = lookup_join(
        samples, scalers.select("model_id", "samples", *_SCALER_COLUMNS), ["model_id"]
    )
    scaled = with_scalers.withColumns(scaled_features(*map(F.col, _SCALER_COLUMNS)))
    metadata = {
        "saved_at": F.current_timestamp(),
        "sample_size": F.least("samples", F.lit(MAX_SAMPLE_SIZE)).cast("int"),
    }
    trees = grow_trees(scaled.filter(F.col("teaches") & has_min_samples)).drop("layout")
    forests = materialize_with_size(
        lookup_join(trees, scalers, ["model_id"]).withColumns(
            {**metadata, "score_offset": F.lit(0.0)}
        )
    )

    raw_scores = materialize_with_size(
        score_by_model(with_scalers.drop(*_SCALER_COLUMNS), forests).drop(
            "icao24", *FEATURES
        )
    )
    cutoffs = compute_exact_cutoffs(
        raw_scores.filter(F.col("teaches") & has_min_samples)
    )
    offsets = materialize_with_size(
        cutoffs.select("model_id", F.col("cutoff").alias("score_offset"))
    )
    score = F.col("anomaly_score") - F.col("score_offset")
    return _GroupTrainingResult(
        models=lookup_join(scalers.frame, offsets, ["model_id"], "inner").withColumns(
            metadata
        ),
        trees=forests.frame.select("tree_id", "model_id", "nodes"),
        scored=lookup_join(raw_scores.frame, offsets, ["model_id"]).withColumns(
            {"anomaly_score": score, "is_anomaly": score < 0}
        ),
    )
