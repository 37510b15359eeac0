"""Jobs that apply a scaler or a model to stored flight history and save the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.anomaly.forest import Model
from aerowake.anomaly.scaler import fit_scalers, scaled_features
from aerowake.anomaly.scoring import with_anomaly_score, with_flags
from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import mark_samples, select_training_samples
from aerowake.functions.periods import BATCH_SECONDS, period_start
from aerowake.functions.rules import is_flagged
from aerowake.jobs.trainer import train_on_archive
from aerowake.operators.alerts import summarize_batches
from aerowake.operators.cleaning import clean_flights
from aerowake.operators.panels import FEED_COLUMNS
from aerowake.sources.versioned import replace_table


def standardize(states: DataFrame, scaler_path: str) -> DataFrame:
    """Fit a scaler on the training set, save it, and return each clean record's scaled features."""
    scaler_stats = fit_scalers(select_training_samples(states, ["state_id"]))
    sample_count, means, scales = replace_table(scaler_stats, scaler_path).first()
    scaled_cols = scaled_features(means, scales)
    flights = clean_flights(states).filter(F.lit(sample_count > 0))
    return flights.select(
        "state_id", *(col.alias(f"z_{name}") for name, col in scaled_cols.items())
    )


def score_history(states: DataFrame, model: Model | None, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each clean record's score; empty if there is no model."""
    scored = with_anomaly_score(clean_flights(states), model)
    model_id = F.lit(model and model.model_id).cast("bigint").alias("model_id")
    scores = scored.select(
        "state_id", model_id, "mean_path", "anomaly_score", "is_anomaly"
    )
    return replace_table(scores, path)


def retrain_and_rescore(states: DataFrame, store: ModelStore, path: str) -> DataFrame:
    """Train, save and reload a model, then overwrite the table at ``path`` with its scores."""
    training_result = train_on_archive(states, store)
    scored = with_anomaly_score(clean_flights(states), store.required())
    scores = mark_samples(scored, training_result.samples, ["state_id"])
    output_cols = ("state_id", "in_training", "anomaly_score", "is_anomaly")
    return replace_table(scores.select(*output_cols), path)


def list_flagged(flights: DataFrame, model: Model | None, path: str) -> DataFrame:
    """Write the flagged rows of cleaned ``flights`` with their batch and return per-batch counts."""
    batched = flights.withColumn(
        "batch_start", period_start("received_at", BATCH_SECONDS)
    )
    flagged = with_flags(batched, model).filter(is_flagged())
    alerts = replace_table(
        flagged.select("batch_start", "state_id", "icao24", *FEED_COLUMNS), path
    )
    return summarize_batches(batched, alerts)
