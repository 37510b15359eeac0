"""Plans for training and evaluating anomaly models and scoring the archive."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.anomaly import clipping, cutoffs, diagnostics, families, scoring, training
from aerowake.anomaly.regimes import flight_regimes
from aerowake.anomaly.store import ModelBlocks, ModelStore
from aerowake.functions.validity import is_trainable
from aerowake.jobs import scoring as jobs
from aerowake.jobs.history import ScoredHistory
from aerowake.jobs.trainer import train_on_snapshots
from aerowake.operators.snapshots import summarize_collection_runs
from aerowake.plans.inputs import archive, read_clean_archive, read_scored_archive
from aerowake.schemas import FEATURES
from aerowake.sources.tables import read_table
from aerowake.workspace import create_scratch_dir


def collect_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each polling run would collect enough training data, and in how many calls."""
    runs = summarize_collection_runs(
        read_table(spark, data_dir, "api_snapshots", spread=True)
    )
    return runs.withColumn("status", training.training_readiness())


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline training set: each aircraft's latest complete airborne record."""
    return training.select_training_samples(archive(spark, data_dir), ["state_id"])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the training set, and apply it to every cleaned record."""
    return jobs.standardize(
        archive(spark, data_dir), create_scratch_dir(spark, "scaler")
    )


def fit_clipped_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit feature means and scales on airborne records, clipping outliers such as sensor spikes."""
    return clipping.fit_clipped_scaler(archive(spark, data_dir).filter(is_trainable()))


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training set and return its nodes, with thresholds in original units."""
    nodes = training.build_forest_nodes(training_set(spark, data_dir), "state_id")
    return nodes.withColumnRenamed("members", "state_ids")


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all API responses, and return the training summary."""
    snapshots = read_table(spark, data_dir, "api_snapshots", spread=True)
    return train_on_snapshots(snapshots, _create_scratch_model_store(spark)).summary(
        spark
    )


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the archive, reload it, and rescore all history with it."""
    states = archive(spark, data_dir, spread=True)
    return jobs.retrain_and_rescore(
        states, _create_scratch_model_store(spark), create_scratch_dir(spark, "scores")
    )


def train_country_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training set with one saved model per country, since baselines differ by fleet."""
    return families.score_by_country(
        archive(spark, data_dir), _create_scratch_model_store(spark)
    )


def hourly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining by scoring each hour with the previous hour's model."""
    return families.backtest_hourly(archive(spark, data_dir))


def cluster_flight_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne records into five flight regimes, with each record's centroid distance."""
    return flight_regimes(archive(spark, data_dir).filter(is_trainable()), "state_id")


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current model's score for every cleaned record; no model means no scores."""
    model = ModelStore(spark, data_dir).current()
    states = archive(spark, data_dir, spread=True)
    return jobs.score_history(states, model, create_scratch_dir(spark, "scores"))


def expire_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored history after deleting unflagged records older than six hours."""
    history = ScoredHistory(spark, create_scratch_dir(spark, "history"))
    history.append(read_scored_archive(spark, data_dir))
    history.expire()
    return history.read()


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past alerts by scoring each record with the model active when it was received."""
    store = ModelStore(spark, data_dir)
    flights = store.with_model_in_force(
        read_clean_archive(spark, data_dir, spread=True), "received_at"
    )
    flights = flights.select("state_id", "model_id", *FEATURES)
    return scoring.score_by_model(flights, store.forests()).drop(*FEATURES)


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature that most often isolates each record flagged by the model."""
    model = ModelStore(spark, data_dir).current()
    explained = scoring.explained_anomalies(
        read_clean_archive(spark, data_dir, spread=True), model
    )
    return explained.select(
        "state_id", "anomaly_score", "top_feature", "isolating_trees"
    )


def recalibrate_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset at which each stored model would flag 5% of the current training set."""
    blocks = ModelBlocks(ModelStore(spark, data_dir).forests())
    return diagnostics.recalibrate(training_set(spark, data_dir), blocks)


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 5th and 10th percentiles of the anomaly score per hour."""
    return cutoffs.estimate_hourly_cutoffs(read_scored_archive(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models on the same flight records."""
    flights = read_clean_archive(spark, data_dir, spread=True)
    return diagnostics.compare_models(
        flights, ModelBlocks(ModelStore(spark, data_dir).forests())
    )


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model and the rules flag the same records, per country."""
    return diagnostics.compute_rule_agreement(read_scored_archive(spark, data_dir))


def flags_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model flags by population to show how many fall outside the training population."""
    return diagnostics.count_flags_by_population(read_scored_archive(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly feature drift of airborne records from the current model's training data."""
    model = ModelStore(spark, data_dir).required()
    return diagnostics.compute_feature_drift(archive(spark, data_dir), model)


def _create_scratch_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_dir(spark, "models"))
