"""Jobs that train and save a model from API responses or archived records."""

from pyspark.sql import DataFrame

from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import TrainingResult, train, select_training_samples
from aerowake.operators.snapshots import VECTOR_ID_COLUMNS, flatten_states


def train_on_snapshots(snapshots: DataFrame, store: ModelStore) -> TrainingResult:
    """Train on state vectors from API responses. No model is saved if there are too few samples."""
    return _train_and_save(
        select_training_samples(flatten_states(snapshots), VECTOR_ID_COLUMNS), store
    )


def train_on_archive(states: DataFrame, store: ModelStore) -> TrainingResult:
    """Train on archived records. No model is saved if there are too few samples."""
    return _train_and_save(select_training_samples(states, ["state_id"]), store)


def _train_and_save(samples: DataFrame, store: ModelStore) -> TrainingResult:
    training_result = train(samples)
    store.save(training_result.model)
    return training_result
