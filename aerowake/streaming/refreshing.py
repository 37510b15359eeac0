"""Stream scoring with a model that is periodically retrained on the same stream."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowake.anomaly.forest import Model
from aerowake.anomaly.scoring import build_scored_records
from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import TooFewSamples, train, select_training_samples
from aerowake.functions.periods import HOUR
from aerowake.operators.cleaning import with_processing_time
from aerowake.schemas import FEATURES, SCORED_SCHEMA
from aerowake.sources.hourly import HourlyTable
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming.runner import Outputs

_SCORES, _SAMPLES = "refreshed_scores", "recent_samples"
_SAMPLE_SCHEMA = (
    "message_id bigint, icao24 string, position_time bigint, on_ground boolean, "
    "appended_at timestamp, " + ", ".join(f"{name} double" for name in FEATURES)
)

_log = logging.getLogger(__name__)


def start_refreshed_scoring(
    flights: DataFrame,
    outputs: Outputs,
    first_model: Model,
    store: ModelStore,
    period: int = HOUR,
) -> StreamingQuery:
    """Score each record once with the latest model, and retrain every ``period`` seconds.

    Periods are based on ``appended_at``. The first batch of a new period is still scored by the old
    model; a new one is then trained on the aircraft seen within the last period, saved to
    ``store``, and used from the next batch on. ``first_model`` is used only until the stream has
    enough samples to train on. If there are too few samples, the current model is kept.

    A batch's scores are committed before it is used for training, so a replay cannot change them.
    """
    scores_table = _get_scores_table(outputs)
    samples_table = VersionedTable(
        outputs.spark, outputs.path(_SAMPLES), _SAMPLE_SCHEMA
    )
    model = store.current(default=first_model)

    def score_batch(batch_df: DataFrame, batch_id: int, batch_time: int) -> None:
        model_id = F.lit(model.model_id).cast("bigint")
        enriched_df = with_processing_time(batch_df).withColumn("model_id", model_id)
        scored_df = build_scored_records(enriched_df, model, ["model_id", "message_id"])
        scores_table.add_batch(scored_df, "message_id", batch_time // HOUR, batch_id)

    def update_samples_and_retrain(
        batch_df: DataFrame, batch_id: int, batch_time: int
    ) -> Model | None:
        existing_df = samples_table.read()
        combined_df = existing_df.unionByName(batch_df.select(*existing_df.columns))
        recent_df = combined_df.filter(
            F.unix_seconds("appended_at") > batch_time - period
        )
        latest_df = select_training_samples(
            recent_df, ["message_id"], keep=["on_ground", "appended_at"]
        )
        samples_table.replace(latest_df, batch_id)
        should_retrain = (
            model is first_model
            or batch_time // period > model.saved_at.timestamp() // period
        )
        return (
            _retrain_model(samples_table.read(), store, batch_time)
            if should_retrain
            else None
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        batch_df.persist()
        try:
            batch_time = batch_df.agg(
                F.max(F.zeroifnull(F.unix_seconds("appended_at")))
            ).first()[0]
            if batch_time is not None:
                score_batch(batch_df, batch_id, batch_time)
                model = (
                    update_samples_and_retrain(batch_df, batch_id, batch_time) or model
                )
        finally:
            batch_df.unpersist()

    return outputs.start(_SCORES, flights.writeStream.foreachBatch(process_batch))


def read_refreshed_scores(outputs: Outputs) -> DataFrame:
    """Read every record scored so far, with the ``model_id`` that scored it."""
    return _get_scores_table(outputs).read()


def _get_scores_table(outputs: Outputs) -> HourlyTable:
    return HourlyTable(
        outputs.spark, outputs.path(_SCORES), f"model_id bigint, {SCORED_SCHEMA}"
    )


def _retrain_model(
    samples: DataFrame, store: ModelStore, batch_time: int
) -> Model | None:
    try:
        model = replace(
            train(samples).model, saved_at=datetime.fromtimestamp(batch_time, UTC)
        )
    except TooFewSamples as error:
        _log.warning("keeping the present model: %s", error)
        return None
    store.save(model)
    return model
