"""Dashboard headline metrics and the feed of scored records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.periods import (
    BATCH_SECONDS,
    DAY,
    HOUR,
    period_number,
    period_start,
)
from aerowake.functions.rules import is_flagged, severity
from aerowake.functions.validity import nan_as_null, fill_with_zero
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import (
    with_running_aggregates,
    get_top_n,
    with_previous_row,
)
from aerowake.schemas import FEATURES
from aerowake.workspace import materialize, materialize_with_size

RECENT_BATCH_LIMIT = 5
FEED_ROW_LIMIT = 20
FEED_COLUMNS = (
    "callsign",
    "origin_country",
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "is_anomaly",
    "rule_based_anomaly",
)

# Maps each headline metric to the column that holds its change since the previous refresh.
HEADLINE_DELTAS = {
    "active_flights": "flights_delta",
    "anomalies": "anomalies_delta",
    "avg_altitude": "altitude_delta",
    "avg_velocity": "velocity_delta",
}


def get_latest_batch_starts(
    flights: DataFrame, time_col: str, limit: int = RECENT_BATCH_LIMIT
) -> list[int]:
    """Return the start times of the latest non-empty batches, in Unix seconds."""
    starts = flights.select(
        F.unix_seconds(period_start(time_col, BATCH_SECONDS)).alias("start")
    )
    return [
        row.start
        for row in starts.dropna().distinct().orderBy(F.desc("start")).take(limit)
    ]


def compute_headline_metrics(
    recent_flights: DataFrame, flag_counts: DataFrame, time_col: str
) -> DataFrame:
    """Return one row with the count, averages and map centre of ``recent_flights``.

    The ``anomalies`` total is summed from ``flag_counts``.
    """
    flights = recent_flights.select(
        time_col,
        "baro_altitude",
        "velocity",
        "latitude",
        "longitude",
        F.lit(True).alias("is_recent"),
    )
    return flights.unionByName(
        flag_counts.select("anomalies"), allowMissingColumns=True
    ).agg(
        F.count_if("is_recent").alias("active_flights"),
        F.zeroifnull(F.sum("anomalies")).alias("anomalies"),
        F.zeroifnull(F.avg(nan_as_null("baro_altitude"))).alias("avg_altitude"),
        F.zeroifnull(F.avg(nan_as_null("velocity"))).alias("avg_velocity"),
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
        F.max(time_col).alias("last_received_at"),
    )


def build_anomaly_feed(
    scored: DataFrame,
    order: Sequence[str],
    limit: int = FEED_ROW_LIMIT,
    only_flagged: bool = False,
) -> DataFrame:
    """Return the top ``limit`` scored records by descending ``order``, each with its severity."""
    filled_features = {
        name: fill_with_zero(name) for name in FEED_COLUMNS if name in FEATURES
    }
    feed = scored.filter(is_flagged()) if only_flagged else scored
    feed = feed.select(*order, *FEED_COLUMNS).withColumns(filled_features)
    return get_top_n(feed, [F.desc(name) for name in order], limit).withColumn(
        "severity", severity()
    )


def compute_headline_history(refreshes: DataFrame, scored: DataFrame) -> DataFrame:
    """Return headline metrics as of each refresh, with deltas from the session's previous refresh.

    The metrics depend only on the batch interval (slot) in which a refresh falls. They are
    computed once per slot, then joined on the slots of the current and previous refresh.
    """
    refresh_events = (
        refreshes.select("refresh_id", "session_id", "refreshed_at")
        .distinct()
        .withColumn("slot", _batch_slot("refreshed_at"))
    )
    slot_metrics = materialize_with_size(
        _compute_metrics_by_slot(scored, refreshes.select(_batch_slot("refreshed_at")))
    )
    hour_bucket = period_start("refreshed_at", HOUR)
    refresh_events = with_previous_row(
        refresh_events,
        ["session_id"],
        ["refreshed_at", "refresh_id"],
        hour_bucket,
        ["slot"],
    )
    current_metrics = lookup_join(
        refresh_events, slot_metrics, ["slot"], "inner"
    ).select(
        "refresh_id",
        "session_id",
        "figures.*",
        F.coalesce("previous.slot", "slot").alias("slot"),
    )
    return lookup_join(current_metrics, slot_metrics, ["slot"], "inner").select(
        "refresh_id",
        "session_id",
        *HEADLINE_DELTAS,
        *(
            (F.col(name) - F.col(f"figures.{name}")).alias(delta_col)
            for name, delta_col in HEADLINE_DELTAS.items()
        ),
    )


def _compute_metrics_by_slot(scored: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the headline metrics for each of ``slots`` as a ``figures`` struct.

    A batch becomes visible in the slot after the one in which it was received.
    """
    slotted_records = scored.select(
        (_batch_slot("received_at") + 1).alias("slot"),
        "baro_altitude",
        "velocity",
        "is_anomaly",
    )
    slot_totals = materialize(
        slotted_records.unionByName(
            slots.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("slot")
        .agg(
            F.bool_or("wanted").alias("wanted"),
            F.count("baro_altitude").alias("records"),
            F.sum("baro_altitude").alias("altitude_sum"),
            F.count(nan_as_null("velocity")).alias("speeds"),
            F.sum(nan_as_null("velocity")).alias("speed_sum"),
            F.count_if("is_anomaly").alias("flags"),
        )
    )
    has_batch = F.col("records") > 0
    slot_totals = with_running_aggregates(
        slot_totals,
        keys=[],
        order=["slot"],
        bucket=period_number(F.col("slot"), DAY // BATCH_SECONDS),
        folds={
            "batches": (F.sum, has_batch.cast("int")),
            "anomalies": (F.sum, F.col("flags")),
        },
    )
    rolling_window_ends = F.sequence(
        "batches", F.col("batches") + (RECENT_BATCH_LIMIT - 1)
    )
    rolling_metrics = (
        slot_totals.filter(has_batch)
        .withColumn("batches", F.explode(rolling_window_ends))
        .groupBy("batches")
        .agg(
            F.sum("records").alias("active_flights"),
            (F.sum("altitude_sum") / F.sum("records")).alias("avg_altitude"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_velocity"),
        )
    )
    metrics_struct = F.struct(
        *(F.zeroifnull(F.col(name)).alias(name) for name in HEADLINE_DELTAS)
    )
    requested_slots = slot_totals.filter("wanted").join(
        rolling_metrics, "batches", "left"
    )
    return requested_slots.select("slot", metrics_struct.alias("figures"))


def _batch_slot(time_col: str) -> Column:
    return period_number(F.unix_seconds(time_col), BATCH_SECONDS).alias("slot")
