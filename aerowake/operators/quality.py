"""Data quality reports: missing values, value ranges, late records and offset gaps."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.periods import (
    BATCH_SECONDS,
    DAY,
    WINDOW_SECONDS,
    period_number,
    period_start,
)
from aerowake.functions.validity import is_airborne, nan_as_null
from aerowake.operators.ordering import with_running_aggregates, with_previous_row
from aerowake.schemas import FEATURES
from aerowake.workspace import materialize

# Watermark delays, in seconds, that the lateness report compares.
LATENESS_THRESHOLDS = (0, 30, 60, 120, 300, 900)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_OFFSETS_PER_BUCKET = 1 << 16


def build_feature_structs(
    build_metrics: Callable[[str], Mapping[str, Column]],
    features: Sequence[str] = FEATURES,
) -> Column:
    """Build an array with one ``(feature, metrics...)`` struct per feature, for ``F.inline``.

    Aggregating in wide format and unpivoting afterwards avoids exploding the input rows.
    """
    return F.array(
        *(
            F.struct(
                F.lit(feature).alias("feature"),
                *(
                    metric.alias(name)
                    for name, metric in build_metrics(feature).items()
                ),
            )
            for feature in features
        )
    )


def profile_features(flights: DataFrame) -> DataFrame:
    """Compute null and NaN counts, range and mean for each feature per country."""

    def build_metrics(feature: str) -> dict[str, Column]:
        value = nan_as_null(feature)
        return {
            "records": F.count("*"),
            "null_values": F.count_if(F.col(feature).isNull()),
            "nan_values": F.count_if(F.isnan(feature)),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": F.avg(value),
        }

    profiles = flights.groupBy("origin_country").agg(
        build_feature_structs(build_metrics).alias("features")
    )
    return profiles.select("origin_country", F.inline("features"))


def estimate_feature_quantiles(
    flights: DataFrame,
    features: Sequence[str] = ("baro_altitude", "velocity", "vertical_rate"),
    percents: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate feature percentiles of airborne records per country, using mergeable summaries."""

    def build_metrics(feature: str) -> dict[str, Column]:
        value = nan_as_null(feature)
        return {
            "value_count": F.count(value),
            "estimates": percentile_map(value, percents),
        }

    return (
        flights.filter(is_airborne())
        .groupBy("origin_country")
        .agg(build_feature_structs(build_metrics, features).alias("features"))
        .select("origin_country", F.inline("features"))
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select("origin_country", "feature", "pct", "value_count", "estimate")
    )


def percentile_map(
    value: Column, percents: Sequence[int], accuracy: int = _QUANTILE_ACCURACY
) -> Column:
    """Aggregate to a map of percent to approximate percentile, or null if there are no values."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], accuracy
    )
    return F.map_from_arrays(F.lit(list(percents)), estimates)


def count_dropped_late_records(
    flights: DataFrame, allowances: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the records the window job would drop, and the windows affected, per watermark delay.

    A record is dropped if the watermark from earlier batches had already closed its window.
    """
    # Use decimals because the window end of an extreme timestamp could overflow a bigint.
    window_index = period_number(F.col("position_time"), WINDOW_SECONDS).cast(
        "decimal(18)"
    )
    window_end = (window_index + 1) * WINDOW_SECONDS
    arrivals = materialize(
        flights.filter(F.col("position_time").isNotNull())
        .groupBy(
            period_start("received_at", BATCH_SECONDS).alias("batch"),
            window_end.alias("end"),
        )
        .agg(F.count("*").alias("records"), F.max("position_time").alias("newest"))
    )
    # Earlier windows in the same batch hold only earlier event times, so they can't close a later one.
    arrivals = with_running_aggregates(
        arrivals,
        keys=[],
        order=["batch", "end"],
        bucket=period_start("batch", DAY),
        folds={"seen": (F.max, F.col("newest"))},
        inclusive=False,
    )
    lateness = F.col("seen") - F.col("end")
    window_counts = arrivals.groupBy("end").agg(
        F.sum("records").alias("records"),
        F.array(
            *(
                F.sum(F.when(lateness >= delay, F.col("records")))
                for delay in allowances
            )
        ).alias("lost"),
    )
    drop_metrics = (
        F.struct(
            F.lit(delay).alias("allowance_seconds"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.coalesce(F.sum(F.col("lost")[index]), F.lit(0)).alias("dropped"),
            F.count(F.col("lost")[index]).alias("windows_hit"),
        )
        for index, delay in enumerate(allowances)
    )
    return window_counts.agg(F.array(*drop_metrics).alias("losses")).select(
        F.inline("losses")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    with_previous = with_previous_row(
        messages.select("topic_partition", "log_offset", "message_id", "appended_at"),
        keys=["topic_partition"],
        order=["log_offset", "message_id"],
        bucket=period_number(F.col("log_offset"), _OFFSETS_PER_BUCKET),
        values=["appended_at"],
    )
    previous_offset = F.col("previous.log_offset")
    current_offset = F.col("log_offset")
    return with_previous.filter(current_offset - previous_offset > 1).select(
        "topic_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("lost_messages"),
        F.col("previous.appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"),
    )
