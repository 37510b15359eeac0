"""Traffic metrics by country and time period, computed from cleaned flight records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowake.functions.geo import map_cell
from aerowake.functions.periods import (
    DAY,
    HOUR,
    LATENESS_SECONDS,
    MINUTE,
    WINDOW_SECONDS,
    period_start,
)
from aerowake.functions.rules import violates_any_rule
from aerowake.functions.sketches import aircraft_sketch, merge_sketches
from aerowake.functions.validity import (
    has_values,
    is_airborne,
    has_valid_coordinates,
    nan_as_null,
)
from aerowake.operators.cleaning import filter_with_event_time
from aerowake.operators.ordering import get_top_n

TOP_COUNTRY_LIMIT = 10


def compute_country_stats(
    flights: DataFrame, distinct: bool = False, known: bool = False
) -> DataFrame:
    """Compute record count, mean speed and mean altitude per country, highest count first.

    ``active_flights`` counts records. ``distinct`` adds the distinct ``aircraft`` count, which is
    approximate on a stream. Any NaN speed makes ``avg_velocity`` NaN; ``known`` adds
    ``avg_known_velocity``, which excludes NaNs.
    """
    aggregations = [
        F.count("*").alias("active_flights"),
        _rounded_mean("velocity").alias("avg_velocity"),
        _rounded_mean("baro_altitude").alias("avg_altitude"),
    ]
    if distinct and flights.isStreaming:
        aggregations.append(
            F.theta_sketch_estimate(aircraft_sketch()).alias("aircraft")
        )
    elif distinct:
        aggregations.append(F.count_distinct("icao24").alias("aircraft"))
    if known:
        aggregations.append(
            _rounded_mean(nan_as_null("velocity")).alias("avg_known_velocity")
        )
    return (
        flights.groupBy("origin_country")
        .agg(*aggregations)
        .orderBy(F.desc("active_flights"))
    )


def estimate_aircraft_by_country(flights: DataFrame) -> DataFrame:
    """Count records and estimate distinct aircraft per country, in bounded memory."""
    return flights.groupBy("origin_country").agg(
        F.count("*").alias("records"),
        F.theta_sketch_estimate(aircraft_sketch()).alias("aircraft_estimate"),
    )


def count_hourly_aircraft_by_country(flights: DataFrame) -> DataFrame:
    """Count records, distinct aircraft and airborne aircraft per ingestion hour and country."""
    per_aircraft = flights.groupBy(
        period_start("received_at", HOUR).alias("hour_start"),
        "origin_country",
        "icao24",
    ).agg(F.count("*").alias("records"), F.bool_or(is_airborne()).alias("airborne"))
    return per_aircraft.groupBy("hour_start", "origin_country").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("aircraft"),
        F.count_if("airborne").alias("airborne_aircraft"),
    )


def top_countries(flights: DataFrame, limit: int = TOP_COUNTRY_LIMIT) -> DataFrame:
    """Return the top countries by record count, excluding null countries."""
    top_countries = get_top_n(
        _count_by_country(flights), _order_by_flight_count(), limit
    )
    return top_countries.select("place", "origin_country", "flight_count")


def get_top_countries_by_window(
    flights: DataFrame, limit: int = TOP_COUNTRY_LIMIT
) -> DataFrame:
    """Return each window's top countries with their traffic share and previous-window rank.

    Records are pre-aggregated, so ranking processes only one row per window and country.
    """
    window_start = period_start("event_time", WINDOW_SECONDS).alias("window_start")
    current_window = Window.partitionBy("window_start")
    previous_window = (
        Window.partitionBy("origin_country")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-WINDOW_SECONDS, -WINDOW_SECONDS)
    )
    return (
        _count_by_country(filter_with_event_time(flights), window_start)
        .select(
            "window_start",
            F.row_number()
            .over(current_window.orderBy(*_order_by_flight_count()))
            .alias("place"),
            "origin_country",
            "flight_count",
            (F.col("flight_count") / F.sum("flight_count").over(current_window)).alias(
                "share"
            ),
        )
        .withColumn("previous_place", F.min("place").over(previous_window))
        .filter(F.col("place") <= limit)
    )


def compute_window_stats(
    flights: DataFrame, seconds: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute record count and mean vertical rate per tumbling event-time window.

    On a stream, a window closes once a record ``lateness`` seconds past its end has been seen.
    """
    window_stats = (
        _with_watermark(flights, lateness)
        .groupBy(F.window("event_time", f"{seconds} seconds"))
        .agg(
            F.count("*").alias("records"), _rounded_mean("vertical_rate").alias("rate")
        )
    )
    return window_stats.select("window.*", "records", "rate").toDF(
        "window_start", "window_end", "flight_count", "avg_vertical_rate"
    )


def sliding_alert_rates(
    flights: DataFrame,
    seconds: int = 10 * MINUTE,
    step: int = WINDOW_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute record count and rule violation rate per country over sliding windows."""
    return (
        _with_watermark(flights.withColumn("alert", violates_any_rule()), lateness)
        .groupBy(
            F.window("event_time", f"{seconds} seconds", f"{step} seconds"),
            "origin_country",
        )
        .agg(F.count("*").alias("records"), F.count_if("alert").alias("rule_flagged"))
        .select(
            F.col("window.start").alias("window_start"),
            "origin_country",
            "records",
            "rule_flagged",
            (F.col("rule_flagged") / F.col("records")).alias("alert_rate"),
        )
    )


def estimate_aircraft_by_period(flights: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per window, hour and day, and overall.

    Sketches are built once per window, then merged to roll up to the longer periods.
    """
    window_sketches = (
        filter_with_event_time(flights)
        .groupBy(period_start("event_time", WINDOW_SECONDS).alias("start"))
        .agg(F.count("*").alias("records"), aircraft_sketch().alias("sketch"))
    )
    period_starts = {
        "window": F.col("start"),
        "hour": period_start("start", HOUR),
        "day": period_start("start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    return (
        window_sketches.withColumns(period_starts)
        .unpivot(["records", "sketch"], list(period_starts), "period", "period_start")
        .groupBy("period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.theta_sketch_estimate(merge_sketches("sketch")).alias(
                "aircraft_estimate"
            ),
        )
    )


def detect_mass_altitude_changes(
    flights: DataFrame, degrees: int = 10, min_rate: float = 2.0
) -> DataFrame:
    """Find windows and map cells where most aircraft (at least two) descend or climb together."""
    group_keys = ["window_start", "cell_y", "cell_x"]
    rate = F.col("rate")
    aircraft_count = F.col("aircraft")

    def is_majority(count_column: str) -> Column:
        return (F.col(count_column) >= 2) & (F.col(count_column) * 2 > aircraft_count)

    trend = F.when(is_majority("descending"), "descent").when(
        is_majority("climbing"), "climb"
    )
    return (
        filter_with_event_time(flights)
        .filter(is_airborne() & has_values("vertical_rate") & has_valid_coordinates())
        .withColumn("window_start", period_start("event_time", WINDOW_SECONDS))
        .withColumns(map_cell(degrees))
        .groupBy(*group_keys, "icao24")
        .agg(F.avg("vertical_rate").alias("rate"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("aircraft"),
            F.count_if(rate < -min_rate).alias("descending"),
            F.count_if(rate > min_rate).alias("climbing"),
        )
        .withColumn("trend", trend)
        .filter(F.col("trend").isNotNull())
    )


def _rounded_mean(value: Column | str) -> Column:
    return F.round(F.avg(value), 2)


def _with_watermark(flights: DataFrame, lateness: int) -> DataFrame:
    return filter_with_event_time(flights).withWatermark(
        "event_time", f"{lateness} seconds"
    )


def _count_by_country(flights: DataFrame, *periods: Column) -> DataFrame:
    flights_with_country = flights.filter(F.col("origin_country").isNotNull())
    return flights_with_country.groupBy(*periods, "origin_country").agg(
        F.count("*").alias("flight_count")
    )


def _order_by_flight_count() -> list[Column]:
    return [F.desc("flight_count"), F.asc("origin_country")]
