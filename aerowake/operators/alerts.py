"""Safety-rule flags and reports on flagged records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.functions import rules
from aerowake.functions.periods import MINUTE
from aerowake.functions.rules import is_flagged
from aerowake.operators.ordering import sessionize, get_top_n_per_key


def with_rule_flags(flights: DataFrame) -> DataFrame:
    """Add one flag per safety rule, and ``rule_based_anomaly`` for any of them."""
    return flights.withColumns(
        {
            "rapid_descent": rules.rapid_descent(),
            "low_altitude": rules.low_altitude(),
            "overspeed": rules.overspeed(),
            "rule_based_anomaly": rules.violates_any_rule(),
        }
    )


def find_rule_hits(flights: DataFrame) -> DataFrame:
    """Return one row per timestamped record and violated rule.

    Each row includes the ``rule_name`` and the ``observed`` value.
    """
    return (
        flights.filter(F.col("position_time").isNotNull() & rules.violates_any_rule())
        .select("*", F.inline(rules.rule_checks()))
        .filter("fired")
        .drop("fired")
    )


def sessionize_rule_hits(flights: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Group consecutive hits at most ``gap_seconds`` apart into incidents per aircraft and rule."""
    keys = ["icao24", "rule_name"]
    agg_specs = {
        "hits": (F.sum, F.lit(1)),
        "least": (F.min, F.col("observed")),
        "greatest": (F.max, F.col("observed")),
    }
    worst_value = F.when(F.col("rule_name") == "fast", F.col("greatest")).otherwise(
        F.col("least")
    )
    return sessionize(
        find_rule_hits(flights), keys, "position_time", gap_seconds, agg_specs
    ).select(*keys, "start_time", "end_time", "hits", worst_value.alias("worst_value"))


def count_flags_by_key(scored: DataFrame, key: str = "callsign") -> DataFrame:
    """Return one row per ``key`` with a flagged record. ``anomalies`` counts only model flags."""
    totals = scored.groupBy(key).agg(
        F.count_if("is_anomaly").alias("anomalies"),
        F.bool_or(is_flagged()).alias("flagged"),
    )
    return totals.filter("flagged").drop("flagged")


def summarize_batches(flights: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count total and flagged records for each ``batch_start`` that has flagged records."""
    totals = flights.groupBy("batch_start").agg(F.count("*").alias("records"))
    flag_counts = flagged.groupBy("batch_start").agg(
        F.count_if("is_anomaly").alias("model_flagged"),
        F.count_if("rule_based_anomaly").alias("rule_flagged"),
        F.count("*").alias("flagged"),
    )
    return totals.join(flag_counts, "batch_start")


def build_watch_list(scored: DataFrame, per_country: int = 10) -> DataFrame:
    """Return the aircraft with the most flagged records in each country."""
    aircraft_stats = scored.groupBy("origin_country", "icao24").agg(
        F.count("*").alias("records"),
        F.count_if(is_flagged()).alias("flagged"),
        F.min("anomaly_score").alias("lowest_score"),
    )
    sort_order = [F.desc("flagged"), F.asc("icao24")]
    return get_top_n_per_key(
        aircraft_stats.filter(F.col("flagged") > 0),
        ["origin_country"],
        sort_order,
        per_country,
    ).select("origin_country", "place", "icao24", "records", "flagged", "lowest_score")
