"""Batch plans for safety rule violations, anomalous aircraft and hazards in the archive."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.anomaly.store import ModelStore
from aerowake.functions.rules import low_altitude
from aerowake.jobs.scoring import list_flagged
from aerowake.operators import (
    airfields,
    alerts,
    identities,
    maps,
    proximity,
    tracks,
    traffic,
)
from aerowake.plans.inputs import read_clean_archive, read_scored_archive
from aerowake.workspace import create_scratch_dir


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three safety rules to every cleaned record. No model is required."""
    return alerts.with_rule_flags(read_clean_archive(spark, data_dir)).select(
        "state_id",
        "icao24",
        "rapid_descent",
        "low_altitude",
        "overspeed",
        "rule_based_anomaly",
    )


def rule_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive rule hits into episodes, each with its most severe value."""
    return alerts.sessionize_rule_hits(read_clean_archive(spark, data_dir))


def batch_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged records of each ten-second batch and count them by flag type."""
    flights = read_clean_archive(spark, data_dir, spread=True)
    model = ModelStore(spark, data_dir).current()
    return list_flagged(flights, model, create_scratch_dir(spark, "flagged"))


def most_anomalous_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of the ten most frequently flagged aircraft per country."""
    return alerts.build_watch_list(read_scored_archive(spark, data_dir))


def callsign_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose map colour differs when matched by callsign versus ICAO address."""
    return identities.find_flag_mismatches(read_scored_archive(spark, data_dir))


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent quarter-degree grid cells with repeated rule violations."""
    return maps.find_alert_hotspots(read_clean_archive(spark, data_dir))


def low_alerts_nearest_airfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each low-altitude alert's distance to an airfield to identify normal approaches."""
    flights = read_clean_archive(spark, data_dir)
    airfields_df = airfields.find_airfields(flights)
    return airfields.with_nearest_airfield(
        flights.filter(low_altitude()), airfields_df
    ).select("state_id", "icao24", "baro_altitude", "field_y", "field_x", "distance_m")


def mass_descent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas and time windows in which most aircraft descended or climbed together."""
    return traffic.detect_mass_altitude_changes(read_clean_archive(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves above the speed threshold, which indicate a bad fix or a shared ICAO address."""
    return tracks.find_position_jumps(read_clean_archive(spark, data_dir))


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft pairs within 2 km, 150 m of altitude and 5 seconds of each other."""
    return proximity.close_approaches(read_clean_archive(spark, data_dir))
