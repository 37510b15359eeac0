"""Batch plans for traffic statistics by country, aircraft and time period."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.operators import identities, quality, tracks, traffic
from aerowake.plans.inputs import archive, read_clean_archive


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's country stats over the full archive, with exact aircraft counts."""
    return traffic.compute_country_stats(
        read_clean_archive(spark, data_dir), distinct=True, known=True
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by record count."""
    return traffic.top_countries(read_clean_archive(spark, data_dir))


def top_countries_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per two-minute window, with traffic share and previous rank."""
    return traffic.get_top_countries_by_window(read_clean_archive(spark, data_dir))


def country_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft per country and hour, alongside the much larger record count."""
    return traffic.count_hourly_aircraft_by_country(read_clean_archive(spark, data_dir))


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts per two-minute window, hour and day, and overall."""
    return traffic.estimate_aircraft_by_period(read_clean_archive(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude, speed and vertical rate quantiles per country to assess rule limits."""
    return quality.estimate_feature_quantiles(read_clean_archive(spark, data_dir))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records into flight legs using a 15-minute inactivity gap."""
    return tracks.sessionize_flight_legs(read_clean_archive(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ICAO addresses connected by shared callsigns."""
    return identities.find_identity_groups(archive(spark, data_dir))
