"""Flight record cleaning steps shared by batch and streaming pipelines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.periods import event_time
from aerowake.functions.validity import (
    is_complete,
    is_plausible,
    rejection_reason,
    fill_with_zero,
)
from aerowake.operators.codec import decode_messages
from aerowake.schemas import FEATURES


def drop_incomplete(flights: DataFrame) -> DataFrame:
    """Drop records missing an ICAO address, a position or an altitude."""
    return flights.filter(is_complete())


def drop_implausible(flights: DataFrame) -> DataFrame:
    """Drop records that are at or below sea level and also have no valid speed."""
    return flights.filter(is_plausible())


def trim_names(flights: DataFrame) -> DataFrame:
    """Trim spaces around callsign and country. Other whitespace is preserved."""
    return flights.withColumns(
        {name: F.trim(name) for name in ("callsign", "origin_country")}
    )


def clean_flights(flights: DataFrame) -> DataFrame:
    """Drop incomplete and implausible records, then trim callsign and country."""
    return (
        flights.transform(drop_incomplete)
        .transform(drop_implausible)
        .transform(trim_names)
    )


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode raw messages and return the cleaned flight records."""
    return clean_flights(decode_messages(messages).drop("payload", "parsed"))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return exactly the messages ``clean_messages`` drops, unmodified, each with a ``reason``."""
    validated = decode_messages(messages).select(
        *messages.columns, rejection_reason().alias("reason")
    )
    return validated.filter(F.col("reason").isNotNull())


def with_processing_time(
    flights: DataFrame, at: datetime | Column | None = None
) -> DataFrame:
    """Add a ``processing_time`` column set to ``at``, defaulting to the current timestamp."""
    return flights.withColumn(
        "processing_time", F.current_timestamp() if at is None else F.lit(at)
    )


def filter_with_event_time(flights: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop records without a valid position timestamp."""
    has_event_time = (
        F.col("position_time").isNotNull() & F.col("event_time").isNotNull()
    )
    return flights.withColumn("event_time", event_time()).filter(has_event_time)


def fill_missing_features(flights: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in the model's feature columns."""
    return flights.withColumns({name: fill_with_zero(name) for name in FEATURES})
