"""Identity resolution and mismatch detection for transponder addresses and callsigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.functions.rules import is_flagged
from aerowake.operators.components import with_component_totals
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize


def find_flag_mismatches(scored: DataFrame) -> DataFrame:
    """Return the (address, callsign) pairs flagged by address or by callsign, but not both."""
    pairs = materialize(
        scored.groupBy("icao24", "callsign").agg(
            F.count("*").alias("records"), F.bool_or(is_flagged()).alias("flagged")
        )
    )
    annotated = pairs
    for key, flag_col in (("icao24", "by_address"), ("callsign", "by_callsign")):
        flagged_keys = (
            pairs.filter("flagged")
            .select(key)
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        annotated = lookup_join(annotated, flagged_keys, [key]).withColumn(
            flag_col, F.col(flag_col).isNotNull()
        )
    return annotated.filter(F.col("by_address") != F.col("by_callsign")).select(
        "icao24", "callsign", "by_address", "by_callsign", "records"
    )


def find_identity_groups(flights: DataFrame) -> DataFrame:
    """Group addresses that are directly or transitively connected by a shared callsign.

    Each address is linked only to the minimum address using the same callsign, so the edge count
    grows linearly with the number of aircraft sharing it.
    """
    pairs = materialize(
        flights.select("icao24", F.trim("callsign").alias("callsign"))
        .filter(F.col("icao24").isNotNull() & (F.col("callsign") != ""))
        .distinct()
    )
    owners = pairs.groupBy("callsign").agg(F.min("icao24").alias("owner"))
    edges = (
        lookup_join(pairs, owners, ["callsign"], "inner")
        .select("icao24", "owner")
        .toDF("a", "b")
    )
    addresses = edges.groupBy(F.col("a").alias("node")).agg(
        F.count_if(F.col("a") == F.col("b")).alias("owned_callsigns")
    )
    return with_component_totals(
        addresses,
        edges,
        F.min("node").alias("group_icao24"),
        F.count("*").alias("group_aircraft"),
        F.sum("owned_callsigns").alias("group_callsigns"),
    ).select(
        F.col("node").alias("icao24"),
        "group_icao24",
        "group_aircraft",
        "group_callsigns",
    )
