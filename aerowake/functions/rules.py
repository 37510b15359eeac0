"""The three fixed safety rules. Null and NaN values are treated as 0, so flags are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowake.functions.validity import is_airborne, fill_with_zero

# Thresholds for vertical rate (m/s), altitude (m) and speed (m/s). Boundary values are allowed.
MIN_VERTICAL_RATE = -15
MIN_ALTITUDE = 500
MAX_VELOCITY = 400


def rapid_descent() -> Column:
    """Check whether the vertical rate is below ``MIN_VERTICAL_RATE``."""
    return fill_with_zero("vertical_rate") < MIN_VERTICAL_RATE


def low_altitude() -> Column:
    """Check whether the aircraft is airborne and below ``MIN_ALTITUDE``."""
    return is_airborne() & (fill_with_zero("baro_altitude") < MIN_ALTITUDE)


def overspeed() -> Column:
    """Check whether the velocity exceeds ``MAX_VELOCITY``."""
    return fill_with_zero("velocity") > MAX_VELOCITY


def violates_any_rule() -> Column:
    """Check whether the record violates at least one safety rule."""
    return rapid_descent() | low_altitude() | overspeed()


def rule_checks() -> Column:
    """Return an array with one ``(rule_name, fired, observed)`` struct per rule."""
    checks = (
        ("descent", rapid_descent(), "vertical_rate"),
        ("low", low_altitude(), "baro_altitude"),
        ("fast", overspeed(), "velocity"),
    )
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("rule_name"),
                condition.alias("fired"),
                F.col(column).alias("observed"),
            )
            for name, condition, column in checks
        )
    )


def is_flagged() -> Column:
    """Check whether a scored record was flagged by the model or by a rule."""
    return F.coalesce(F.col("is_anomaly") | F.col("rule_based_anomaly"), F.lit(False))


def severity() -> Column:
    """Return a scored record's severity colour. Rule violations take priority over model flags."""
    return (
        F.when(F.col("rule_based_anomaly"), "red")
        .when(F.col("is_anomaly"), "orange")
        .otherwise("none")
    )
