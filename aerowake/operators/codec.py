"""JSON serialization and deserialization of flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.json_values import (
    evaluate_once,
    infinity_as_null,
    is_valid_json_object,
    parse_fields,
    get_string_or_number,
)
from aerowake.schemas import FLIGHT_TYPES

_JSON_KEYS = {name: name for name in FLIGHT_TYPES} | {"position_time": "timestamp"}
_JSON_SCHEMA = ", ".join(
    f"`{_JSON_KEYS[name]}` {dtype}" for name, dtype in FLIGHT_TYPES.items()
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into flight columns and add a ``parsed`` flag.

    Malformed messages are kept and never raise. Mistyped and infinite values become null, except
    that string fields accept numbers and double fields accept "NaN".
    """
    text = F.col("payload").cast("string")
    return (
        messages.withColumn("_json", _parse_flight_json(text))
        .withColumn("_checked", _validate_record(text, F.col("_json")))
        .withColumn("_record", evaluate_once("_checked"))
        .select(
            *messages.columns, F.col("_record").isNotNull().alias("parsed"), "_record.*"
        )
    )


def decode_lines(lines: Column | str) -> Column:
    """Parse an array of lines into records, with null for any that isn't a single JSON object."""
    return F.zip_with(lines, F.transform(lines, _parse_flight_json), _validate_record)


def encode_messages(flights: DataFrame) -> DataFrame:
    """Replace the flight columns with ``payload``, a UTF-8 JSON object with explicit nulls."""
    record = F.struct(*(F.col(name).alias(key) for name, key in _JSON_KEYS.items()))
    payload = F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
    return flights.withColumn("payload", payload).drop(*FLIGHT_TYPES)


def _parse_flight_json(text: Column) -> Column:
    return parse_fields(text, _JSON_SCHEMA)


def _validate_record(text: Column, parsed: Column) -> Column:
    def extract_field(key: str, dtype: str) -> Column:
        if dtype == "string":
            return get_string_or_number(text, parsed, key)
        return infinity_as_null(parsed[key]) if dtype == "double" else parsed[key]

    fields = (
        extract_field(_JSON_KEYS[name], dtype).alias(name)
        for name, dtype in FLIGHT_TYPES.items()
    )
    return F.when(is_valid_json_object(text, parsed), F.struct(*fields))
