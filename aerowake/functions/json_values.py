"""Strict parsing of JSON that may be malformed or contain type mismatches.

Spark's parser ignores content after the first value and coerces any type to string. These
expressions add the missing validation and run the expensive checks only on unusual input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_fault"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark accepts these tokens unquoted, which is invalid JSON. Disabling that also rejects a quoted
# "NaN" as a double, so the strict options are used only for validation.
_NON_FINITE_TOKENS = ("NaN", "Infinity", "INF")
_STRICT_OPTIONS = _OPTIONS | {"allowNonNumericNumbers": "false"}

# Patterns for a JSON string, and for a JSON number that isn't used as an (invalid) object key.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"

STRING_PREFIX = "s"


def parse_fields(text: Column, schema: str) -> Column:
    """Parse ``text`` into a ``schema`` struct, reliable only if ``is_valid_json_object`` is true.

    A type mismatch sets only the affected field to null.
    """
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _OPTIONS)


def is_valid_json_object(text: Column, parsed: Column) -> Column:
    """Check that ``text`` is exactly one UTF-8 JSON object, given its ``parse_fields`` result."""
    passes_fast_check = parsed[
        _CORRUPT_RECORD_COLUMN
    ].isNull() & _has_only_final_closing_brace(text)
    for token in _NON_FINITE_TOKENS:
        passes_fast_check &= ~text.contains(token)
    return (passes_fast_check | _is_single_object(text)) & F.is_valid_utf8(text)


def get_string_or_number(text: Column, parsed: Column, key: str) -> Column:
    """Return field ``key`` of ``parsed`` as a string, preserving a number's original formatting.

    Booleans, arrays and objects yield null.
    """
    value = parsed[key]
    maybe_wrong_type = (
        value.startswith("[") | value.startswith("{") | value.isin("true", "false")
    )
    maybe_reformatted = (
        value.contains(".") | value.contains("Infinity") | (value == "0")
    )
    prefixed_key = STRING_PREFIX + key
    encoded_value = parse_fields(
        encode_values_as_strings(text), f"`{prefixed_key}` string"
    )[prefixed_key]
    return F.when(
        maybe_wrong_type | maybe_reformatted,
        cast_encoded_value(encoded_value, "string"),
    ).otherwise(value)


def encode_values_as_strings(text: Column) -> Column:
    """Rewrite JSON so that values can be read as strings without losing type or precision.

    Strings, including keys, are prefixed with ``STRING_PREFIX``, and numbers are quoted.
    """
    prefixed_text = F.regexp_replace(text, _STRING_PATTERN, f'"{STRING_PREFIX}$1"')
    return F.regexp_replace(
        prefixed_text, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$1$2"'
    )


def cast_encoded_value(value: Column, data_type: str) -> Column:
    """Cast a value from ``encode_values_as_strings`` to string, double, bigint or boolean.

    Type mismatches yield null, but numbers are accepted as strings and "NaN" as a double.
    """
    if data_type == "string":
        is_number = F.substring(value, 1, 1).isin(*"-0123456789")
        decoded_string = F.when(
            value.startswith(STRING_PREFIX), F.substr(value, F.lit(2))
        )
        return decoded_string.when(is_number, value)
    if data_type == "boolean":
        return F.when(value.isin("true", "false"), value == "true")
    number = F.when(~value.startswith(STRING_PREFIX), value).try_cast(data_type)
    if data_type == "double":
        return F.when(value == f"{STRING_PREFIX}NaN", math.nan).otherwise(
            infinity_as_null(number)
        )
    return number


def infinity_as_null(number: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return F.when(F.abs(number) != math.inf, number)


def evaluate_once(value: Column | str) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(value))


def _has_only_final_closing_brace(text: Column) -> Column:
    all_but_last_byte = F.substring(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    )
    return text.endswith("}") & ~all_but_last_byte.cast("string").contains("}")


def _is_single_object(text: Column) -> Column:
    starts_with_object = F.from_json(
        text, f"{_CORRUPT_RECORD_COLUMN} string", _STRICT_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNull()
    wrapped_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    length_with_sentinel = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return starts_with_object & (wrapped_length == 1) & (length_with_sentinel == 2)
