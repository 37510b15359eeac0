"""Parse flight API responses into records and summarize polling runs.

Reports reduce each response to its ICAO addresses map-side to avoid shuffling response bodies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowake.functions.json_values import (
    STRING_PREFIX,
    evaluate_once,
    is_valid_json_object,
    parse_fields,
    encode_values_as_strings,
    cast_encoded_value,
)
from aerowake.functions.periods import MINUTE, period_start
from aerowake.functions.validity import is_trainable
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_top_n_per_key, with_previous_row
from aerowake.schemas import FLIGHT_TYPES
from aerowake.workspace import materialize

# Zero-based index of each flight field in a state vector.
VECTOR_FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "position_time": 3,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "heading": 10,
    "vertical_rate": 11,
}

# The columns that identify one state vector.
VECTOR_ID_COLUMNS = ("snapshot_id", "state_no")

# A collection run stops once it has seen this many aircraft, or has made this many calls.
TARGET_AIRCRAFT = 800
MAX_CALLS = 5

_CALL_ORDER = ("fetched_at", "snapshot_id")
_MIN_HTTP_ERROR_STATUS = 400
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def flatten_states(snapshots: DataFrame) -> DataFrame:
    """Explode successful responses into one record per state vector, indexed by ``state_no``.

    Failed, malformed and empty responses produce no rows. Callsigns are trimmed. Callsigns that
    were empty before trimming become null, as do values of the wrong type.
    """
    passthrough_columns = snapshots.drop("response_body", "http_status").columns
    return (
        _parse_state_vectors(snapshots)
        .select(
            *passthrough_columns, F.posexplode("vectors").alias("state_no", "vector")
        )
        .withColumn("record", evaluate_once(_vector_to_record(F.col("vector"))))
        .select(*passthrough_columns, "state_no", "record.*")
    )


def summarize_collection_runs(
    snapshots: DataFrame, target: int = TARGET_AIRCRAFT, max_calls: int = MAX_CALLS
) -> DataFrame:
    """Summarize each run, counting whole responses until ``target`` aircraft or ``max_calls``.

    Returns ``calls_used``, ``records``, ``aircraft`` and ``samples``, the number of aircraft with
    a trainable record.
    """
    final_totals = (
        F.max(name).alias(name)
        for name in ("calls_used", "records", "aircraft", "samples")
    )
    return (
        _select_calls_until_target(snapshots, target, max_calls)
        .groupBy("run_id")
        .agg(*final_totals)
    )


def select_collected_snapshots(
    snapshots: DataFrame, target: int = TARGET_AIRCRAFT, max_calls: int = MAX_CALLS
) -> DataFrame:
    """Return the deduplicated responses that ``summarize_collection_runs`` counts for each run."""
    selected_ids = _select_calls_until_target(snapshots, target, max_calls).select(
        "snapshot_id"
    )
    return lookup_join(
        snapshots.dropDuplicates(["snapshot_id"]), selected_ids, ["snapshot_id"], "semi"
    )


def compute_poll_turnover(snapshots: DataFrame) -> DataFrame:
    """Return each call's ``outcome`` and aircraft turnover since its run's previous ``ok`` call."""
    addresses = F.when(F.col("outcome") == "ok", F.array_compact("addresses"))
    polls = _deduplicate_calls(snapshots).select(
        "run_id", "outcome", *_CALL_ORDER, addresses.alias("present")
    )
    minute_bucket = period_start("fetched_at", MINUTE)
    current_addresses = F.col("present")
    previous_addresses = F.col("previous.present")
    return with_previous_row(
        materialize(polls),
        ["run_id", "outcome"],
        _CALL_ORDER,
        minute_bucket,
        ["present"],
    ).select(
        "snapshot_id",
        "run_id",
        "outcome",
        _array_length(current_addresses).alias("aircraft"),
        _array_length(F.array_except(current_addresses, previous_addresses)).alias(
            "appeared"
        ),
        _array_length(F.array_except(previous_addresses, current_addresses)).alias(
            "vanished"
        ),
    )


def _deduplicate_calls(snapshots: DataFrame) -> DataFrame:
    """Return one summary row per API call, deduplicated by ``snapshot_id``."""
    vectors = F.col("vectors")
    outcome = (
        F.when(~_is_http_success().eqNullSafe(True), "failed")
        .when(vectors.isNull(), "unreadable")
        .when(F.size(vectors) == 0, "empty")
        .otherwise("ok")
    )
    addresses = F.transform(vectors, lambda vector: _vector_field(vector, "icao24"))
    trainable_records = F.filter(
        F.transform(vectors, _vector_to_record),
        lambda record: is_trainable(record.getField),
    )
    return (
        _parse_state_vectors(snapshots)
        .select(
            "run_id",
            *_CALL_ORDER,
            outcome.alias("outcome"),
            F.coalesce(_array_length(vectors), F.lit(0)).alias("records"),
            F.array_distinct(addresses).alias("addresses"),
            F.array_distinct(trainable_records["icao24"]).alias("fit_addresses"),
        )
        .dropDuplicates(["snapshot_id"])
    )


def _select_calls_until_target(
    snapshots: DataFrame, target: int, max_calls: int
) -> DataFrame:
    """Return each run's calls until ``target`` or ``max_calls`` is reached, with running totals."""
    run_window = Window.partitionBy("run_id").orderBy("place")

    def count_cumulative_distinct(array_column: str) -> Column:
        return _array_length(
            F.array_distinct(F.flatten(F.collect_list(array_column).over(run_window)))
        )

    return (
        get_top_n_per_key(
            _deduplicate_calls(snapshots), ["run_id"], _CALL_ORDER, max_calls
        )
        .withColumns(
            {
                "records": F.sum("records").over(run_window),
                "aircraft": count_cumulative_distinct("addresses"),
                "samples": count_cumulative_distinct("fit_addresses"),
            }
        )
        .withColumn("seen_before", F.lag("aircraft", default=0).over(run_window))
        .filter(F.col("seen_before") < target)
        .withColumnRenamed("place", "calls_used")
    )


def _is_http_success() -> Column:
    return F.col("http_status") < _MIN_HTTP_ERROR_STATUS


def _parse_state_vectors(snapshots: DataFrame) -> DataFrame:
    """Replace each body with ``vectors`` of string-encoded values; null if failed or malformed."""
    body = F.col("response_body")
    parsed = F.col("_json")
    states_field = f"{STRING_PREFIX}states"
    # A non-array entry fails the single-pass parse, so parse entries separately to keep the rest.
    fallback_vectors = F.transform(
        F.from_json(encode_values_as_strings(body), f"{states_field} array<string>")[
            states_field
        ],
        lambda entry: F.from_json(entry, "array<string>"),
    )
    vectors = F.coalesce(parsed[states_field], fallback_vectors, F.array())
    is_valid_response = _is_http_success() & is_valid_json_object(body, parsed)
    single_pass_parse = parse_fields(
        encode_values_as_strings(body), f"{states_field} array<array<string>>"
    )
    return (
        snapshots.withColumn("_json", single_pass_parse)
        .withColumn("vectors", evaluate_once(F.when(is_valid_response, vectors)))
        .drop("_json", "response_body")
    )


def _vector_to_record(vector: Column) -> Column:
    fields = {name: _vector_field(vector, name) for name in FLIGHT_TYPES}
    callsign = fields["callsign"]
    fields["callsign"] = F.when(callsign != "", F.btrim(callsign, F.lit(_WHITE_SPACE)))
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _vector_field(vector: Column, name: str) -> Column:
    return cast_encoded_value(
        F.get(vector, VECTOR_FIELD_INDEXES[name]), FLIGHT_TYPES[name]
    )


def _array_length(values: Column) -> Column:
    return F.array_size(values).cast("bigint")
