"""Column names and schemas for all datasets the library reads or writes."""

# Flight record fields, in message serialization order.
FLIGHT_TYPES = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "velocity": "double",
    "vertical_rate": "double",
    "heading": "double",
    "on_ground": "boolean",
    "position_time": "bigint",
}
FLIGHT_FIELDS = tuple(FLIGHT_TYPES)
FLIGHT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FLIGHT_TYPES.items())

# Anomaly model features. The order must match the feature indices in stored models.
FEATURES = (
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "heading",
    "longitude",
    "latitude",
)

STATES_SCHEMA = f"state_id bigint, received_at timestamp, {FLIGHT_SCHEMA}"
MESSAGES_SCHEMA = (
    "message_id bigint, topic_partition int, log_offset bigint, appended_at timestamp, "
    "payload binary"
)
SNAPSHOTS_SCHEMA = "snapshot_id bigint, run_id bigint, fetched_at timestamp, http_status int, response_body string"
LANDING_FILES_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp, file_text string"
REFRESHES_SCHEMA = (
    "refresh_id bigint, session_id bigint, refreshed_at timestamp, search_text string"
)

MODELS_SCHEMA = (
    "model_id bigint, saved_at timestamp, sample_size int, score_offset double, "
    "feature_means array<double>, feature_scales array<double>, model_country string"
)
NODE_SCHEMA = (
    "feature_no int, threshold double, left_child int, right_child int, n_samples int"
)
TREES_SCHEMA = f"tree_id bigint, model_id bigint, nodes array<struct<{NODE_SCHEMA}>>"

CLEANED_SCHEMA = f"message_id bigint, {FLIGHT_SCHEMA}, processing_time timestamp"
SCORED_SCHEMA = (
    "message_id bigint, icao24 string, callsign string, origin_country string, latitude double, "
    "longitude double, baro_altitude double, velocity double, vertical_rate double, "
    "anomaly_score double, is_anomaly boolean, rule_based_anomaly boolean, processing_time string"
)
WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, flight_count bigint, avg_vertical_rate double"
COUNTRIES_SCHEMA = "origin_country string, active_flights bigint, avg_velocity double, avg_altitude double"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested columns are not supported."""
    return [field.split()[0] for field in schema.split(", ")]
