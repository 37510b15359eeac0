"""Tests for decoding, encoding and cleaning records. The malformed messages are synthetic."""

import json
import math

import pytest

from aerowake import schemas
from aerowake.operators import cleaning, codec, snapshots
from aerowake.operators.alerts import with_rule_flags
from aerowake.operators.quality import count_dropped_late_records
from aerowake.plans import ingestion
from aerowake.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.rows import (
    as_json,
    flight,
    frame,
    timestamp_at,
    make_snapshot,
    make_states_df,
    values,
)

UNPARSEABLE_PAYLOADS = [
    None,
    b"",
    b"null",
    b'"text"',
    b'[{"icao24": "a"}]',
    b'{"icao24": "a"',
    b'{"icao24": "a", "velocity": }',
    b'{"icao24": "a",}',
    b'{"icao24": "a"} trailing',
    b'{"icao24": "a"}{"icao24": "b"}',
    b'{"icao24": "a"}, {"icao24": "b"}',
    b'{"icao24": "a"}]',
    b"{'icao24': 'a'}",
    b'{"icao24": "\xff"}',
    b'{"icao24": "a", "velocity": NaN}',
    b'{"icao24": "a", "other": [-Infinity]}',
    b'{"icao24": +INF}',
]
PARSEABLE_PAYLOADS = {
    b"{}": {},
    b'{"icao24": 1e5, "callsign": 1.50}': {"icao24": "1e5", "callsign": "1.50"},
    b'{"icao24": 12e999, "callsign": -0}': {"icao24": "12e999", "callsign": "-0"},
    b'{"callsign": "NaN", "icao24": "St. \\"1.0"}': {
        "callsign": "NaN",
        "icao24": 'St. "1.0',
    },
    b' {"icao24": "a"}\r\n': {"icao24": "a"},
    b'{"icao24": 123456, "callsign": " a}b\\t"}': {
        "icao24": "123456",
        "callsign": " a}b\t",
    },
    b'{"icao24": true, "callsign": "true"}': {"callsign": "true"},
    b'{"icao24": ["a"], "callsign": "[1]", "origin_country": {}}': {"callsign": "[1]"},
    b'{"ICAO24": "a", "other": {"icao24": "b"}}': {},
    b'{"velocity": "12.5", "heading": 12, "latitude": 1e1}': {
        "heading": 12.0,
        "latitude": 10.0,
    },
    b'{"velocity": [1], "heading": "Infinity", "latitude": 2}': {"latitude": 2.0},
    b'{"timestamp": 1.5, "on_ground": "true", "heading": 1}': {"heading": 1.0},
    b'{"timestamp": "5", "on_ground": 1}': {},
    b'{"timestamp": 5, "on_ground": false}': {"position_time": 5, "on_ground": False},
    b'{"origin_country": "\\u00c5land"}': {"origin_country": "Åland"},
}


def decode(spark, payloads):
    rows = [{"message_id": i, "payload": payload} for i, payload in enumerate(payloads)]
    decoded_df = codec.decode_messages(
        frame(spark, rows, "message_id bigint, payload binary")
    )
    records = (
        decoded_df.orderBy("message_id")
        .drop("message_id", "payload")
        .toArrow()
        .to_pylist()
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in records
    ]


def test_parsing_requires_a_single_valid_json_object(spark):
    assert decode(spark, UNPARSEABLE_PAYLOADS) == [{"parsed": False}] * len(
        UNPARSEABLE_PAYLOADS
    )


def test_invalid_value_nulls_only_its_own_field(spark):
    assert decode(spark, PARSEABLE_PAYLOADS) == [
        {"parsed": True} | fields for fields in PARSEABLE_PAYLOADS.values()
    ]


def test_nan_string_decodes_to_nan(spark):
    assert math.isnan(decode(spark, [b'{"velocity": "NaN"}'])[0]["velocity"])


def test_replayed_messages_decode_to_the_archived_records(spark, awkward_dir):
    messages_df = ingestion.replay_archive_as_messages(spark, awkward_dir)
    archive_df = read_table(spark, awkward_dir, "flight_states").drop("received_at")
    assert_same_rows(
        codec.decode_messages(messages_df).select(*archive_df.columns), archive_df
    )

    expected_keys = list(json.loads(as_json(flight())))
    assert all(
        list(json.loads(payload)) == expected_keys
        for payload in values(messages_df, "payload")
    )


def test_every_message_is_either_clean_or_rejected(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "flight_messages")
    clean_df = cleaning.clean_messages(messages_df)
    rejected_df = cleaning.get_rejected_messages(messages_df)
    output_ids = values(clean_df, "message_id") + values(rejected_df, "message_id")
    assert sorted(output_ids) == values(messages_df, "message_id")


def test_cleaning_requires_position_and_valid_altitude_or_velocity(spark):
    valid_rows = [
        flight(icao24="", latitude=95.0),
        flight(velocity=None),
        flight(baro_altitude=-5.0, velocity=0.0),
        flight(baro_altitude=0.0, velocity=math.nan),
    ]
    invalid_rows = [
        flight(icao24=None),
        flight(longitude=math.nan),
        flight(baro_altitude=None),
        flight(baro_altitude=0.0, velocity=None),
        flight(baro_altitude=0.0, velocity=-1.0),
    ]
    assert values(
        cleaning.clean_flights(make_states_df(spark, valid_rows + invalid_rows)),
        "state_id",
    ) == [0, 1, 2, 3]


def test_only_spaces_are_trimmed(spark):
    padded_df = make_states_df(
        spark, [flight(callsign=" \tA1 ", origin_country=" Norland\xa0 ")]
    )
    names = values(cleaning.trim_names(padded_df), "callsign", "origin_country")
    assert names == [("\tA1", "Norland\xa0")]


def test_processing_time_can_be_overridden(spark):
    result_df = cleaning.with_processing_time(
        make_states_df(spark, [flight()]), at=timestamp_at(5)
    )
    assert values(result_df, "processing_time") == [timestamp_at(5)]


def test_rules_flag_only_values_beyond_thresholds(spark):
    normal_rows = [
        flight(vertical_rate=-15.0, baro_altitude=500.0, velocity=400.0),
        flight(vertical_rate=None, velocity=math.nan),
        flight(baro_altitude=10.0, on_ground=None),
        flight(baro_altitude=10.0, on_ground=True),
    ]
    anomalous_rows = [
        flight(vertical_rate=-15.5),
        flight(baro_altitude=499.5),
        flight(velocity=400.5),
    ]
    result_df = with_rule_flags(make_states_df(spark, normal_rows + anomalous_rows))
    flags = values(result_df, "state_id", "rule_based_anomaly")
    assert [flag for _, flag in flags] == [False] * 4 + [True] * 3


def test_state_vectors_are_parsed_by_array_index(spark):
    callsigns = {"AB1  \t": "AB1", "": None, "    ": "", None: None}
    snapshot_rows = [
        make_snapshot(
            1, [flight(callsign=callsign, vertical_rate=-3.0) for callsign in callsigns]
        ),
        make_snapshot(2, [], response_body='{"states": [7, ["b00001"]]}'),
        make_snapshot(3, [flight()], http_status=503),
        make_snapshot(4, [], response_body='{"states": [["cut off"]'),
    ]
    states_df = snapshots.flatten_states(
        frame(spark, snapshot_rows, schemas.SNAPSHOTS_SCHEMA)
    )
    result_df = states_df.orderBy(*snapshots.VECTOR_ID_COLUMNS).select(
        *schemas.FLIGHT_FIELDS
    )
    null_row = dict.fromkeys(schemas.FLIGHT_FIELDS)
    assert result_df.toArrow().to_pylist() == [
        *(
            flight(callsign=callsign, vertical_rate=-3.0)
            for callsign in callsigns.values()
        ),
        null_row,
        null_row | {"icao24": "b00001"},
    ]


def test_state_vector_fields_accept_only_compatible_types(spark):
    expected_by_literal = {
        "12": {"string": "12", "double": 12.0, "bigint": 12},
        "0": {"string": "0", "double": 0.0, "bigint": 0},
        "-1.50": {"string": "-1.50", "double": -1.5},
        "1e5": {"string": "1e5", "double": 100_000.0},
        "1e999": {"string": "1e999"},
        "true": {"boolean": True},
        **{
            f'"{s}"': {"string": s}
            for s in ("12", "12d", "Infinity", "no", "true", "[1]")
        },
        **dict.fromkeys(["null", "[1]", '{"a": 1, "a": 2}'], {}),
    }
    vectors = ", ".join(
        f"[{', '.join([literal] * 12)}]" for literal in expected_by_literal
    )
    bodies = [
        f'{{"states": [{vectors}]}}',
        '{"states": [["a", NaN]]}',
        '{1: 2, "states": [[1]]}',
    ]
    snapshot_rows = [
        make_snapshot(n, [], response_body=body) for n, body in enumerate(bodies)
    ]
    states_df = snapshots.flatten_states(
        frame(spark, snapshot_rows, schemas.SNAPSHOTS_SCHEMA)
    )
    assert states_df.orderBy("state_no").select(
        *schemas.FLIGHT_FIELDS
    ).toArrow().to_pylist() == [
        {
            name: expected_by_type.get(data_type)
            for name, data_type in schemas.FLIGHT_TYPES.items()
        }
        for expected_by_type in expected_by_literal.values()
    ]


def test_late_record_counts_include_extreme_timestamps(spark):
    times = [2**63 - 1, -(2**63), 0]
    records = [
        flight(position_time=t, received_at=timestamp_at(10 * n))
        for n, t in enumerate(times)
    ]
    counts_df = count_dropped_late_records(
        make_states_df(spark, records), allowances=[60]
    )
    assert values(counts_df, "records", "dropped", "windows_hit") == [(3, 2, 2)]


@pytest.mark.parametrize(("target", "calls"), [(3, 1), (4, 2), (5, 3), (800, 5)])
def test_collection_selects_whole_snapshots_up_to_target(spark, target, calls):
    snapshot_rows = [
        make_snapshot(n, [flight(icao24=str(n + k)) for k in range(3)])
        for n in range(7)
    ]
    selected_df = snapshots.select_collected_snapshots(
        frame(spark, snapshot_rows * 2, schemas.SNAPSHOTS_SCHEMA), target
    )
    assert values(selected_df, "snapshot_id") == list(range(calls))
