"""Small input tables generated from edge-case values.

All data is synthetic, including the malformed payloads.
"""

import math
import shutil
from itertools import cycle
from pathlib import Path
from random import Random

from aerowake.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.rows import (
    MIDNIGHT,
    as_json,
    flight,
    timestamp_at,
    make_snapshot,
    write_parquet,
)

_MISSING_VALUES = [None, math.nan]
_EDGE_CASE_VALUES = {
    "icao24": [None, "", "A00001", "123456", "1e0005"],
    "callsign": [None, "", "   ", " ABC1  ", "abc1", "\tABC1", "a00002", "true"],
    "origin_country": [
        None,
        "",
        " Norland ",
        "NORLAND",
        "Norland\xa0",
        "Åland",
        "Åland",
    ],
    "longitude": [*_MISSING_VALUES, 180.0, -180.0, 179.995, -179.995, 0.0, -0.0, 181.0],
    "latitude": [*_MISSING_VALUES, 90.0, 89.995, -90.0, 0.0, -0.125, 95.0],
    "baro_altitude": [*_MISSING_VALUES, 0.0, -30.0, 499.75, 500.0, 10_150.0, 250_000.0],
    "velocity": [*_MISSING_VALUES, 0.0, -1.0, 400.0, 400.25, 9_000.0],
    "vertical_rate": [*_MISSING_VALUES, -15.0, -15.25, -2.0, 2.0],
    "heading": _MISSING_VALUES,
    "on_ground": [None, True],
    "position_time": [
        None,
        MIDNIGHT - 86_400,
        MIDNIGHT,
        MIDNIGHT + 119,
        MIDNIGHT + 4_000,
    ],
}
_MALFORMED_PAYLOADS = [
    "",
    "  ",
    "null",
    "7",
    "[]",
    "<html>",
    '{"icao24": "a0',
    "{} {}",
    '{"velocity": "1"}',
]
_WRONG_TYPE_VALUES = ["12d", "Infinity", "7", "no", 0, True, [1], {"a": 1}]
_SEARCH_PATTERNS = [
    None,
    "",
    " ",
    "nor",
    "^NORLAND$",
    "å",
    "land|ia",
    "(",
    "[",
    "nowhere",
]


def write(output_dir: Path, models_dir: str, empty: bool = False) -> str:
    """Write all input tables to ``output_dir`` and copy the stored models from ``models_dir``."""
    rng = Random(7)
    tables = {
        "flight_states": _generate_states(rng),
        "flight_messages": _generate_messages(rng),
        "api_snapshots": _generate_snapshots(rng),
        "landing_files": _files(rng),
        "dashboard_refreshes": _generate_refreshes(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(
            Path(get_table_path(output_dir, name)),
            [] if empty else rows,
            TABLE_SCHEMAS[name],
        )
    for name in ("stored_models", "stored_trees"):
        shutil.copyfile(
            get_table_path(models_dir, name), get_table_path(output_dir, name)
        )
    return str(output_dir)


def _generate_reports(rng: Random, count: int) -> list[tuple[int, dict]]:
    """Return (arrival second, record) pairs with duplicates and a third skewed to one address."""
    reports = []
    for _ in range(count):
        event_second = 60 * rng.randrange(-60, 60) + rng.choice([0, 0, 1, 5, 6])
        aircraft_id = rng.randrange(120)
        record = flight(
            event_second,
            icao24="000001" if rng.random() < 1 / 3 else f"a{aircraft_id:05d}",
            callsign=f"ABC{aircraft_id + rng.randrange(2)}",
            origin_country=rng.choice(
                ["Norland", "Norland", f"Sud{aircraft_id % 14}ia"]
            ),
            longitude=8.5 + rng.choice([0, 0.015625, 0.25, 0.5, 2]),
            baro_altitude=rng.choice([300.0, 10_000.0, 75.0 * rng.randrange(160)]),
            velocity=rng.randrange(400, 1200) / 4,
            vertical_rate=rng.randrange(-70, 40) / 4,
            heading=float(rng.randrange(360)),
        )
        for field, choices in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.12:
                record[field] = rng.choice(choices)
        for _ in range(rng.choice([1] * 9 + [3])):
            reports.append(
                (event_second + rng.choice([0, 0, 0, 10, 70, 200, 2_000]), record)
            )
    return reports


def _generate_states(rng: Random) -> list[dict]:
    return [
        {"state_id": state_id, "received_at": timestamp_at(arrival)} | record
        for state_id, (arrival, record) in enumerate(_generate_reports(rng, 900))
    ]


def _generate_messages(rng: Random) -> list[dict]:
    payloads = [
        (arrival, as_json(record).encode())
        for arrival, record in _generate_reports(rng, 700)
    ]
    payloads += [(0, text.encode()) for text in _MALFORMED_PAYLOADS] + [
        (0, None),
        (0, b'{"icao24": "\xff"}'),
    ]
    return [
        {
            "message_id": message_id,
            "topic_partition": message_id % 3,
            "log_offset": message_id // 3 + 65_000 * (message_id // 200),
            "appended_at": timestamp_at(arrival),
            "payload": payload,
        }
        for message_id, (arrival, payload) in enumerate(payloads)
        if message_id % 50 != 7
    ]


def _generate_snapshots(rng: Random) -> list[dict]:
    def build_snapshot(snapshot_id: int, num_reports: int, **overrides: object) -> dict:
        records = [record for _, record in _generate_reports(rng, num_reports)]
        for record, field, value in zip(
            records[::3], cycle(_EDGE_CASE_VALUES), cycle(_WRONG_TYPE_VALUES)
        ):
            record[field] = value
        return make_snapshot(
            snapshot_id,
            records,
            run_id=snapshot_id % 4,
            fetched_at=timestamp_at(snapshot_id // 9),
            **overrides,
        )

    bodies = [
        *_MALFORMED_PAYLOADS,
        None,
        '{"states": null}',
        '{"states": []}',
        '{"states": [["a1"], []]}',
    ]
    snapshots = [build_snapshot(2 * i, rng.choice([2, 30, 150])) for i in range(16)]
    snapshots += [
        build_snapshot(2 * i + 1, 0, response_body=body)
        for i, body in enumerate(bodies)
    ]
    snapshots += [
        build_snapshot(40 + i, 5, http_status=status)
        for i, status in enumerate([None, 399, 400])
    ]
    return snapshots + snapshots[:3]


def _files(rng: Random) -> list[dict]:
    def make_jsonl(line_ending: str) -> str:
        return "".join(
            as_json(record) + line_ending for _, record in _generate_reports(rng, 4)
        )

    contents = [
        make_jsonl(line_ending)
        for line_ending in ("\n", "\r\n", "\n\n", "\n \n")
        for _ in range(3)
    ]
    contents += [
        "",
        "\n",
        make_jsonl("\n")[:-1],
        make_jsonl("\n")[:-9],
        make_jsonl("\n") + "<html>\n",
    ]
    name_templates = ["part-{}.json"] * 8 + [
        ".part-{}.json.crc",
        "part-{}.json.tmp",
        "PART-{}.json",
    ]
    return [
        {
            "file_id": file_id,
            "folder": rng.choice(["north", "north", "North", "south east"]),
            "file_name": rng.choice(name_templates).format(file_id),
            "modified_at": timestamp_at(rng.randrange(12)),
            "file_text": rng.choice(contents),
        }
        for file_id in range(70)
    ]


def _generate_refreshes(rng: Random) -> list[dict]:
    refreshes = [
        {
            "refresh_id": refresh_id,
            "session_id": rng.choice([1, 1, 2, 3, refresh_id]),
            "refreshed_at": timestamp_at(
                rng.choice([-9_000, 0, rng.randrange(-3_700, 6_000, 5)])
            ),
            "search_text": rng.choice(_SEARCH_PATTERNS),
        }
        for refresh_id in range(90)
    ]
    return refreshes + refreshes[:5]
