"""Tests for the dashboard data job using synthetic monitor output directories."""

import gzip
import json
import os
import uuid
from pathlib import Path

import pytest

from aerowake.jobs.dashboard import PANELS, Dashboard, read_trend
from aerowake.plans.inputs import read_clean_archive
from aerowake.schemas import CLEANED_SCHEMA, MESSAGES_SCHEMA
from aerowake.sources.json_folders import JsonFolder, with_processing_hour, write_json
from aerowake.sources.topics import FolderTopic
from aerowake.streaming.monitor import (
    CLEANED_OUTPUT,
    SCORED_OUTPUT,
    WINDOW_OUTPUT,
    run_monitor,
)
from aerowake.streaming.runner import Outputs
from tests.rows import as_json, flight, timestamp_at, values, write_parquet


class MonitorHarness:
    """Simulates monitor output batch by batch. In live mode, file mtimes track the rows' processing time."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self.folder = folder
        self.is_live = False

    def add_batch(self, second: int, *records: dict, tail: str = "") -> None:
        """Write one cleaned and one scored file for records processed at ``second``."""
        batch_time = timestamp_at(second)
        default_flags = {"is_anomaly": False, "rule_based_anomaly": False}
        for output, time_str in (
            (CLEANED_OUTPUT, batch_time.isoformat()),
            (SCORED_OUTPUT, f"{batch_time:%F %T}"),
        ):
            rows = [
                {"message_id": message_id, "processing_time": time_str}
                | default_flags
                | record
                for message_id, record in enumerate(records)
            ]
            path = self.add_file(
                f"{output}/processing_hour={batch_time:%FT%H}", rows, tail
            )
            if self.is_live:
                os.utime(path, (batch_time.timestamp() + 1, batch_time.timestamp() + 1))

    def add_file(self, folder: str, rows: list[dict], tail: str = "") -> Path:
        path = self.folder / "monitor" / folder / f"part-{uuid.uuid4()}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(json.dumps(row) + "\n" for row in rows) + tail)
        return path

    def refresh(self, search: str = "", recent_flags: bool = False) -> dict:
        """Refresh the panels with a new Dashboard instance to simulate a process restart."""
        paths = (str(self.folder / name) for name in ("monitor", "panels"))
        return Dashboard(self._spark, *paths).refresh(search, recent_flags)


@pytest.fixture
def monitor(spark, tmp_path):
    return MonitorHarness(spark, tmp_path)


def test_missing_directories_return_zero_counts_and_empty_panels(monitor):
    panels = monitor.refresh()
    assert tuple(panels["headline"].first()) == (
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        0,
        0,
        0,
        0,
    )
    assert values(panels["freshness"], "newest_at") == [None] * 3
    assert all(
        panels[name].isEmpty() for name in set(PANELS) - {"headline", "freshness"}
    )


@pytest.mark.parametrize("is_live", [False, True])
def test_panels_show_recent_flights_and_all_time_anomalies(monitor, is_live):
    monitor.is_live = is_live
    monitor.add_batch(
        -20_000, flight(callsign="ODD", is_anomaly=True), flight(baro_altitude=1.0)
    )
    for second in (-4_000, -10, 0, 10):
        monitor.add_batch(second, flight())
    fast_flight = flight(
        callsign="FAST", origin_country="Sudia", velocity=530.0, rule_based_anomaly=True
    )
    monitor.add_batch(25, flight(callsign="ODD"), fast_flight)
    windows = [
        {"window_start": timestamp_at(n).isoformat(), "flight_count": n}
        for n in (120, 0)
    ]
    monitor.add_file(WINDOW_OUTPUT, windows)

    panels = monitor.refresh(search="SUD")
    metrics = (
        "active_flights",
        "anomalies",
        "avg_altitude",
        "avg_velocity",
        "last_received_at",
    )
    assert values(panels["headline"], *metrics) == [
        (6, 1, 10_000.0, 280.0, timestamp_at(25))
    ]
    assert values(panels["map"].filter("is_anomaly"), "callsign") == ["FAST", "ODD"]
    assert values(panels["top_countries"], "place", "flight_count") == [(1, 5), (2, 1)]
    assert values(panels["feed"], "place", "severity")[::7] == [
        (1, "red"),
        (8, "orange"),
    ]
    assert values(panels["trend"], "window_start") == [
        timestamp_at(0),
        timestamp_at(120),
    ]
    assert values(panels["explorer"], "callsign") == ["FAST"]
    assert None not in values(panels["freshness"], "newest_clock")


@pytest.mark.parametrize("is_live", [False, True])
def test_recent_flags_use_same_batches_as_flights(monitor, is_live):
    monitor.is_live = is_live
    assert values(monitor.refresh(recent_flags=True)["headline"], "anomalies") == [0]
    monitor.add_batch(-1, flight(callsign="OLD", is_anomaly=True))
    monitor.add_batch(0, flight(callsign="NEW", is_anomaly=True))
    for second in (10, 20, 30, 400):
        monitor.add_batch(second, flight(callsign="OLD"))

    panels = monitor.refresh(recent_flags=True)
    assert values(panels["headline"], "active_flights", "anomalies") == [(5, 1)]
    assert values(panels["map"].filter("is_anomaly"), "callsign") == ["NEW"]


def test_refresh_reports_deltas_and_skips_corrupt_files(monitor):
    def refresh_headline():
        metrics = ("active_flights", "flights_delta", "anomalies", "anomalies_delta")
        return values(monitor.refresh()["headline"], *metrics, "velocity_delta")

    monitor.add_batch(0, flight(velocity=200.0, is_anomaly=True))
    assert refresh_headline() == [(1, 0, 1, 0, 0.0)]

    monitor.add_batch(10, flight(velocity=300.0, is_anomaly=True))
    monitor.add_batch(20)
    # Simulate a truncated JSON line.
    monitor.add_batch(30, flight(is_anomaly=True), tail='{"icao24": "a0')
    assert refresh_headline() == [(2, 1, 2, 1, 50.0)]

    for hour in range(1, 4):
        monitor.add_batch(3600 * hour, flight(velocity=250.0, is_anomaly=True))
        assert refresh_headline() == [(2 + hour, 1, 2 + hour, 1, 0.0)]


def test_reads_only_recent_files_from_live_directory(spark, monitor):
    monitor.is_live = True
    for second in range(0, 600, 30):
        monitor.add_batch(second, flight())
    cleaned_folder = JsonFolder(
        spark, f"{monitor.folder}/monitor/{CLEANED_OUTPUT}", CLEANED_SCHEMA
    )
    assert cleaned_folder.last_written == timestamp_at(571)
    latest_df = cleaned_folder.newest(lambda df: df.count() >= 5)
    assert values(latest_df, "processing_time") == [
        timestamp_at(second) for second in range(420, 600, 30)
    ]


def test_anomalies_are_counted_once_per_file(monitor):
    monitor.add_batch(0, flight(is_anomaly=True))
    monitor.refresh()
    [processed_file] = (monitor.folder / "monitor" / SCORED_OUTPUT).rglob("*.json")
    processed_file.write_text("")
    assert values(monitor.refresh()["headline"], "anomalies") == [1]


def test_json_archive_is_compressed_and_round_trips(spark, small_dir, tmp_path):
    column_mapping = {"state_id": "message_id", "received_at": "processing_time"}
    flights_df = read_clean_archive(spark, small_dir).withColumnsRenamed(column_mapping)
    write_json(with_processing_hour(flights_df), str(tmp_path / "cleaned"))

    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    assert 3 * stored_bytes < sum(
        map(len, values(flights_df.selectExpr("to_json(struct(*)) line"), "line"))
    )
    actual_df = JsonFolder(spark, str(tmp_path / "cleaned"), CLEANED_SCHEMA).intact()
    assert values(actual_df, *column_mapping.values()) == values(
        flights_df, *column_mapping.values()
    )


def test_corrupt_gzip_files_are_skipped_entirely(spark, tmp_path):
    # Simulate corruption in every batch except the first.
    mutations = [
        lambda data: data,
        lambda data: data[: len(data) // 2],
        lambda data: data[:-8] + bytes(4) + data[-4:],
        lambda data: data[20:],
        lambda data: b"",
    ]
    monitor = MonitorHarness(spark, tmp_path / "100% a+b")
    for second, mutate in enumerate(mutations):
        monitor.add_batch(second, *[flight(is_anomaly=True)] * 2000)
        for path in list(monitor.folder.rglob("*.json")):
            path.with_suffix(".json.gz").write_bytes(
                mutate(gzip.compress(path.read_bytes()))
            )
            path.unlink()
    monitor.add_batch(-1, flight(is_anomaly=True))

    metrics = ("active_flights", "anomalies", "last_received_at")
    assert values(monitor.refresh()["headline"], *metrics) == [
        (2001, 2001, timestamp_at(0))
    ]


def test_truncated_monitor_output_files_are_skipped_entirely(spark, monitor, model):
    topic = monitor.folder / "topic"
    output = monitor.folder / "monitor"

    def publish_and_process(*seconds):
        payloads = {
            second: as_json(flight(second, velocity=500.0)).encode()
            for second in seconds
        }
        messages = [
            {"message_id": second, "payload": payload}
            for second, payload in payloads.items()
        ]
        write_parquet(topic / f"{seconds[0]}.parquet", messages, MESSAGES_SCHEMA)
        run_monitor(
            FolderTopic(str(topic)).subscribe(spark), model, Outputs(spark, str(output))
        )

    publish_and_process(0, 1, 600)
    first_run_files = [
        path for path in output.rglob("part-*.json") if path.stat().st_size
    ]
    publish_and_process(1200, 1201)
    assert len(first_run_files) == 3
    for path in first_run_files:
        os.truncate(path, path.stat().st_size - 9)

    panels = monitor.refresh()
    assert values(panels["map"].filter("is_anomaly"), "message_id") == [1200, 1201]
    assert values(panels["feed"], "message_id") == [1200, 1201]
    assert values(panels["trend"], "window_start") == [timestamp_at(600)]
    assert values(read_trend(spark, str(output / WINDOW_OUTPUT)), "window_start") == [
        timestamp_at(600)
    ]
