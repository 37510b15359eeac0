"""Tests for streaming jobs over multiple runs. Each run restarts the job from its checkpoint."""

import logging
import time
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from aerowake import schemas
from aerowake.anomaly.store import ModelStore
from aerowake.jobs.archive import replay
from aerowake.jobs.cold_start import cold_start
from aerowake.operators.cleaning import clean_messages
from aerowake.plans import streams
from aerowake.sources.hourly import HourlyTable
from aerowake.sources.tables import stream_parquet
from aerowake.sources.topics import FolderTopic
from aerowake.streaming import (
    feed,
    flagged,
    ingest,
    live_tables,
    monitor,
    refreshing,
    watches,
)
from aerowake.streaming.runner import Job, Outputs, await_queries
from tests.comparison import assert_same_rows
from tests.rows import (
    MIDNIGHT,
    as_json,
    flight,
    timestamp_at,
    make_snapshot,
    make_states_df,
    values,
    write_parquet,
)

WEEK_SECONDS = 7 * 86_400
MAX_LONG = 2**63 - 1


class StreamHarness:
    """Provides an input topic and an output directory for running streaming jobs in tests."""

    def __init__(self, spark, folder: Path):
        self.topic = FolderTopic(str(folder / "topic"))
        self.outputs = Outputs(spark, str(folder / "outputs"))
        self._sent = 0

    def send(self, *records: dict, arrival: int = 0) -> None:
        messages = [
            {
                "message_id": message_id,
                "topic_partition": message_id % 2,
                "log_offset": 10 * message_id,
                "appended_at": timestamp_at(arrival),
                "payload": as_json(record).encode(),
            }
            for message_id, record in enumerate(records, self._sent)
        ]
        write_parquet(
            Path(self.topic.path, f"{self._sent}.parquet"),
            messages,
            schemas.MESSAGES_SCHEMA,
        )
        self._sent += len(records)

    def messages(self):
        return self.topic.subscribe(self.outputs.spark)

    def deliver(self, job: Job, *records: dict, arrival: int = 0) -> None:
        self.send(*records, arrival=arrival)
        await_queries(job(clean_messages(self.messages()), self.outputs))

    def replay_last_batch(self, job: Job, checkpoint_glob: str = "*") -> None:
        """Rerun the job as if it had crashed between writing and committing its last batch."""
        commit_file = max(
            Path(self.outputs.folder).glob(
                f"_checkpoints/{checkpoint_glob}/commits/[0-9]"
            )
        )
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        await_queries(job(clean_messages(self.messages()), self.outputs))


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_flights(count: int, **overrides) -> list[dict]:
    return [flight(icao24=str(n), heading=float(n), **overrides) for n in range(count)]


def test_airborne_only_applies_only_rules_to_ineligible_records(stream, model):
    ineligible_records = (
        flight(on_ground=True),
        flight(on_ground=None),
        flight(velocity=500.0, heading=None),
    )
    stream.send(flight(), *ineligible_records)
    monitor.run_monitor(stream.messages(), model, stream.outputs, airborne_only=True)
    airborne_row, *ineligible_rows = (
        monitor.read_scored(stream.outputs).orderBy("message_id").collect()
    )
    assert airborne_row.is_anomaly == (airborne_row.anomaly_score < 0)
    assert [(row.anomaly_score, row.is_anomaly) for row in ineligible_rows] == [
        (None, False)
    ] * 3
    assert [row.rule_based_anomaly for row in ineligible_rows] == [False, False, True]


def test_monitor_resumes_without_data_loss_or_duplicates(stream, model):
    def run_and_get_totals():
        monitor.run_monitor(stream.messages(), model, stream.outputs)
        return {
            name: counts
            for name, *counts in monitor.compute_output_totals(stream.outputs).collect()
        }

    stream.send(flight(10), flight(20, velocity=500.0), flight(icao24=None))
    assert run_and_get_totals()["windowed_stats"] == [0, 0, None]
    stream.send(flight(180, origin_country="Sudia"))
    expected = {
        "cleaned_flights": [3, 3, None],
        "country_aggregations": [2, 3, None],
        "windowed_stats": [1, 2, None],
        "anomaly_detection": [3, 3, 1],
    }
    assert run_and_get_totals() == expected
    assert run_and_get_totals() == expected


def test_live_monitor_consumes_topic_until_a_sink_fails(spark, stream):
    outputs = Outputs(spark, stream.outputs.folder, live=True, batch_seconds=1)

    def fail_after_counts_written(_batch_df, _batch_id):
        deadline = time.monotonic() + 60
        while monitor.read_countries(outputs).isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        raise OSError("disk full")

    def start_failing_query(flights_df, outputs):
        stream.send(flight())
        return outputs.start(
            "failing", flights_df.writeStream.foreachBatch(fail_after_counts_written)
        )

    with pytest.raises(StreamingQueryException, match="disk full"):
        monitor.run_monitor(
            stream.messages(), None, outputs, also=[start_failing_query]
        )
    assert not spark.streams.active
    assert values(monitor.read_countries(outputs), "active_flights") == [1]
    assert "anomaly_detection" not in values(
        monitor.compute_output_totals(outputs), "output_name"
    )


def test_finalized_window_is_written_once_and_ignores_late_records(stream):
    def deliver_and_read_windows(*records):
        stream.deliver(monitor.start_windows, *records)
        windows_df = monitor.read_windows(stream.outputs)
        return values(windows_df, "window_start", "flight_count", "avg_vertical_rate")

    assert deliver_and_read_windows(flight(10, vertical_rate=1.0), flight(179)) == []
    assert deliver_and_read_windows(flight(20, vertical_rate=0.25), flight(180)) == [
        (timestamp_at(0), 2, 0.63)
    ]
    assert deliver_and_read_windows(flight(15), flight(400)) == [
        (timestamp_at(0), 2, 0.63),
        (timestamp_at(120), 2, 0.0),
    ]


def test_scoring_is_idempotent_on_batch_replay(stream, model, caplog):
    job = partial(monitor.start_scored, model=model)
    with caplog.at_level(logging.INFO, "aerowake"):
        stream.deliver(job, flight(), flight(velocity=500.0))
    assert "'scored': 2, 'flagged': 1" in caplog.text
    stream.replay_last_batch(job)
    assert values(monitor.read_scored(stream.outputs), "message_id") == [0, 1]


def test_late_record_is_counted_without_overwriting_latest_position(stream):
    job = live_tables.start_aircraft_status
    stream.deliver(job, flight(100), flight(icao24="b"))
    stream.deliver(job, flight(50, velocity=500.0))
    stream.replay_last_batch(job)
    stream.deliver(job, flight(position_time=None))
    status_df = live_tables.read_aircraft_status(stream.outputs)
    assert values(status_df, "icao24", "position_time", "records", "rule_flagged") == [
        ("a00001", MIDNIGHT + 100, 3, 1),
        ("b", MIDNIGHT, 1, 0),
    ]


def test_aircraft_estimates_persist_across_restarts(stream):
    stream.deliver(live_tables.start_aircraft_estimates, *make_flights(3))
    stream.deliver(live_tables.start_aircraft_estimates, *make_flights(5))
    estimates_df = live_tables.read_aircraft_estimates(stream.outputs)
    assert values(estimates_df, "records", "aircraft_estimate") == [(8, 5)]


def test_late_record_updates_window_exactly_once(stream):
    job = live_tables.start_corrected_windows
    stream.deliver(job, flight(0, vertical_rate=1.0), flight(9_000))
    stream.deliver(job, flight(1, vertical_rate=2.0), flight(2, vertical_rate=None))
    stream.replay_last_batch(job)
    windows_df = live_tables.read_corrected_windows(stream.outputs)
    assert values(
        windows_df, "window_start", "flight_count", "avg_vertical_rate", "versions"
    ) == [
        (timestamp_at(0), 3, 1.5, 2),
        (timestamp_at(9_000), 1, 0.0, 1),
    ]


def test_alert_suppression_persists_across_restarts_and_is_not_extended(stream):
    watch = watches.RULE_ALERTS
    make_fast_flight = partial(flight, velocity=500.0)
    stream.deliver(
        watch.start, make_fast_flight(200), make_fast_flight(0), make_fast_flight(0)
    )
    stream.replay_last_batch(watch.start)
    stream.deliver(
        watch.start,
        make_fast_flight(299, baro_altitude=100.0),
        make_fast_flight(300),
        make_fast_flight(599),
    )
    alerts = values(watch.read(stream.outputs), "message_id", "rule_name")
    assert alerts == [(1, "fast"), (3, "low"), (4, "fast")]


def test_deduplicates_across_restarts_regardless_of_event_time(stream):
    watch = watches.DISTINCT_REPORTS
    stream.deliver(watch.start, flight(longitude=0.0), flight(30 * 86_400))
    stream.deliver(
        watch.start, flight(longitude=-0.0), flight(-86_400), flight(longitude=1.0)
    )
    assert values(watch.read(stream.outputs), "message_id") == [0, 1, 3, 4]


def test_deduplication_never_expires_state_or_drops_late_arrivals(stream):
    watch = watches.DISTINCT_REPORTS
    stream.deliver(watch.start, flight(), flight(position_time=MAX_LONG))
    stream.deliver(watch.start, flight(WEEK_SECONDS), arrival=WEEK_SECONDS)
    stream.replay_last_batch(watch.start)
    stream.deliver(
        watch.start, flight(), flight(position_time=MAX_LONG), arrival=WEEK_SECONDS
    )
    stream.deliver(
        watch.start,
        flight(1),
        flight(position_time=-MAX_LONG - 1),
        arrival=-WEEK_SECONDS,
    )
    assert values(watch.read(stream.outputs), "message_id") == [0, 1, 2, 5, 6]


def test_rule_alerts_handle_extreme_timestamps(stream):
    timestamps = [-MAX_LONG - 1, MIDNIGHT * 10**6, MAX_LONG - 1, MAX_LONG]
    violations = [flight(velocity=500.0, position_time=ts) for ts in timestamps]
    stream.deliver(watches.RULE_ALERTS.start, *violations)
    assert (
        values(watches.RULE_ALERTS.read(stream.outputs), "position_time")
        == timestamps[:3]
    )


def test_lost_contact_is_reported_without_new_messages_from_that_aircraft(stream):
    watch = watches.LOST_CONTACTS
    landed_flight = flight(icao24="landed", on_ground=True)
    stream.deliver(
        watch.start, flight(icao24="lost"), flight(icao24="heard"), landed_flight
    )
    stream.deliver(watch.start, flight(300, icao24="heard"), flight(360))
    assert watch.read(stream.outputs).isEmpty()
    stream.deliver(watch.start, flight(361))
    assert values(watch.read(stream.outputs), "icao24") == ["lost"]


def test_positions_match_alerts_regardless_of_arrival_order(stream):
    watch = watches.ALERT_MARKS
    stream.deliver(watch.start, flight(29), flight(100))
    stream.deliver(watch.start, flight(30, velocity=500.0), flight(30, velocity=600.0))
    stream.deliver(watch.start, flight(630), flight(631), flight(40, callsign="OTHER"))
    assert values(watch.read(stream.outputs), "message_id") == [1, 2, 3, 4]


@pytest.mark.parametrize(("batches", "step"), [(1, 1), (12, 1), (3, -1)])
def test_alert_marks_are_unaffected_by_batching_or_future_timestamps(
    stream, batches, step
):
    event_times = [9 * 3600, MAX_LONG - MIDNIGHT, *range(0, 70 * 150, 150)][::step]
    alert_times = {9 * 3600, MAX_LONG - MIDNIGHT, *range(0, 70 * 150, 1650)}
    records = [
        flight(ts, velocity=500.0 if ts in alert_times else 200.0) for ts in event_times
    ]
    for batch in np.array_split(records, batches):
        stream.send(*batch)
    messages_df = FolderTopic(stream.topic.path, files_per_batch=1).subscribe(
        stream.outputs.spark
    )
    await_queries(
        watches.ALERT_MARKS.start(clean_messages(messages_df), stream.outputs)
    )
    stream.replay_last_batch(watches.ALERT_MARKS.start)
    expected = [
        n
        for n, ts in enumerate(event_times)
        if any(0 <= ts - alert_ts <= 600 for alert_ts in alert_times)
    ]
    assert values(watches.ALERT_MARKS.read(stream.outputs), "message_id") == expected


def test_each_batch_with_flagged_flights_is_listed_once(stream, model):
    scored_path = stream.outputs.path(monitor.SCORED_OUTPUT)
    for arrival, speeds in ((0, [500.0, 230.0, 600.0]), (15, [230.0]), (25, [700.0])):
        stream.send(*(flight(velocity=speed) for speed in speeds), arrival=arrival)
        monitor.run_monitor(stream.messages(), model, stream.outputs, list_flagged=True)
    stream.replay_last_batch(
        lambda _, outputs: flagged.start_flagged_lists(scored_path, outputs), "flagged*"
    )
    flagged_df = flagged.read_flagged_flights(stream.outputs)
    expected = [
        (0, timestamp_at(0), 2),
        (2, timestamp_at(0), 2),
        (4, timestamp_at(20), 1),
    ]
    assert values(flagged_df, "message_id", "batch_start", "batch_flagged") == expected
    anomalies_df = monitor.read_scored(stream.outputs).filter(
        "is_anomaly OR rule_based_anomaly"
    )
    assert_same_rows(flagged_df.drop("batch_start", "batch_flagged"), anomalies_df)


@pytest.mark.parametrize("step", [(ModelStore, "save"), (HourlyTable, "add_batch")])
def test_retried_batch_is_not_scored_by_model_trained_on_it(
    spark, stream, model, monkeypatch, step
):
    """Simulate a crash right after saving the model, or after writing half of the scores."""
    store = ModelStore(spark, stream.outputs.path("models"))
    job = partial(refreshing.start_refreshed_scoring, first_model=model, store=store)
    original_method = getattr(*step)

    def write_then_crash(instance, data, *args):
        original_method(
            instance, data.filter("message_id < 30") if args else data, *args
        )
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(*step, write_then_crash)
        stream.deliver(job, *make_flights(60))
    await_queries(job(clean_messages(stream.messages()), stream.outputs))
    scores = values(
        refreshing.read_refreshed_scores(stream.outputs), "message_id", "model_id"
    )
    assert scores == [(n, model.model_id) for n in range(60)] and len(list(store)) == 1


def test_scoring_switches_to_each_retrained_model(spark, stream, model):
    store = ModelStore(spark, stream.outputs.path("models"))
    job = partial(refreshing.start_refreshed_scoring, first_model=model, store=store)
    stream.deliver(job, *make_flights(30), arrival=20_000)
    assert store.is_empty()
    stream.deliver(job, *make_flights(60), arrival=20_010)
    stream.replay_last_batch(job)
    stream.deliver(job, *make_flights(60), arrival=20_020)

    [retrained_model] = store
    scores = values(
        refreshing.read_refreshed_scores(stream.outputs), "message_id", "model_id"
    )
    assert scores == [
        (n, (model if n < 90 else retrained_model).model_id) for n in range(150)
    ]


def test_subscriber_can_start_from_latest_offsets(spark, stream):
    topic = FolderTopic(stream.topic.path, bookmark=stream.outputs.path("bookmark"))
    for _ in range(3):
        stream.send(*make_flights(3))
        await_queries(feed.start_feed(topic.subscribe(spark), stream.outputs))
    assert values(feed.read_feed(stream.outputs), "message_id") == list(range(3, 9))


def test_messages_without_offsets_are_skipped_by_arrival_time(spark, stream):
    topic = FolderTopic(stream.topic.path, bookmark=stream.outputs.path("bookmark"))
    for second in (0, 1):
        replay(
            make_states_df(
                spark, [flight(state_id=second, received_at=timestamp_at(second))]
            ),
            topic,
        )
        await_queries(feed.start_feed(topic.subscribe(spark), stream.outputs))
    assert values(feed.read_feed(stream.outputs), "message_id") == [1]

    with pytest.raises(ValueError, match="cannot take a stream"):
        topic.sink(stream.messages())


def test_duplicate_response_is_published_once(spark, stream, tmp_path):
    responses_dir = tmp_path / "responses"
    for file_index, snapshot_ids in enumerate([(1, 1), (1, 2)]):
        snapshots = [
            make_snapshot(snapshot_id, make_flights(2)) for snapshot_id in snapshot_ids
        ]
        write_parquet(
            responses_dir / f"{file_index}.parquet", snapshots, schemas.SNAPSHOTS_SCHEMA
        )
        snapshots_df = stream_parquet(
            spark, str(responses_dir), schemas.SNAPSHOTS_SCHEMA
        )
        await_queries(
            ingest.start_publisher(snapshots_df, stream.topic, stream.outputs)
        )
    published_df = spark.read.parquet(stream.topic.path)
    assert values(published_df, "snapshot_id", "state_no") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]

    with pytest.raises(ValueError, match="cannot take a batch"):
        stream.topic.publish(published_df)


def test_resumed_cold_start_reuses_model(spark, tmp_path):
    responses_dir = tmp_path / "responses"
    output_dir = str(tmp_path / "outputs")
    for snapshot_id in (1, 2):
        write_parquet(
            responses_dir / f"{snapshot_id}.parquet",
            [make_snapshot(snapshot_id, make_flights(60))],
            schemas.SNAPSHOTS_SCHEMA,
        )
        scored_df = cold_start(spark, str(responses_dir), output_dir)
    assert (
        values(scored_df, "snapshot_id", "in_training")
        == [(1, True)] * 60 + [(2, False)] * 60
    )
    assert len(list(ModelStore(spark, f"{output_dir}/models"))) == 1


def test_ingests_only_new_and_complete_files(stream, tmp_path):
    landing_dir = tmp_path / "landing"
    for subdir in ("north", "south"):
        (landing_dir / subdir).mkdir(parents=True)
        for filename in (
            "part-1.json",
            "part-2.json.tmp",
            ".part-1.json.crc",
            "PART-3.json",
        ):
            # The truncated second line is synthetic test data.
            (landing_dir / subdir / filename).write_text(
                as_json(flight(callsign=subdir)) + '\r\n{"icao'
            )
        ingest.run_file_ingest(str(landing_dir), stream.outputs)
    assert values(monitor.read_cleaned(stream.outputs), "callsign") == [
        "north",
        "south",
    ]
