"""Tests for table storage and message topics."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerowake import schemas
from aerowake.jobs import archive
from aerowake.jobs.history import HISTORY_SCHEMA, ScoredHistory
from aerowake.plans import ingestion
from aerowake.sources import topics, versioned
from aerowake.sources.hourly import HourlyTable
from aerowake.sources.versioned import VersionedTable
from aerowake.workspace import create_scratch_dir
from tests.comparison import assert_same_rows, query_shared_table
from tests.rows import (
    MIDNIGHT,
    flight,
    frame,
    timestamp_at,
    make_states_df,
    values,
    write_parquet,
)

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(spark, **entries):
    return frame(
        spark,
        [{"key": key, "value": value} for key, value in entries.items()],
        KEY_VALUE_SCHEMA,
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    assert table.read().isEmpty()
    table.replace(make_key_value_df(spark, a=1))
    failing_df = spark.range(9).selectExpr("'a' AS key", "int(1 / (id - 8)) AS value")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert values(VersionedTable(spark, str(tmp_path)).read(), "key", "value") == [
        ("a", 1)
    ]


def test_upserts_are_compacted_and_writer_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 1)
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"]).replace(
        make_key_value_df(spark, a=0, b=0)
    )
    [previous_run_dir] = (tmp_path / "data").iterdir()

    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for version in range(1, 7):
        table.upsert(make_key_value_df(spark, a=version), version)
        table.upsert(make_key_value_df(spark, a=-1), version)
        assert values(table.read(), "key", "value") == [("a", version), ("b", 0)]
    assert previous_run_dir.exists() and len(list((tmp_path / "data").iterdir())) == 4


def test_backfill_writes_every_clean_record(spark, awkward_dir):
    stored_df = ingestion.backfill_cleaned_flights(spark, awkward_dir).drop(
        "processing_time"
    )
    columns = """*, make_timestamp(position_time * 1000000) AS event_time,
        make_timestamp(epoch_us(received_at))::DATE AS received_date"""
    assert_same_rows(
        stored_df,
        query_shared_table(awkward_dir, "clean_states", columns).select(
            stored_df.columns
        ),
    )


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    initial_rows = [
        flight(received_at=timestamp_at(-1)),
        flight(received_at=timestamp_at(0)),
    ]
    archive.backfill(make_states_df(spark, initial_rows), str(tmp_path))
    stored_df = archive.backfill(
        make_states_df(spark, [flight(callsign="NEW")]), str(tmp_path)
    )
    expected = [(date(2025, 3, 14), "ABC1"), (date(2025, 3, 15), "NEW")]
    assert values(stored_df, "received_date", "callsign") == expected


def test_seeding_and_merging_positions_is_idempotent(spark, tmp_path):
    existing_df = make_states_df(spark, [flight(10, icao24=icao24) for icao24 in "abc"])
    seconds = {"a": 9, "b": 10, "c": 11, "d": 0}
    incoming_df = make_states_df(
        spark, [flight(second, icao24=icao24) for icao24, second in seconds.items()]
    )
    for _ in range(2):
        archive.seed_positions(existing_df, "state_id", str(tmp_path))
        merged_df = archive.merge_positions(incoming_df, "state_id", str(tmp_path))
        assert values(merged_df, "icao24", "outcome", "position_time") == [
            ("a", "kept", MIDNIGHT + 10),
            ("b", "kept", MIDNIGHT + 10),
            ("c", "updated", MIDNIGHT + 11),
            ("d", "inserted", MIDNIGHT),
        ]


def test_append_ignores_uncommitted_files_from_crashed_write(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    uncommitted_path = (
        tmp_path
        / "_temporary/0/task_202501010000000000_0001_m_000000/hour=1/part-0.parquet"
    )
    write_parquet(uncommitted_path, [{"key": "a", "value": 1}], KEY_VALUE_SCHEMA)
    table.add_missing(
        make_key_value_df(spark, a=1, b=2).selectExpr("*", "value AS hour"),
        ["key"],
        [1, 2],
    )
    assert values(table.read(), "key") == ["a", "b"] and values(
        table.read([2, 3]), "key"
    ) == ["b"]


def test_expiry_retains_alerts_is_idempotent_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def make_scored_df(*seconds):
        state_ids = [2 * second + flag for second in seconds for flag in (0, 1)]
        rows = [
            {"state_id": n, "received_at": timestamp_at(n // 2), "is_anomaly": False}
            for n in state_ids
        ]
        is_odd = F.col("state_id") % 2 == 1
        return frame(spark, rows, HISTORY_SCHEMA).withColumn(
            "rule_based_anomaly", is_odd
        )

    ScoredHistory(spark, str(tmp_path)).append(make_scored_df(0))
    history = ScoredHistory(spark, str(tmp_path))
    history.append(make_scored_df(3599, 3600, 7 * 3600))
    for _ in range(2):
        history.expire()
        retained_df = ScoredHistory(spark, str(tmp_path)).read()
        assert (
            values(retained_df.filter("expired"), "state_id") == [1, 7199]
            and retained_df.count() == 6
        )
    assert len(list(tmp_path.rglob("flagged=false"))) == 3


def test_kafka_consumer_tolerates_data_loss():
    options = topics.open_topic("kafka://one:9092,two:9092/flights").read_options
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "flights",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    backlog_topic = topics.open_topic(
        "kafka://one:9092/flights", from_oldest=True, batch_limit=500
    )
    expected_options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert expected_options.items() <= backlog_topic.read_options.items()
    with pytest.raises(ValueError, match="expected kafka://"):
        topics.open_topic("kafka://one:9092")


def test_kafka_records_get_distinct_ids_and_are_written_without_keys(spark):
    kafka_records = [
        {"partition": n % 2, "offset": n // 2, "value": b"{}"} for n in range(4)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = topics.from_kafka_records(frame(spark, kafka_records, schema))
    assert messages_df.columns == schemas.column_names(schemas.MESSAGES_SCHEMA)
    assert len(set(values(messages_df, "message_id"))) == 4
    assert topics.to_kafka_records(messages_df).columns == ["value"]
