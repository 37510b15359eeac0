"""End-to-end CLI tests, from API responses to dashboard panels."""

import pytest

from aerowake.cli import main
from aerowake.jobs.dashboard import Dashboard
from aerowake.sources.tables import get_table_path
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming import monitor, refreshing, watches
from aerowake.streaming.runner import Outputs
from tests.comparison import query_shared_table
from tests.rows import as_json, flight, values


@pytest.fixture
def aerowake(spark, monkeypatch):
    """Return a CLI runner that uses the test SparkSession and takes options as keyword arguments."""
    monkeypatch.setattr("aerowake.cli.build_session", lambda _master: spark)

    def run(*args: str, **options: object) -> int:
        return main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run


def test_train_publish_monitor_and_refresh_dashboard(
    spark, aerowake, small_dir, tmp_path
):
    responses = get_table_path(small_dir, "api_snapshots")
    models, topic, output, panels = (str(tmp_path / name) for name in "abcd")
    assert aerowake("train", "--first-calls", responses=responses, models=models) == 0
    assert aerowake("publish", responses=responses, topic=topic, output=output) == 0
    assert (
        aerowake(
            "monitor", topic=topic, models=models, output=output, also="rule_alerts"
        )
        == 0
    )
    assert aerowake("dashboard", monitor=output, output=panels) == 0

    outputs = Outputs(spark, output)
    scored_df = monitor.read_scored(outputs)
    assert scored_df.count() == monitor.read_cleaned(outputs).count()
    headline = Dashboard(spark, output, panels).panel("headline").first()
    assert headline.active_flights == scored_df.count()
    assert headline.anomalies == scored_df.filter("is_anomaly").count() > 0
    assert not watches.RULE_ALERTS.read(outputs).isEmpty()


def test_train_exits_with_error_on_empty_input(aerowake, empty_dir, tmp_path):
    assert (
        aerowake(
            "train",
            responses=get_table_path(empty_dir, "api_snapshots"),
            models=tmp_path,
        )
        == 1
    )
    assert not any(tmp_path.iterdir())


def test_monitor_processes_replayed_archive_without_model(
    spark, aerowake, small_dir, tmp_path
):
    topic = tmp_path / "topic"
    output = str(tmp_path / "output")
    aerowake("replay", archive=get_table_path(small_dir, "flight_states"), topic=topic)
    aerowake("monitor", topic=topic, models=tmp_path / "none", output=output)
    cleaned_ids = values(monitor.read_cleaned(Outputs(spark, output)), "message_id")
    assert cleaned_ids == sorted(
        query_shared_table(small_dir, "clean_states")["state_id"].to_pylist()
    )


def test_model_refresh_scores_every_clean_message(
    spark, aerowake, sample_dir, tmp_path
):
    topic = tmp_path / "topic"
    aerowake("replay", archive=get_table_path(sample_dir, "flight_states"), topic=topic)
    aerowake(
        "refresh-model", topic=topic, models=sample_dir, output=tmp_path / "output"
    )
    scores_df = refreshing.read_refreshed_scores(
        Outputs(spark, str(tmp_path / "output"))
    )
    assert scores_df.count() == len(query_shared_table(sample_dir, "clean_states"))


def test_archive_jobs_write_output_tables(spark, aerowake, small_dir, tmp_path):
    archive, messages = (
        get_table_path(small_dir, f"flight_{suffix}")
        for suffix in ("states", "messages")
    )
    aerowake("backfill", archive=archive, output=tmp_path / "days")
    aerowake("score", archive=archive, models=small_dir, output=tmp_path / "scores")
    aerowake(
        "positions", archive=archive, messages=messages, output=tmp_path / "positions"
    )
    aerowake("quarantine", messages=messages, output=tmp_path / "rejected")

    def read_table(name):
        return VersionedTable(spark, str(tmp_path / name)).read()

    clean_count = len(query_shared_table(small_dir, "clean_states"))
    assert (
        spark.read.parquet(str(tmp_path / "days")).count()
        == read_table("scores").count()
        == clean_count
    )
    assert "inserted" in values(read_table("positions"), "outcome")
    assert {"payload", "reason"} < set(read_table("rejected").columns)


def test_landing_files_can_be_ingested_or_compacted(spark, aerowake, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    (landing / "north").mkdir(parents=True)
    for name in ("part-1.json", "part-2.json", "part-3.json.tmp"):
        (landing / "north" / name).write_text(as_json(flight()))
    (landing / "north" / "part-4.json").touch()
    (landing / "north" / ".notes").write_text("hidden")
    aerowake("ingest", landing=landing, output=output)
    aerowake("compact", landing=landing, output=output)

    assert monitor.read_cleaned(Outputs(spark, output)).count() == 2
    files_table, records_table = (
        VersionedTable(spark, f"{output}/{name}") for name in ("files", "records")
    )
    assert values(files_table.read(), "status") == [
        "empty",
        "ignored",
        "ignored",
        "loaded",
        "replay",
    ]
    assert values(records_table.read(), "folder", "icao24") == [("north", "a00001")]


def test_report_prints_to_stdout_or_writes_parquet(
    spark, aerowake, small_dir, tmp_path, capsys
):
    aerowake("report", "top_countries", tables=small_dir)
    assert "flight_count" in capsys.readouterr().out
    aerowake("report", "top_countries", tables=small_dir, output=tmp_path / "top")
    assert values(spark.read.parquet(str(tmp_path / "top")), "place") == list(
        range(1, 11)
    )
