"""Flight-telemetry jobs and reports on Spark."""

import argparse
import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerowake import schemas
from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import TooFewSamples
from aerowake.jobs import archive, scoring, trainer
from aerowake.jobs.cold_start import cold_start
from aerowake.jobs.dashboard import REFRESH_SECONDS, Dashboard
from aerowake.operators.cleaning import clean_flights, clean_messages
from aerowake.operators.snapshots import select_collected_snapshots
from aerowake.plans import dashboard, ingestion, models, safety, streams, traffic
from aerowake.session import build_session
from aerowake.sources.files import list_all_files
from aerowake.sources.tables import read_parquet, stream_parquet
from aerowake.sources.topics import open_topic
from aerowake.streaming import ingest, live_tables, monitor, refreshing, watches
from aerowake.streaming.runner import Outputs, await_queries

REPORTS = {
    name: plan
    for module in (dashboard, ingestion, models, safety, streams, traffic)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
EXTRA_OUTPUTS = {
    watch.name: watch.start for watch in watches.ALL_JOBS
} | live_tables.JOBS

_PATH_OPTION_HELP = {
    "archive": "Parquet table of archived flight records",
    "landing": "folder below which feeds drop JSON-lines files",
    "messages": "Parquet log of messages",
    "models": "folder of saved models",
    "monitor": "output folder of the monitor",
    "output": "folder for the results and the job's progress",
    "responses": "Parquet file or folder of API responses",
    "tables": "folder of the input tables",
    "topic": "kafka://host:port/name, or a folder in its place",
}
_MAX_DISPLAY_ROWS = 30

_log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerowake").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except TooFewSamples as shortage:
        _log.error("no model was saved: %s", shortage)
        return 1
    return 0


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Turn API responses into one flight message per aircraft state."""
    responses = stream_parquet(spark, options.responses, schemas.SNAPSHOTS_SCHEMA)
    outputs = Outputs(spark, options.output, options.live)
    await_queries(ingest.start_publisher(responses, open_topic(options.topic), outputs))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Learn an anomaly model from API responses and save it."""
    responses = read_parquet(
        spark, options.responses, schemas.SNAPSHOTS_SCHEMA, spread=True
    )
    if options.first_calls:
        responses = select_collected_snapshots(responses)
    _show(
        trainer.train_on_snapshots(
            responses, ModelStore(spark, options.models)
        ).summary(spark)
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Keep cleaned flights, country and window figures and anomaly scores up to date."""
    outputs = Outputs(spark, options.output, options.live)
    model = ModelStore(spark, options.models).current()
    also = [EXTRA_OUTPUTS[name] for name in options.also]
    switches = {
        "list_flagged": options.list_flagged,
        "airborne_only": options.airborne_only,
    }
    monitor.run_monitor(_subscribe(outputs, options), model, outputs, also, **switches)
    _show(monitor.read_countries(outputs))


def _refresh_model(spark: SparkSession, options: Namespace) -> None:
    """Score the stream, first with the current model and then with one retrained every hour."""
    outputs = Outputs(spark, options.output, options.live)
    first_model = ModelStore(spark, options.models).required()
    flights = clean_messages(_subscribe(outputs, options))
    store = ModelStore(spark, outputs.path("models"))
    await_queries(
        refreshing.start_refreshed_scoring(flights, outputs, first_model, store)
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute the table of every dashboard panel from the monitor's output."""
    panels = Dashboard(spark, options.monitor, options.output)
    _show(panels.refresh(options.search, options.recent_flags)["headline"])
    while options.live:
        time.sleep(REFRESH_SECONDS)
        _show(panels.refresh(options.search, options.recent_flags)["headline"])


def _cold_start(spark: SparkSession, options: Namespace) -> None:
    """Train a first model on API responses, publish them, and score the stream."""
    scored = cold_start(spark, options.responses, options.output)
    _show(scored.groupBy("is_anomaly", "rule_based_anomaly").count())


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the clean records of new landing files to the cleaned folder."""
    ingest.run_file_ingest(
        options.landing, Outputs(spark, options.output, options.live)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite small landing files as one table, without corrupt files and copies."""
    files = archive.compact_files(
        list_all_files(spark, options.landing), options.output
    )
    _show(files.groupBy("status").count())


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Clean the archive into a table of one partition per day."""
    archive.backfill(_read_states(spark, options), options.output)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Publish the archive's records as messages."""
    archive.replay(_read_states(spark, options), open_topic(options.topic))


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score the archive with the current model."""
    store = ModelStore(spark, options.models)
    if options.retrain:
        scoring.retrain_and_rescore(_read_states(spark, options), store, options.output)
    elif model := store.current():
        scoring.score_history(_read_states(spark, options), model, options.output)


def _positions(spark: SparkSession, options: Namespace) -> None:
    """Merge messages into the table of latest positions, which starts from the archive."""
    archive.seed_positions(
        clean_flights(_read_states(spark, options)), "state_id", options.output
    )
    archive.merge_positions(
        clean_messages(_read_messages(spark, options)), "message_id", options.output
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Store the messages that cleaning drops, each with the reason."""
    archive.quarantine(_read_messages(spark, options), options.output)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Compute a report from a folder of input tables."""
    rows = REPORTS[options.name](spark, options.tables)
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _subscribe(outputs: Outputs, options: Namespace) -> DataFrame:
    bookmark = outputs.path("_checkpoints/bookmark") if options.from_newest else None
    # A run that ends after what is waiting would find nothing behind the newest offsets.
    from_oldest = options.from_oldest or not (options.live or options.from_newest)
    topic = open_topic(options.topic, bookmark, from_oldest, options.batch_limit)
    return topic.subscribe(outputs.spark)


def _read_states(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_parquet(spark, options.archive, schemas.STATES_SCHEMA, spread=True)


def _read_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_parquet(spark, options.messages, schemas.MESSAGES_SCHEMA, spread=True)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aerowake", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *locations: str, **switches: str
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(command=action)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_PATH_OPTION_HELP[location]
            )
        for switch, meaning in switches.items():
            options.add_argument(
                f"--{switch.replace('_', '-')}", action="store_true", help=meaning
            )
        return options

    live = "keep running instead of ending after what is waiting"

    def subscriber(action: Callable, **switches: str) -> argparse.ArgumentParser:
        options = command(action, "topic", "models", "output", live=live, **switches)
        start = options.add_mutually_exclusive_group()
        start.add_argument(
            "--from-newest", action="store_true", help="the default for live Kafka"
        )
        start.add_argument(
            "--from-oldest", action="store_true", help="the default otherwise"
        )
        options.add_argument(
            "--batch-limit", type=int, help="Kafka messages or files per batch"
        )
        return options

    command(_publish, "responses", "topic", "output", live=live)
    command(
        _train,
        "responses",
        "models",
        first_calls="stop each run at 800 aircraft or 5 calls",
    )
    options = subscriber(
        _monitor,
        list_flagged="also list each batch's flagged flights",
        airborne_only="let the model judge only complete airborne records",
    )
    options.add_argument(
        "--also", nargs="+", default=[], choices=EXTRA_OUTPUTS, help="more jobs"
    )
    subscriber(_refresh_model)
    recent_flags = "count flags over the batches shown instead of all time"
    options = command(
        _dashboard, "monitor", "output", live=live, recent_flags=recent_flags
    )
    options.add_argument(
        "--search", default="", help="the explorer's pattern for countries"
    )
    command(_cold_start, "responses", "output")
    command(_ingest, "landing", "output", live=live)
    command(_compact, "landing", "output")
    command(_backfill, "archive", "output")
    command(_replay, "archive", "topic")
    command(
        _score,
        "archive",
        "models",
        "output",
        retrain="first save a model of the archive",
    )
    command(_positions, "archive", "messages", "output")
    command(_quarantine, "messages", "output")

    options = command(_report, "tables")
    options.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    options.add_argument(
        "--output", help="new Parquet folder for all rows; else some are shown"
    )
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {plan.__doc__.splitlines()[0]}"
        for name, plan in sorted(REPORTS.items())
    )
    return parser
