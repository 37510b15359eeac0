"""The flight monitor: four outputs maintained from a single message stream."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowake import schemas
from aerowake.anomaly.forest import Model
from aerowake.anomaly.scoring import build_scored_records
from aerowake.functions.rules import is_flagged
from aerowake.operators.cleaning import with_processing_time
from aerowake.operators.traffic import compute_country_stats, compute_window_stats
from aerowake.sources.folders import Folder
from aerowake.sources.json_folders import HOUR_COLUMN, JsonFolder, with_processing_hour
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming.feed import run_jobs
from aerowake.streaming.flagged import start_flagged_lists
from aerowake.streaming.runner import Job, Outputs

CLEANED_OUTPUT = "cleaned_flights"
COUNTRY_OUTPUT = "country_aggregations"
WINDOW_OUTPUT = "windowed_stats"
SCORED_OUTPUT = "anomaly_detection"


def run_monitor(
    messages: DataFrame,
    model: Model | None,
    outputs: Outputs,
    also: Sequence[Job] = (),
    list_flagged: bool = False,
    clock: Column | None = None,
    airborne_only: bool = False,
) -> None:
    """Run the four monitor jobs and any extra jobs in ``also``. Scoring is skipped without a model.

    ``list_flagged`` adds a report of each batch's flagged flights. Processing time defaults to the
    batch timestamp; for replays, pass a column such as ``appended_at`` as ``clock``. With
    ``airborne_only``, records on the ground or with missing features get only rule-based checks.

    Returns once all available messages are consumed, unless the outputs are live. Propagates the
    error of any query that fails.
    """
    jobs = [start_windows, start_countries, partial(start_cleaned, clock=clock)]
    downstream_jobs = []
    if model is not None:
        scoring_job = partial(start_scored, model=model, airborne_only=airborne_only)
        jobs.insert(
            0, partial(scoring_job, ids=["message_id", "appended_at"], clock=clock)
        )
        if list_flagged:
            downstream_jobs.append(
                partial(start_flagged_lists, outputs.path(SCORED_OUTPUT))
            )
    run_jobs(messages, outputs, [*jobs, *also], downstream_jobs)


def start_cleaned(
    flights: DataFrame, outputs: Outputs, clock: Column | None = None
) -> StreamingQuery:
    """Append every record to the cleaned output. Processing time defaults to the batch timestamp."""
    records = _with_processing_columns(flights, clock).drop(
        "topic_partition", "log_offset", "appended_at"
    )
    return outputs.append_json(CLEANED_OUTPUT, records)


def start_countries(flights: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Overwrite the sorted country statistics table after every batch."""
    table = _open_country_table(outputs)
    stats_df = compute_country_stats(flights)
    return outputs.keep_table(
        COUNTRY_OUTPUT, stats_df, "complete", table, table.replace
    )


def start_windows(flights: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Append each window's statistics when it closes. Records that arrive later are dropped."""
    return outputs.append_json(WINDOW_OUTPUT, compute_window_stats(flights))


def start_scored(
    flights: DataFrame,
    outputs: Outputs,
    model: Model,
    ids: Sequence[str] = ("message_id",),
    clock: Column | None = None,
    airborne_only: bool = False,
) -> StreamingQuery:
    """Append every record with its score and flags, reporting scored and flagged counts per batch."""
    scored_df = build_scored_records(
        _with_processing_columns(flights, clock),
        model,
        [*ids, HOUR_COLUMN],
        airborne_only,
    )
    metrics = (F.count("*").alias("scored"), F.count_if(is_flagged()).alias("flagged"))
    return outputs.append_json(
        SCORED_OUTPUT, scored_df.observe(SCORED_OUTPUT, *metrics)
    )


def read_cleaned(outputs: Outputs, schema: str = schemas.CLEANED_SCHEMA) -> DataFrame:
    """Read the cleaned records written so far."""
    return JsonFolder(outputs.spark, outputs.path(CLEANED_OUTPUT), schema).rows()


def read_countries(outputs: Outputs) -> DataFrame:
    """Read the latest country statistics, ordered by ``active_flights`` descending."""
    return _open_country_table(outputs).read().orderBy(F.desc("active_flights"))


def read_windows(outputs: Outputs) -> DataFrame:
    """Read the statistics of all closed windows."""
    return JsonFolder(
        outputs.spark, outputs.path(WINDOW_OUTPUT), schemas.WINDOWS_SCHEMA
    ).rows()


def read_scored(outputs: Outputs, schema: str = schemas.SCORED_SCHEMA) -> DataFrame:
    """Read the scored records written so far."""
    return JsonFolder(outputs.spark, outputs.path(SCORED_OUTPUT), schema).rows()


def compute_output_totals(outputs: Outputs) -> DataFrame:
    """Count the rows, underlying flight records and flagged records in each output."""
    one = F.lit(1)
    null_count = F.lit(None).cast("bigint")

    def summarize(
        name: str,
        df: DataFrame,
        record_count: Column,
        flagged_count: Column = null_count,
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("output_rows"),
            F.coalesce(F.sum(record_count), F.lit(0)).alias("flight_records"),
            flagged_count.alias("flagged_records"),
        )

    summaries = [
        summarize(CLEANED_OUTPUT, read_cleaned(outputs), one),
        summarize(COUNTRY_OUTPUT, read_countries(outputs), F.col("active_flights")),
        summarize(WINDOW_OUTPUT, read_windows(outputs), F.col("flight_count")),
    ]
    if Folder(outputs.spark, outputs.path(SCORED_OUTPUT)).exists():
        summaries.append(
            summarize(
                SCORED_OUTPUT, read_scored(outputs), one, F.count_if(is_flagged())
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _with_processing_columns(flights: DataFrame, clock: Column | None) -> DataFrame:
    return with_processing_hour(with_processing_time(flights, clock))


def _open_country_table(outputs: Outputs) -> VersionedTable:
    return VersionedTable(
        outputs.spark, outputs.path(COUNTRY_OUTPUT), schemas.COUNTRIES_SCHEMA
    )
