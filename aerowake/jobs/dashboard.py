"""Dashboard data job that builds one table per panel from the monitor's output folders.

Refreshes are incremental. Regardless of how much history the folders hold, each one parses only
the last few minutes of records and the scored and window files added since the previous refresh.
"""

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake import schemas
from aerowake.functions.periods import utc_clock, utc_text
from aerowake.functions.rules import is_flagged
from aerowake.operators import panels
from aerowake.operators.alerts import count_flags_by_key
from aerowake.operators.explorer import search_flights
from aerowake.operators.maps import build_map_points
from aerowake.operators.traffic import top_countries
from aerowake.session import run_concurrently
from aerowake.sources.json_folders import JsonFolder, filter_rows_from_valid_files
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming.monitor import CLEANED_OUTPUT, SCORED_OUTPUT, WINDOW_OUTPUT
from aerowake.streaming.runner import Outputs, await_queries

PANELS = ("headline", "map", "top_countries", "feed", "trend", "explorer", "freshness")
REFRESH_SECONDS = 15

_SCHEMAS = {
    CLEANED_OUTPUT: schemas.CLEANED_SCHEMA,
    SCORED_OUTPUT: schemas.SCORED_SCHEMA,
    WINDOW_OUTPUT: schemas.WINDOWS_SCHEMA,
}
_RECENCY_COLUMNS = ("processing_time", "message_id")
_TOTALS = "flag_totals"
_WINDOWS = "windows_so_far"


class Dashboard:
    """Maintains one table per panel under ``panel_folder``, built from a monitor's output folder."""

    def __init__(self, spark: SparkSession, monitor_folder: str, panel_folder: str):
        self._spark = spark
        self._monitor = Outputs(spark, monitor_folder)
        self._outputs = Outputs(spark, panel_folder)
        self._tables = {
            name: VersionedTable(spark, self._outputs.path(name)) for name in PANELS
        }
        self._totals = VersionedTable(
            spark, self._outputs.path(_TOTALS), "callsign string, anomalies bigint"
        )
        self._windows = VersionedTable(
            spark, self._outputs.path(_WINDOWS), schemas.WINDOWS_SCHEMA
        )

    def refresh(
        self, search: str = "", recent_flags: bool = False
    ) -> dict[str, DataFrame]:
        """Overwrite every panel table and return the tables by name.

        Flights come from the five latest batches. Flags are counted over the full history, or
        from the earliest of those batches onward if ``recent_flags`` is set. Corrupt files are
        skipped, and a missing folder yields zero counts and empty panels.
        """
        spark = self._spark
        folders = {
            name: JsonFolder(spark, self._monitor.path(name), schema)
            for name, schema in _SCHEMAS.items()
        }
        flag_counts, windows, recent_flights, latest_scored = run_concurrently(
            spark,
            self._count_new_flags,
            lambda: self._add_new_windows(folders[WINDOW_OUTPUT]),
            lambda: _get_recent_flights(folders[CLEANED_OUTPUT]),
            lambda: folders[SCORED_OUTPUT].newest(_has_enough_feed_rows),
        )
        if recent_flags:
            batch_starts = panels.get_latest_batch_starts(
                recent_flights, "processing_time"
            )
            flag_counts = (
                _count_flags_since(folders[SCORED_OUTPUT], batch_starts[-1])
                if batch_starts
                else flag_counts.limit(0)
            )
        builders = {
            "headline": lambda: _build_headline_panel(
                recent_flights, flag_counts, self._tables["headline"]
            ),
            "map": lambda: build_map_points(recent_flights, flag_counts, "message_id"),
            "top_countries": lambda: top_countries(recent_flights),
            "feed": lambda: panels.build_anomaly_feed(latest_scored, _RECENCY_COLUMNS),
            "trend": lambda: windows.orderBy("window_start"),
            "explorer": lambda: search_flights(
                recent_flights, search, _RECENCY_COLUMNS
            ),
            "freshness": lambda: _build_freshness_panel(spark, folders),
        }

        def publish(name: str) -> DataFrame:
            self._tables[name].replace(builders[name]())
            return self.panel(name)

        return dict(
            zip(
                PANELS,
                run_concurrently(spark, *(partial(publish, name) for name in PANELS)),
            )
        )

    def panel(self, name: str) -> DataFrame:
        """Read one of the ``PANELS`` as of the last refresh."""
        return self._tables[name].read()

    def _count_new_flags(self) -> DataFrame:
        """Merge flag counts from unprocessed scored files into ``flag_totals`` and return it."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            combined = self._totals.read().union(
                count_flags_by_key(
                    filter_rows_from_valid_files(batch_df, keep=is_flagged())
                )
            )
            totals = combined.groupBy("callsign").agg(
                F.sum("anomalies").alias("anomalies")
            )
            self._totals.replace(totals, batch_id)

        flag_schema = "callsign string, is_anomaly boolean, rule_based_anomaly boolean"
        scored_folder = JsonFolder(
            self._spark, self._monitor.path(SCORED_OUTPUT), flag_schema
        )
        if scored_folder.exists:
            await_queries(
                self._outputs.keep_table(
                    _TOTALS, scored_folder.follow(), "append", self._totals, merge_batch
                )
            )
        return self._totals.read()

    def _add_new_windows(self, folder: JsonFolder) -> DataFrame:
        """Append rows from unprocessed window files to the windows table and return it."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            combined = self._windows.read().union(
                filter_rows_from_valid_files(batch_df)
            )
            self._windows.replace(combined.hint("rebalance"), batch_id)

        if folder.exists:
            await_queries(
                self._outputs.keep_table(
                    _WINDOWS, folder.follow(), "append", self._windows, append_batch
                )
            )
        return self._windows.read()


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read windows from a JSON folder in chronological order, skipping corrupt files."""
    return (
        JsonFolder(spark, path, schemas.WINDOWS_SCHEMA).intact().orderBy("window_start")
    )


def _get_recent_flights(cleaned_folder: JsonFolder) -> DataFrame:
    @cache
    def get_batch_starts(flights: DataFrame) -> list[int]:
        return panels.get_latest_batch_starts(flights, "processing_time")

    flights = cleaned_folder.newest(
        lambda df: len(get_batch_starts(df)) == panels.RECENT_BATCH_LIMIT
    )
    return flights.filter(
        F.unix_seconds("processing_time") >= min(get_batch_starts(flights), default=0)
    )


def _count_flags_since(scored_folder: JsonFolder, cutoff_seconds: int) -> DataFrame:
    is_before_cutoff = F.col("processing_time") < utc_text(
        F.timestamp_seconds(F.lit(cutoff_seconds))
    )
    latest_scored = scored_folder.newest(
        lambda df: not df.filter(is_before_cutoff).isEmpty()
    )
    return count_flags_by_key(latest_scored.filter(~is_before_cutoff))


def _has_enough_feed_rows(scored: DataFrame) -> bool:
    return len(scored.take(panels.FEED_ROW_LIMIT)) == panels.FEED_ROW_LIMIT


def _build_headline_panel(
    recent_flights: DataFrame, flag_counts: DataFrame, headline_table: VersionedTable
) -> DataFrame:
    """Compute the headline metrics and their deltas from the values in ``headline_table``."""
    previous = headline_table.read().first() if headline_table.version >= 0 else None
    deltas = {
        delta_name: F.col(metric) - (previous[metric] if previous else F.col(metric))
        for metric, delta_name in panels.HEADLINE_DELTAS.items()
    }
    return panels.compute_headline_metrics(
        recent_flights, flag_counts, "processing_time"
    ).withColumns(deltas)


def _build_freshness_panel(
    spark: SparkSession, folders: dict[str, JsonFolder]
) -> DataFrame:
    last_write_times = [folder.last_written for folder in folders.values()]
    timestamps = pa.array(last_write_times, pa.timestamp("us", "UTC"))
    freshness = spark.createDataFrame(
        pa.table({"output_name": list(folders), "newest_at": timestamps})
    )
    return freshness.coalesce(1).withColumn("newest_clock", utc_clock("newest_at"))
