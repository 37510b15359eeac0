"""Scored history that retains alerts indefinitely and expires other records after a few hours.

Each hour's flagged and unflagged records are stored in separate partitions, so expiration needs no
rewrites and cannot delete a record that must be retained.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.functions.periods import HOUR, period_number
from aerowake.functions.rules import is_flagged
from aerowake.schemas import column_names
from aerowake.sources.folders import Folder

HISTORY_SCHEMA = (
    "state_id bigint, received_at timestamp, icao24 string, callsign string, "
    "anomaly_score double, is_anomaly boolean, rule_based_anomaly boolean"
)
RETENTION_HOURS = 6


class ScoredHistory:
    """Scored records under ``path``, partitioned by load, UTC arrival hour and flag status."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._horizons = Folder(spark, f"{path}/expired_before")
        self._own_loads: list[Folder] = []
        self._data.create()

    def append(self, scored: DataFrame) -> None:
        """Append scored records as a new load partition."""
        load_folder = Folder(self._spark, f"{self._data.path}/load={uuid.uuid4()}")
        hour = period_number(F.unix_seconds("received_at"), HOUR).alias("hour")
        records = scored.select(
            *column_names(HISTORY_SCHEMA), hour, is_flagged().alias("flagged")
        )
        records.write.partitionBy("hour", "flagged").parquet(load_folder.path)
        self._own_loads.append(load_folder)

    def read(self) -> DataFrame:
        """Read the retained records. ``expired`` marks alerts older than the retention cutoff."""
        is_expired = F.coalesce(F.col("hour") < F.lit(self._horizon()), F.lit(False))
        retained = self._stored().filter(F.col("flagged") | ~is_expired)
        return retained.select(
            *column_names(HISTORY_SCHEMA), is_expired.alias("expired")
        )

    def expire(self, retention_hours: int = RETENTION_HOURS) -> None:
        """Expire unflagged records in hours that ended ``retention_hours`` before the latest record.

        A single marker commits the cutoff atomically for all readers, so an interrupted run is safe
        to retry. Expired files are then deleted from the loads written by this instance. Those in
        older loads are never read again and are left to the storage layer's retention policy.
        """
        latest_hour = self._stored().agg(F.max("hour")).first()[0]
        if latest_hour is None:
            return
        if self._horizon() is None or self._horizon() < latest_hour - retention_hours:
            self._horizons.add_marker(str(latest_hour - retention_hours))
        cutoff_hour = self._horizon()
        for load_folder in self._own_loads:
            for name in load_folder.names():
                hour = name.removeprefix("hour=")
                if hour.lstrip("-").isdigit() and int(hour) < cutoff_hour:
                    load_folder.remove_entry(f"{name}/flagged=false")

    def _stored(self) -> DataFrame:
        schema = f"{HISTORY_SCHEMA}, load string, hour bigint, flagged boolean"
        return self._spark.read.schema(schema).parquet(self._data.path)

    def _horizon(self) -> int | None:
        return max(map(int, self._horizons.names()), default=None)
