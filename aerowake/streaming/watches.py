"""Monitoring jobs that consume a stream of cleaned records and append their results to a sink."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerowake.operators.traffic import sliding_alert_rates
from aerowake.sources.hourly import HourlyTable
from aerowake.streaming import alerts, recall
from aerowake.streaming.runner import DISABLE_NO_DATA_BATCHES_CONF, Outputs

# Merge sessions within each partition before the shuffle to reduce skew from hot icao24 keys.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class TransformJob:
    """A job that transforms the stream and appends each result exactly once to a Parquet sink."""

    name: str
    find: Callable[[DataFrame], DataFrame]
    schema: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, flights: DataFrame, outputs: Outputs) -> StreamingQuery:
        return outputs.append_parquet(self.name, self.find(flights), self.settings)

    def read(self, outputs: Outputs) -> DataFrame:
        return outputs.read_parquet(self.name, self.schema)


@dataclass(frozen=True)
class ForeachBatchJob:
    """A job that appends each batch's results to a table, which also serves as its state."""

    name: str
    add: Callable[[DataFrame, HourlyTable], None]
    schema: str

    def start(self, flights: DataFrame, outputs: Outputs) -> StreamingQuery:
        table = self._table(outputs)
        writer = flights.writeStream.foreachBatch(
            lambda batch_df, _: self.add(batch_df, table)
        )
        return outputs.start(self.name, writer)

    def read(self, outputs: Outputs) -> DataFrame:
        return self._table(outputs).read()

    def _table(self, outputs: Outputs) -> HourlyTable:
        return HourlyTable(outputs.spark, outputs.path(self.name), self.schema)


RULE_ALERTS = TransformJob(
    "rule_alerts",
    alerts.muted_rule_alerts,
    alerts.ALERT_SCHEMA,
    DISABLE_NO_DATA_BATCHES_CONF,
)
ALERT_RATES = TransformJob(
    "alert_rates",
    sliding_alert_rates,
    "window_start timestamp, origin_country string, records bigint, rule_flagged bigint, "
    "alert_rate double",
)
LOST_CONTACTS = TransformJob(
    "lost_contacts",
    alerts.lost_contacts,
    "icao24 string, position_time bigint, latitude double, longitude double, baro_altitude double",
    _LOCAL_SESSION_MERGE_CONF,
)
ALERT_MARKS = ForeachBatchJob("alert_marks", recall.add_alert_marks, recall.MARK_SCHEMA)
DISTINCT_REPORTS = ForeachBatchJob(
    "distinct_reports", recall.add_distinct_reports, recall.REPORT_SCHEMA
)

ALL_JOBS = (RULE_ALERTS, ALERT_RATES, ALERT_MARKS, LOST_CONTACTS, DISTINCT_REPORTS)
