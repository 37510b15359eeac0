"""The monitor's alert report: the flagged flights in each scored batch, and their count."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowake.functions.periods import BATCH_SECONDS, HOUR
from aerowake.functions.rules import is_flagged
from aerowake.schemas import SCORED_SCHEMA, column_names
from aerowake.sources.hourly import HourlyTable
from aerowake.sources.json_folders import JsonFolder, filter_rows_from_valid_files
from aerowake.streaming.runner import Outputs

_OUTPUT_NAME = "flagged_flights"

_log = logging.getLogger(__name__)


def start_flagged_lists(
    scored_path: str, outputs: Outputs, period: int = BATCH_SECONDS
) -> StreamingQuery:
    """Write the flagged rows of each batch that lands in ``scored_path``, without rescoring.

    Input rows must include ``appended_at``. ``batch_start`` is the start of the ``period`` in which
    the batch's first flagged message arrived. Batches with no flagged rows are skipped.
    """

    def write_flagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = filter_rows_from_valid_files(batch_df, keep=is_flagged())
        min_appended_at = F.zeroifnull(F.min(F.unix_seconds("appended_at")))
        count, first_arrival = flagged_df.agg(F.count("*"), min_appended_at).first()
        if count:
            report_df = flagged_df.drop("appended_at").withColumns(
                {
                    "batch_start": F.timestamp_seconds(
                        F.lit(first_arrival - first_arrival % period)
                    ),
                    "batch_flagged": F.lit(count).cast("bigint"),
                }
            )
            _table(outputs).add_batch(
                report_df, "message_id", first_arrival // HOUR, batch_id
            )
            _log.info(
                "batch %d has %d flagged flights, in %s",
                batch_id,
                count,
                outputs.path(_OUTPUT_NAME),
            )

    scored_source = JsonFolder(
        outputs.spark, scored_path, f"appended_at timestamp, {SCORED_SCHEMA}"
    )
    return outputs.start(
        _OUTPUT_NAME,
        scored_source.follow().writeStream.foreachBatch(write_flagged_batch),
    )


def read_flagged_flights(outputs: Outputs) -> DataFrame:
    """Read the flagged flights from all batches written so far."""
    message_id, *scored_columns = column_names(SCORED_SCHEMA)
    return (
        _table(outputs)
        .read()
        .select(message_id, "batch_start", "batch_flagged", *scored_columns)
    )


def _table(outputs: Outputs) -> HourlyTable:
    schema = f"{SCORED_SCHEMA}, batch_start timestamp, batch_flagged bigint"
    return HourlyTable(outputs.spark, outputs.path(_OUTPUT_NAME), schema)
