"""Stateful transformations on a stream of cleaned records. Their output is append-only."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerowake.functions.periods import LATENESS_SECONDS, MINUTE
from aerowake.functions.validity import is_airborne
from aerowake.operators.alerts import find_rule_hits
from aerowake.operators.cleaning import filter_with_event_time
from aerowake.schemas import column_names
from aerowake.streaming.thinning import deduplicate_locally

ALERT_SCHEMA = "message_id bigint, rule_name string, icao24 string, position_time bigint, observed double"

_MAX_TIMESTAMP = np.iinfo(np.int64).max


def lost_contacts(
    flights: DataFrame, silence: int = 5 * MINUTE, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Return each airborne aircraft's last report before a gap of more than ``silence`` seconds.

    Reports are grouped into session windows. The watermark closes a session, so no further report
    from that aircraft is needed.
    """
    output_columns = ["position_time", "latitude", "longitude", "baro_altitude"]
    report = F.struct("position_time", "message_id", "on_ground", *output_columns[1:])
    # Timestamps are whole seconds, so the extra 500 ms gives "more than" semantics at both ends of
    # the gap.
    session_window = F.session_window(
        "event_time", f"{silence * 1000 + 500} milliseconds"
    )
    return (
        filter_with_event_time(flights)
        .withWatermark("event_time", f"{lateness} seconds")
        .groupBy("icao24", session_window)
        .agg(F.max(report).alias("last"))
        .select("icao24", "last.*")
        .filter(is_airborne())
        .select("icao24", *output_columns)
    )


def muted_rule_alerts(flights: DataFrame, mute: int = 5 * MINUTE) -> DataFrame:
    """Emit rule hits as alerts, throttled to one every ``mute`` seconds per aircraft and rule.

    Only the first hit in a given second can alert, so hits are deduplicated before the shuffle and
    again as chunks arrive. The state holds one timestamp per aircraft and rule.
    """

    def throttle_alerts(
        _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        hits_pdf = next(chunks)
        for chunk in chunks:
            hits_pdf = pd.concat([hits_pdf, chunk]).sort_values("message_id")
            hits_pdf = hits_pdf.drop_duplicates("position_time")
        sort_order = np.lexsort(
            [hits_pdf["message_id"].to_numpy(), hits_pdf["position_time"].to_numpy()]
        )
        times = hits_pdf["position_time"].to_numpy()[sort_order]
        index = np.searchsorted(times, state.get[0], "right") if state.exists else 0
        alert_indices = []
        while index < len(times):
            alert_indices.append(sort_order[index])
            muted_through = min(int(times[index]) + mute - 1, _MAX_TIMESTAMP)
            index = np.searchsorted(times, muted_through, "right")
        if alert_indices:
            state.update((muted_through,))
            yield hits_pdf.take(alert_indices)

    # A null would make pandas cast the whole column to float and lose precision.
    hits_df = (
        find_rule_hits(flights)
        .select(*column_names(ALERT_SCHEMA))
        .fillna({"message_id": 0})
    )
    return (
        deduplicate_locally(
            hits_df, ["icao24", "rule_name", "position_time"], first_by="message_id"
        )
        .groupBy("icao24", "rule_name")
        .applyInPandasWithState(
            throttle_alerts,
            ALERT_SCHEMA,
            "muted_through bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
