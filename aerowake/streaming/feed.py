"""The feed: a topic decoded once into Parquet and shared by downstream streaming jobs.

With separate subscriptions, every job would fetch and parse every message, and jobs could start
at different offsets. With the feed they see the same records and read only the columns they need.

The feed is a second copy of the stream, and the library never deletes from it. A job that starts
later replays all of it. A storage retention policy may expire files that every job has processed.
"""

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerowake.operators.cleaning import clean_flights
from aerowake.operators.codec import decode_messages
from aerowake.schemas import FLIGHT_SCHEMA
from aerowake.sources.tables import stream_parquet
from aerowake.streaming.runner import Job, Outputs, await_queries

_OUTPUT_NAME = "decoded_flights"
_SCHEMA = f"message_id bigint, topic_partition int, log_offset bigint, appended_at timestamp, {FLIGHT_SCHEMA}"


def start_feed(messages: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Append the decoded record of every parseable message to the feed, without cleaning it."""
    decoded_df = decode_messages(messages).filter("parsed").drop("payload", "parsed")
    return outputs.append_parquet(_OUTPUT_NAME, decoded_df)


def read_feed(outputs: Outputs) -> DataFrame:
    """Read the records written to the feed so far."""
    return outputs.read_parquet(_OUTPUT_NAME, _SCHEMA)


def run_jobs(
    messages: DataFrame,
    outputs: Outputs,
    jobs: Sequence[Job],
    downstream_jobs: Sequence[Callable[[Outputs], StreamingQuery]] = (),
) -> None:
    """Run all ``jobs`` on the cleaned records from ``messages``. If one fails, all are stopped.

    ``jobs`` consume the feed, and ``downstream_jobs`` consume the output of ``jobs``.
    """
    with ExitStack() as stack:
        active_queries: list[StreamingQuery] = []

        def run_stage(queries: Iterable[StreamingQuery]) -> None:
            for query in queries:
                stack.callback(query.stop)
                active_queries.append(query)
            if not outputs.live:
                await_queries(*active_queries)
                active_queries.clear()

        run_stage([start_feed(messages, outputs)])
        flights = clean_flights(
            stream_parquet(outputs.spark, outputs.path(_OUTPUT_NAME), _SCHEMA)
        )
        run_stage(job(flights, outputs) for job in jobs)
        run_stage(job(outputs) for job in downstream_jobs)
        await_queries(*active_queries)
