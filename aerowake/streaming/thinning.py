"""Map-side deduplication before a shuffle, which Spark's stateful operators don't do themselves."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How many bytes a task buffers before it deduplicates and flushes them.
_MAX_BUFFER_BYTES = 32 << 20


def deduplicate_locally(
    df: DataFrame, keys: Sequence[str], first_by: str | None = None
) -> DataFrame:
    """Deduplicate on ``keys`` within each task's buffer, keeping the first row per key.

    Duplicates can remain across buffers and partitions, so a stateful operator must follow. Even
    for heavily skewed keys, that operator receives only a few rows per key from each task.
    """

    def deduplicate_buffer(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if first_by:
            table = table.sort_by(first_by)
        indexed_keys = table.select(keys).append_column(
            "row", pa.array(np.arange(table.num_rows))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        return table.take(first_indices["row_min"]).to_batches()

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= _MAX_BUFFER_BYTES:
                yield from deduplicate_buffer(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from deduplicate_buffer(buffer)

    return df.mapInArrow(deduplicate_partition, df.schema)
