"""Assign documents to size-balanced shards with the Karmarkar-Karp largest differencing method.

Identical texts form a group that is never split across shards. The algorithm starts with one
partial partition per group and repeatedly merges the two with the largest spread, pairing the
heaviest part with the lightest. To avoid processing all groups in a single task, small groups are
first combined into bundles within each cell (hash bucket), and the bundles are assigned recursively.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import (
    hash_range_bucket,
    checkpoint_with_metrics,
    utf8,
    row_as_struct,
)
from aerowake.operators.ordering import with_running_aggregates
from aerowake.workspace import materialize

CELL_SIZE = 4096

_BUNDLES_PER_CELL = 8
# Leave this many cells unbundled so that small items can even out the final shard sizes.
_MAX_UNBUNDLED_CELLS = 2


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    cell_size: int = CELL_SIZE,
    keep_order: bool = False,
    carry: bool = False,
) -> DataFrame:
    """Assign each document to a shard and return ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. ``slot`` is a contiguous,
    zero-based position within the shard, in a deterministic pseudorandom order. With ``keep_order``,
    slots follow the input file order instead, which preserves a training curriculum. Each task
    partitions about ``cell_size`` groups at a time. With ``carry``, the input row is included as a
    ``document`` struct.

    Null text is treated as empty. Duplicate rows and rows with a null ID each get their own slot. A
    group larger than the target shard size gets its own shard. If there are fewer groups than
    shards, the last shards are empty. Empty input returns no rows.
    """
    if shards < 1 or cell_size < 8 * _BUNDLES_PER_CELL:
        raise ValueError(
            f"need at least 1 shard and {8 * _BUNDLES_PER_CELL} groups per cell"
        )
    hashed_docs, metrics = checkpoint_with_metrics(
        docs.select(
            "doc_id",
            (F.octet_length(utf8()).cast("long") + 1).alias("size"),
            F.crc32(utf8()).alias("text_crc32"),
            F.unhex(F.substring(F.sha2(utf8(), 256), 1, 32)).alias("item"),
            (_file_order_key() if keep_order else F.xxhash64("doc_id", "text")).alias(
                "order"
            ),
            *([row_as_struct()] if carry else []),
        ),
        rows=F.count("*"),
    )
    groups = hashed_docs.groupBy("item").agg(F.sum("size").alias("weight"))
    assigned = materialize(
        hashed_docs.join(_assign_items_to_shards(groups, shards, cell_size), "item")
    )
    order_bucket = (
        F.col("order.split")
        if keep_order
        else hash_range_bucket(F.col("order"), metrics["rows"])
    )
    running_count = {"so_far": (F.sum, F.lit(1))}
    numbered = with_running_aggregates(
        assigned, ["shard"], ["order", "doc_id", "item"], order_bucket, running_count
    )
    slot = (F.col("so_far") - 1).alias("slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", slot, *["document"] * carry
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, keep_order: bool = False
) -> None:
    """Write ``slot`` and ``document`` as Parquet, partitioned by shard and sorted by slot."""
    assigned = assign_shards(docs, shards, keep_order=keep_order, carry=True)
    sorted_docs = assigned.select("shard", "slot", "document").orderBy("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def largest_differencing(weights: Sequence[int], num_parts: int) -> list[int]:
    """Return each weight's part index in a balanced partition. Part 0 has the largest sum."""
    # A partial partition lists its non-empty parts as (sum, representative item), largest sum first.
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, tiebreaker, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        unmatched_first = num_parts - len(second)
        unmatched_second = num_parts - len(first)
        merged = first[:unmatched_first] + second[:unmatched_second]
        for heavy, light in zip(
            first[unmatched_first:], reversed(second[unmatched_second:])
        ):
            merged.append((heavy[0] + light[0], heavy[1]))
            merges.append((light[1], heavy[1]))
        merged.sort(reverse=True)
        min_sum = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_sum - merged[0][0], tiebreaker, merged))

    part_ids = [0] * len(weights)
    for part, (_, item) in enumerate(heap[0][2] if heap else ()):
        part_ids[item] = part
    for item, representative in reversed(merges):
        part_ids[item] = part_ids[representative]
    return part_ids


def _file_order_key() -> Column:
    """Build a sort key on file name (part-99999 before part-100000), then position in the file."""
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    split = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    return F.struct(split.alias("split"), F.monotonically_increasing_id())


def _assign_items_to_shards(items: DataFrame, shards: int, cell_size: int) -> DataFrame:
    """Assign each weighted ``item`` a ``shard``. Each bundling level at least halves the item count."""
    items, metrics = checkpoint_with_metrics(
        items, count=F.count("*"), weight=F.sum("weight")
    )
    min_cells = max(2 * shards, 4 * _MAX_UNBUNDLED_CELLS)
    if metrics["count"] <= max(4 * cell_size, 8 * _BUNDLES_PER_CELL * min_cells):
        partitioned = _partition_cells(items.withColumn("cell", F.lit(0)), shards)
        return partitioned.select("item", F.col("part").alias("shard"))

    num_cells = max(math.ceil(metrics["count"] / cell_size), min_cells)
    items = items.withColumn(
        "cell", F.pmod(F.xxhash64("item", F.lit(metrics["count"])), num_cells)
    )
    is_oversized = F.col("weight") > metrics["weight"] / (num_cells * _BUNDLES_PER_CELL)
    skip_bundling = is_oversized | (F.col("cell") < _MAX_UNBUNDLED_CELLS)
    bundled = materialize(
        _partition_cells(items.filter(~skip_bundling), _BUNDLES_PER_CELL)
        .drop("part")
        .unionByName(
            items.filter(skip_bundling).select(
                "item", "weight", F.col("item").alias("bundle")
            )
        )
    )
    bundles = bundled.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    bundle_shards = _assign_items_to_shards(
        bundles, shards, cell_size
    ).withColumnRenamed("item", "bundle")
    return bundled.join(bundle_shards, "bundle").select("item", "shard")


def _partition_cells(items: DataFrame, num_parts: int) -> DataFrame:
    """Split each cell into ``num_parts`` balanced parts. A part's first item is its ``bundle`` ID."""

    def partition_cell(cell: pa.Table) -> pa.Table:
        cell = cell.select(["item", "weight"]).sort_by("item")
        part_ids = largest_differencing(cell["weight"].to_pylist(), num_parts)
        first_rows: dict[int, int] = {}
        bundle_ids = cell["item"].take(
            [first_rows.setdefault(p, row) for row, p in enumerate(part_ids)]
        )
        return cell.append_column("bundle", bundle_ids).append_column(
            "part", pa.array(part_ids, "int32")
        )

    schema = "item binary, weight long, bundle binary, part int"
    return items.groupBy("cell").applyInArrow(partition_cell, schema)
