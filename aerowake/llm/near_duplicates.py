"""Near-duplicate detection using MinHash LSH, pair verification and connected components.

Avoids expanding a bucket of duplicates into all of its pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared only with the bucket's pivot. This connects a near-duplicate
   group of any size in linear time.
3. Buckets that still span multiple components are rechecked in block pairs of bounded size,
   comparing only across components. No candidate pair that could change the result is missed.

Connected components are computed by star contraction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import (
    ScratchStorage,
    aggregate_for_skewed_join,
    checkpoint_with_metrics,
    utf8,
    row_as_struct,
)
from aerowake.llm.meetings import verify_candidate_pairs
from aerowake.llm.minhash import MinHash
from aerowake.llm.stars import star_components
from aerowake.llm.words import iter_text_chunks
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize, materialize_with_size

BLOCK_SIZE = 512

# Weight long documents by one extra block slot (the ``places`` column) per this many shingles.
_SHINGLES_PER_SLOT = 4096


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per document with ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their full shingle sets meet the ``minhash`` similarity threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``block_size`` limits how many documents a task compares at once and does not affect the result.

    A text shorter than the shingle size yields one shingle. A null text or one without words has
    no shingles and is never linked. Rows with the same id form one node, but all are returned.
    Rows with a null id are never linked, have a null component and are kept. Empty input returns
    no rows.
    """
    texts = docs.select("doc_id", utf8())
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with ScratchStorage(docs.sparkSession, "near-duplicates") as scratch:
        fingerprints = scratch.store(
            "prints", minhash.fingerprints(texts, "doc_id").drop("sketch")
        )
        by_digest = fingerprints.filter(is_linkable).groupBy("digest", "n_shingles")
        unique_sets = scratch.store(
            "sets",
            by_digest.agg(
                F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
            ),
        )
        members = materialize(_find_shared_buckets(unique_sets))
        candidate_texts = lookup_join(
            texts, members.select("doc_id").distinct(), ["doc_id"], "semi", False
        )
        candidates = minhash.fingerprints(candidate_texts, "doc_id", "text").filter(
            is_linkable
        )
        candidates = scratch.store(
            "suspects", candidates.dropDuplicates(["doc_id", "digest"])
        )
        docs_to_verify = candidates.drop("digest")

        roots = star_components(
            verify_candidate_pairs(
                _assign_pivot_groups(members, block_size), docs_to_verify, minhash
            )
        )
        non_pivots = _with_component(members.filter("doc_id != pivot"), roots)
        edges = verify_candidate_pairs(
            _assign_block_pair_groups(non_pivots, candidates, minhash, block_size),
            docs_to_verify,
            minhash,
        )

        representatives = unique_sets.select("digest", F.col("doc_id").alias("b"))
        doc_digests = fingerprints.filter(is_linkable).select(
            "digest", F.col("doc_id").alias("a")
        )
        edges = edges.union(
            doc_digests.join(representatives, "digest").select("a", "b")
        ).union(roots)
        groups = _with_component(
            fingerprints.select("doc_id", "n_shingles"), star_components(edges)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
        return materialize(
            groups.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                is_kept,
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    If multiple rows share that id, only one is kept. All rows with a null id are kept.
    """
    duplicate_ids = materialize_with_size(
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = docs.select("doc_id", row_as_struct())
    unique_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "anti", skewed=False)
    repeated_ids = duplicate_ids.filter(F.col("kept"))
    if repeated_ids.frame.isEmpty():
        return unique_rows.select("document.*")
    repeated_rows = lookup_join(rows, repeated_ids, ["doc_id"], "semi", skewed=False)
    representative = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
        "document"
    )
    return unique_rows.union(
        repeated_rows.groupBy("doc_id").agg(representative)
    ).select("document.*")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _assign_block(total_slots: Column, block_size: int) -> Column:
    """Hash the document into one of the blocks needed to hold ``total_slots``."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(total_slots / block_size))


def _find_shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with its bucket's ``pivot``.

    The pivot has the smallest shingle set, so when a bucket is caused by a common passage it is
    the document with the least unrelated content.
    """
    members = unique_sets.select(
        "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    slots = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    pivot_sort_key = F.shiftleft("n_shingles", 32) + F.hash("doc_id")
    buckets = aggregate_for_skewed_join(
        members,
        "bucket",
        F.min_by("doc_id", pivot_sort_key).alias("pivot"),
        F.sum(slots).alias("bucket_places"),
        (F.count("*") > 1).alias("shared"),
    )
    return members.join(buckets.filter("shared"), "bucket").select(
        "bucket", "band", "doc_id", "pivot", "bucket_places", slots.alias("places")
    )


def _assign_pivot_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to one comparison group (``meeting``) for each of its pivots.

    A pivot with many members is replicated across multiple groups.
    """
    non_pivots = materialize(
        members.filter("doc_id != pivot")
        .groupBy("pivot", "doc_id")
        .agg(_assign_block(F.max("bucket_places"), block_size).alias("block"))
    )
    pivots = non_pivots.select(
        "pivot", F.col("pivot").alias("doc_id"), "block"
    ).distinct()
    return non_pivots.union(pivots).select(
        F.concat_ws(" ", "pivot", "block").alias("meeting"),
        F.lit(0).alias("band"),
        "doc_id",
        F.col("doc_id").alias("component"),
        (F.col("doc_id") == F.col("pivot")).alias("left"),
        (F.col("doc_id") != F.col("pivot")).alias("right"),
    )


def _assign_block_pair_groups(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Split unresolved buckets into blocks and create a comparison group for each block pair.

    A bucket's largest component gets its own blocks, which need not be compared with each other.
    """
    is_oversized = F.col("outside") > block_size
    members, metrics = checkpoint_with_metrics(
        _find_unresolved_members(members), crowds=F.count_if(is_oversized)
    )
    if metrics["crowds"]:
        oversized_members = members.filter(is_oversized)
        viable_ids = _filter_by_shingle_overlap(
            candidates.join(oversized_members, "doc_id", "semi"), minhash
        )
        members = members.filter(~is_oversized).unionByName(
            oversized_members.join(viable_ids, "doc_id", "semi")
        )
        members = _find_unresolved_members(materialize(members))

    block, other_block, inside_slots, outside_slots = map(
        F.col, ("block", "other", "inside", "outside")
    )
    n_outside_blocks = F.ceil(outside_slots / block_size)
    n_inside_blocks = F.ceil(inside_slots / block_size)
    in_largest_component = F.col("component") == F.col("largest")
    inside_block = F.when(
        in_largest_component, n_outside_blocks + _assign_block(inside_slots, block_size)
    )
    n_blocks_to_compare = n_outside_blocks + F.when(in_largest_component, 0).otherwise(
        n_inside_blocks
    )
    group_key = F.concat_ws(
        " ", "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        members.withColumn(
            "block", inside_block.otherwise(_assign_block(outside_slots, block_size))
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1)))
        .withColumns(
            {
                "meeting": group_key,
                "left": block <= other_block,
                "right": block >= other_block,
            }
        )
        .select("meeting", "band", "doc_id", "component", "left", "right")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes the bucket's slot counts inside and outside its largest component.
    """
    members = members.select("bucket", "band", "doc_id", "component", "places")
    buckets = aggregate_for_skewed_join(
        members.groupBy("bucket", "component").agg(F.sum("places").alias("places")),
        "bucket",
        F.max(F.struct("places", "component"))["component"].alias("largest"),
        F.max("places").alias("inside"),
        (F.sum("places") - F.max("places")).alias("outside"),
    )
    return members.join(buckets.filter("outside > 0"), "bucket")


def _filter_by_shingle_overlap(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of candidates that share enough shingles with the rest to possibly match one.

    Boilerplate puts many dissimilar documents into the same bucket. Counting shared shingles
    prunes nearly all of them in linear time, before any pairwise comparison.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            shingle_sets = [
                hashes.view(np.int64) for hashes in minhash.shingle_sets(texts)
            ]
            yield pa.record_batch({"owner": batch["owner"], "shingles": shingle_sets})

    candidates = materialize(
        candidates.withColumn("owner", F.xxhash64("doc_id", "digest"))
    )
    unshared_counts = (
        candidates.select("owner", "text")
        .mapInArrow(extract_shingles, "owner long, shingles array<long>")
        .select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("owners"), F.first("owner").alias("owner"))
        .filter("owners = 1")
        .groupBy("owner")
        .count()
    )
    n_shared = F.col("n_shingles") - F.zeroifnull("count")
    meets_threshold = 100 * n_shared >= minhash.percent * F.col("n_shingles")
    return (
        candidates.join(unshared_counts, "owner", "left")
        .filter(meets_threshold)
        .select("doc_id")
    )
