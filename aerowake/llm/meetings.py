"""Verify near-duplicate candidates in small comparison groups, each handled by one task.

Each row of ``assignments`` places document ``doc_id``, a known member of ``component``, on the
``left``, ``right`` or both sides of a comparison group (the ``meeting`` column). The left side is
compared with the right. Pairs are only generated inside the task, which returns just enough edges
to connect the near-duplicates it found.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerowake.llm.minhash import MinHash
from aerowake.llm.words import iter_text_chunks

_ROWS_PER_BATCH = 10_000


def verify_candidate_pairs(
    assignments: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges ``a, b`` between components, each verified on two documents' full shingle sets.

    Signatures are compared first, and text is only joined for documents with a candidate match.
    A pair that shares a bucket in a band before the assigned ``band`` is left to that bucket.
    """

    def filter_by_signature(members: list[dict]) -> Iterator[dict]:
        has_match = np.zeros(len(members), np.bool_)
        for i, candidates in _iter_candidates(members, minhash):
            has_match[i] = has_match[candidates] = True
        return (members[index] for index in np.flatnonzero(has_match))

    def verify_pairs(members: list[dict]) -> Iterator[dict]:
        _, labels = np.unique(
            [member["component"] for member in members], return_inverse=True
        )
        for i, candidates in _iter_candidates(members, minhash):
            for j in candidates[labels[candidates] != labels[i]]:
                left, right = members[i], members[j]
                if labels[i] != labels[j] and minhash.are_alike(
                    left["set"], right["set"]
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield {"a": left["component"], "b": right["component"]}

    matched = _map_comparison_groups(
        assignments.join(candidate_docs.drop("text"), "doc_id"),
        minhash,
        filter_by_signature,
        assignments.schema,
    )
    edge_schema = assignments.selectExpr("component AS a", "component AS b").schema
    return _map_comparison_groups(
        matched.join(candidate_docs, "doc_id"), minhash, verify_pairs, edge_schema
    )


def _iter_candidates(
    members: list[dict], minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left index with the right indices that pass the size and signature filters."""
    is_left, is_right, components, sizes, sketches, buckets = (
        np.array([member[name] for member in members])
        for name in ("left", "right", "component", "n_shingles", "sketch", "buckets")
    )
    earlier_buckets = buckets[:, : members[0]["band"]]
    for i in np.flatnonzero(is_left):
        has_similar_size = 100 * np.minimum(
            sizes, sizes[i]
        ) >= minhash.percent * np.maximum(sizes, sizes[i])
        is_candidate = is_right & has_similar_size & (components != components[i])
        if is_right[i]:
            is_candidate[:i] = False
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            ~(earlier_buckets[candidates] == earlier_buckets[i]).any(axis=1)
        ]
        candidates = candidates[minhash.look_alike(sketches[i], sketches[candidates])]
        if len(candidates):
            yield i, candidates


def _map_comparison_groups(
    df: DataFrame,
    minhash: MinHash,
    group_fn: Callable[[list[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``group_fn`` to each comparison group. Most are tiny, so many share one Arrow batch."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results: list[dict] = []
        members = (
            member for batch in batches for member in _decode_members(batch, minhash)
        )
        for _, group in groupby(members, itemgetter("meeting")):
            results.extend(group_fn(list(group)))
            if len(results) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(process_partition, schema)
    )


def _decode_members(batch: pa.RecordBatch, minhash: MinHash) -> Iterator[dict]:
    """Decode a batch into rows with signature arrays and, if text is present, a shingle ``set``."""
    arrays = {
        "sketch": (
            np.frombuffer(sketch, np.uint8) for sketch in batch["sketch"].to_pylist()
        ),
        "buckets": batch["buckets"].flatten().to_numpy().reshape(-1, minhash.bands),
    }
    if "text" in batch.column_names:
        chunks = iter_text_chunks([batch])
        arrays["set"] = (
            shingles for _, texts in chunks for shingles in minhash.shingle_sets(texts)
        )
    passthrough_cols = [
        name for name in batch.column_names if name not in (*arrays, "text")
    ]
    columns = batch.select(passthrough_cols).to_pydict() | arrays
    return (dict(zip(columns, values)) for values in zip(*columns.values()))
