"""Tests for shard balancing with the largest differencing method (Karmarkar-Karp)."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerowake.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, normalize_rows


def reference_differencing(weights, num_shards):
    partials = [
        (index, [weight] + [0] * (num_shards - 1))
        for index, weight in enumerate(weights)
    ]
    while len(partials) > 1:
        partials.sort(
            key=lambda partial: (min(partial[1]) - max(partial[1]), partial[0])
        )
        (index, first), (_, second), *partials = partials
        partials.append(
            (index, [a + b for a, b in zip(sorted(first), sorted(second)[::-1])])
        )
    return sorted(partials[0][1], reverse=True)


def get_shard_loads(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return sorted(totals.values())


def make_random_length_rows(count):
    rng = random.Random(1)
    return [(n, f"{n} " + "x" * int(rng.lognormvariate(4, 1))) for n in range(count)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=40), st.integers(1, 9))
def test_largest_differencing_matches_reference_implementation(weights, num_shards):
    assignments = largest_differencing(weights, num_shards)
    loads = [
        sum(w for w, s in zip(weights, assignments) if s == shard)
        for shard in range(num_shards)
    ]
    assert loads == reference_differencing(weights, num_shards)


def test_edge_case_rows_get_contiguous_slots_and_duplicates_are_colocated(spark):
    rows = assign_shards(make_documents_df(spark, EDGE_CASE_DOCUMENTS), 4).collect()
    texts = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_DOCUMENTS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert normalize_rows(row[:3] for row in rows) == normalize_rows(expected)

    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_multilevel_sharding_is_balanced_and_deterministic(spark):
    docs_df = make_documents_df(spark, make_random_length_rows(4000))
    rows = assign_shards(docs_df, 4, cell_size=64).collect()
    assert (
        get_shard_loads(rows)[-1] - get_shard_loads(rows)[0]
        < get_shard_loads(rows)[0] / 1000
    )
    repartitioned_rows = assign_shards(
        docs_df.repartition(5), 4, cell_size=64
    ).collect()
    assert normalize_rows(repartitioned_rows) == normalize_rows(rows)


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark):
    duplicates = [(-n, "y" * 200) for n in range(1, 1001)]
    docs_df = make_documents_df(spark, make_random_length_rows(3000) + duplicates)
    *other_loads, max_load = get_shard_loads(
        assign_shards(docs_df, 8, cell_size=256).collect()
    )
    assert max_load == 1000 * 201
    assert len(other_loads) == 7 and other_loads[-1] - other_loads[0] <= 20


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    assert normalize_rows(stored_df.collect()) == normalize_rows(docs_df.collect())


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents_df(spark)).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark), 0)
