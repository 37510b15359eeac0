"""Tests for source mixing with weight schedules."""

from collections import Counter

import numpy as np
import pytest

from aerowake.llm.curriculum import build_diverging_schedules, mix, plan_mix
from aerowake.session import session_defaults
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalize_rows,
    random_text,
    table,
    tokenize,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def make_source_rows(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, random_text(doc_id, 5 + doc_id % 11), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def reference_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        rate = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if rate * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], rate * weights[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.mark.parametrize(
    "rows", [make_source_rows(a=300, b=100, c=2, d=30, Z=60), EDGE_CASE_DOCUMENTS]
)
def test_targets_are_redistributed_by_weight_and_met_by_whole_documents(spark, rows):
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, build_diverging_schedules(docs)).collect()
    expected = [(row[0], row[3], len(tokenize(row[1]))) for row in rows]
    assert normalize_rows(row[:3] for row in plan) == normalize_rows(expected)

    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_allocation(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_size[row.source] / 2
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        assert all(0 <= position <= 1 for position in row.positions)


def test_stream_is_sorted_and_follows_each_schedule(spark):
    docs = make_documents_df(
        spark, make_source_rows(early=400, late=400, peak=400, flat=400)
    )
    weights = {"early": [2, 0], "late": [0, 0, 4], "peak": [0, 3, 0, 0], "flat": [1]}
    stream = mix(
        docs, table(spark, SCHEDULES_SCHEMA, weights.items()), budget=1.5
    ).collect()
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    assert list(stream[0].document.asDict()) == docs.columns

    grid = np.linspace(0, 1, 10_001)
    for source, knots in weights.items():
        cumulative_weight = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        )
        source_rows = [row for row in stream if row.document.source == source]
        cumulative_words = np.cumsum(
            [len(tokenize(row.document.text)) for row in source_rows]
        )
        expected_cdf = np.interp(
            [row.position for row in source_rows],
            grid,
            cumulative_weight / cumulative_weight[-1],
        )
        assert (
            np.abs(cumulative_words / cumulative_words[-1] - expected_cdf).max() < 0.005
        )


@pytest.mark.parametrize(
    "rows", [make_source_rows(a=90, b=30, c=2, d=9) * 2, EDGE_CASE_DOCUMENTS, []]
)
def test_plan_indices_match_stream_order(spark, rows):
    docs = make_documents_df(spark, rows)
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(docs, build_diverging_schedules(docs)).collect()
    planned_samples = [
        (index, position, epoch, row.doc_id)
        for row in plan
        for epoch, (index, position) in enumerate(
            zip(row.places, row.positions, strict=True)
        )
    ]
    stream = mix(docs, build_diverging_schedules(docs)).collect()
    assert len(plan) == len(rows)
    assert sorted(planned_samples) == [
        (index, row.position, row.epoch, row.document.doc_id)
        for index, row in enumerate(stream)
    ]


def test_plan_is_independent_of_partitioning_and_skips_sources_without_weight(spark):
    docs = make_documents_df(
        spark, make_source_rows(a=50, b=50, unlisted=9, zero=9, blank=9)
    )
    schedules = [
        ("a", [1, 2]),
        ("b", [3, None]),
        ("zero", [0, -1]),
        ("blank", []),
        ("gone", [9]),
    ]
    schedules = table(spark, SCHEDULES_SCHEMA, schedules)
    plan = plan_mix(docs, schedules).collect()
    assert {row.source for row in plan if row.taken} == {"a", "b"}
    assert normalize_rows(
        plan_mix(docs.repartition(7), schedules).collect()
    ) == normalize_rows(plan)


def test_empty_input_returns_empty_stream(spark):
    assert (
        mix(
            make_documents_df(spark),
            build_diverging_schedules(make_documents_df(spark)),
        ).collect()
        == []
    )
