"""Tests for benchmark decontamination against a brute-force reference search."""

import re

import pytest

from aerowake.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import get_executed_plan
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalize_rows,
    random_text,
    table,
    with_conflicting_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text(1, 30)
QUESTION_PREFIX = " ".join(QUESTION.split()[:13])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{QUESTION_PREFIX} {random_text(2, 5)}"),
    (3, "Stands, twice!"),
    (4, "漢字"),
    (5, None),
    (6, " ?! "),
    (None, "lost its id"),
    (7, "la " * 14),
]
ROWS = [
    (
        1,
        f"{random_text(3, 20)} {QUESTION.upper().replace(' ', ' -_ ')}. {random_text(4, 20)}",
    ),
    (2, f"{QUESTION_PREFIX} {random_text(5, 247)}"),
    (3, f"{random_text(6, 248)} {QUESTION_PREFIX}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, f"{QUESTION_PREFIX} {QUESTION_PREFIX} gap {QUESTION_PREFIX}"),
    (6, "la " * 500),
    *EDGE_CASE_DOCUMENTS,
]


def reference_contamination(text):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item, WORD_PATTERN)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def verdicts():
    return [(row[0], *reference_contamination(row[1])) for row in ROWS]


@pytest.fixture
def items(spark):
    return with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))


@pytest.mark.parametrize("hashes_per_scan", [1000, 10])
def test_hits_match_reference_with_single_or_multiple_scans(
    spark, items, verdicts, hashes_per_scan
):
    result_df = find_contamination(
        make_documents_df(spark, ROWS), items, hashes_per_scan=hashes_per_scan
    )
    assert normalize_rows(
        result_df.drop("spans", "document").collect()
    ) == normalize_rows(verdicts)
    assert "Python" not in get_executed_plan(result_df)


def test_only_contaminated_documents_are_dropped(spark, items, verdicts, any_size):
    docs = make_documents_df(spark, ROWS)
    filtered_df = drop_contaminated(docs, items)
    assert filtered_df.columns == docs.columns
    expected = [row[:2] for row, reference in zip(ROWS, verdicts) if not reference[-1]]
    assert normalize_rows(row[:2] for row in filtered_df.collect()) == normalize_rows(
        expected
    )


def test_span_removal_preserves_remaining_text(spark, items):
    rows = [
        (1, f"  Before: «x» {QUESTION.title()}!\nAfter, 漢字"),
        (2, " Un-touched "),
        (3, None),
    ]
    cleaned_rows = cut_contaminated_spans(
        make_documents_df(spark, rows), items
    ).collect()
    assert sorted(row[:2] for row in cleaned_rows) == [
        (1, "  Before: «x» After, "),
        *rows[1:],
    ]


def test_handles_empty_documents_or_benchmark_table(spark, items):
    assert find_contamination(make_documents_df(spark), items).collect() == []
    results = find_contamination(
        make_documents_df(spark, ROWS[:3]), table(spark, BENCHMARK_SCHEMA)
    ).collect()
    assert [(row.n_hit, row.contaminated) for row in results] == [(0, False)] * 3


def test_only_non_alphanumeric_ascii_separates_words(spark, items):
    # These texts are synthetic test data, including the control characters.
    code_points = [*range(0x180), 0x2028, 0x3000, 0x1F600]
    rows = [(code_point, f"stands{chr(code_point)}twice") for code_point in code_points]
    result_df = find_contamination(make_documents_df(spark, rows), items).drop(
        "spans", "document"
    )
    expected = [
        (code_point, *reference_contamination(text)) for code_point, text in rows
    ]
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)


@pytest.mark.parametrize("operator", [find_contamination, cut_contaminated_spans])
def test_word_regex_avoids_slow_character_ranges(spark, items, operator):
    plan = get_executed_plan(operator(make_documents_df(spark, ROWS[:1]), items))
    char_classes = re.findall(r"regexp_\w+\([^,]+, \^?\[(.+?)\]", plan)
    assert char_classes
    assert [char_class for char_class in char_classes if "-" in char_class] == []
