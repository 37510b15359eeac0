"""Tests for the corpus reports and pipeline on realistic tables."""

import html
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aerowake.llm import queries
from aerowake.llm.__main__ import main
from aerowake.llm.cotraining import CoTrainingConfig, score_quality, train_quality_model
from aerowake.llm.frames import read_corpus_table
from aerowake.plans.sql import load_statements
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df

SQL = load_statements(Path(queries.__file__).with_name("sql"))


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(name, **view_paths):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for view, path in view_paths.items():
            connection.execute(f"CREATE VIEW {view} AS FROM '{path}'")
        return pa.table(connection.sql(SQL[name]))


def tables(data_dir):
    return {name: f"{data_dir}/{name}.parquet" for name in ("documents", "benchmark")}


@pytest.mark.parametrize("name", SQL)
def test_reports_match_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir), run_sql(name, **tables(sample_dir))
    )


def test_main_text_extracts_article_from_every_page(spark, sample_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page)
        for page in read_rows(sample_dir, "pages")
    }
    actual = queries.main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")
    }
    held_out = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == lang_by_id[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 200
    )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    scored = queries.perplexities(spark, sample_dir).collect()
    assert scored[0].train_tokens == sum(
        row.n_tokens for row in scored if not row.held_out
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_rule_verdicts_agree_with_quality_labels(spark, sample_dir):
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(sample_dir, "labels")
    }
    verdicts = queries.rule_verdicts(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in verdicts)
    is_correct = [
        row.kept == quality_by_id[row.doc_id]
        for row in verdicts
        if row.doc_id in quality_by_id
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_classifier_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), CoTrainingConfig(exchanges=1)
    )
    held_out = (
        score_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    is_correct = [(row.quality_score > 0.5) == row.quality for row in held_out]
    clean_kept = [row.kept for row in held_out if row.quality and not row.toxic]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(clean_kept) >= 0.97 * len(
        clean_kept
    )


def test_archived_pages_round_trip_without_errors(spark, small_dir):
    captures = queries.archived_pages(spark, small_dir).collect()
    expected_sizes = {
        page["page_id"]: len(page["html"].encode())
        for page in read_rows(small_dir, "pages")
    }
    assert {
        row.page_id: row.payload_bytes for row in captures if not row.problem
    } == expected_sizes


@pytest.mark.parametrize("name", ["balanced_shards", "curriculum_mix"])
def test_cli_writes_one_row_per_document(spark, small_dir, tmp_path, monkeypatch, name):
    monkeypatch.setattr("aerowake.llm.__main__.build_session", lambda _master: spark)
    main([name, f"--tables={small_dir}", f"--output={tmp_path}/report.parquet"])
    assert len(read_rows(tmp_path, "report")) == len(read_rows(small_dir, "documents"))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    assignments = corpus_pipeline.run_pipeline(
        spark, sample_dir, str(tmp_path)
    ).collect()
    names = [name for name, _ in corpus_pipeline.STAGES]
    source_docs = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    stage_outputs = [read_rows(tmp_path, name) for name in names[:-1]]
    assert all(
        doc == source_docs[doc["doc_id"]] for docs in stage_outputs for doc in docs
    )
    filtered_ids, deduped_ids, clean_ids, mixed_ids = (
        sorted(doc["doc_id"] for doc in docs) for docs in stage_outputs
    )
    assert (
        len(source_docs)
        > len(filtered_ids)
        > len(deduped_ids)
        > len(clean_ids)
        > len(source_docs) / 2
    )

    def run_report(report, stage):
        view_paths = tables(sample_dir) | {
            "documents": f"{tmp_path}/{stage}.parquet/*.parquet"
        }
        return run_sql(report, **view_paths).sort_by("doc_id").to_pylist()

    duplicate_groups = run_report("near_duplicates", names[0])
    overlaps = run_report("benchmark_overlap", names[1])
    assert deduped_ids == [row["doc_id"] for row in duplicate_groups if row["kept"]]
    assert clean_ids == [row["doc_id"] for row in overlaps if not row["contaminated"]]
    assert set(mixed_ids) < set(clean_ids) and 1 < max(Counter(mixed_ids).values()) <= 3
    assert sorted(row.doc_id for row in assignments) == mixed_ids
    for shard in range(8):
        doc_ids = [
            row.doc_id
            for row in sorted(assignments, key=lambda row: row.slot)
            if row.shard == shard
        ]
        assert doc_ids and doc_ids == [
            doc["doc_id"] for doc in stage_outputs[-1] if doc["doc_id"] in doc_ids
        ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, small_dir, tmp_path, rows
):
    docs_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_dir).write.parquet(str(tmp_path / name))
        result = pq.read_table(tmp_path / name)
        assert result.column_names == docs_df.columns or name == "sharding"
        assert set(result["doc_id"].to_pylist()) <= {row[0] for row in rows}
        assert bool(result) == bool(rows)
