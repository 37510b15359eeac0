"""Physical plan tests: column pruning, predicate pushdown, few shuffles and no cross joins."""

import re

import pytest

from aerowake.cli import REPORTS
from aerowake.operators.cleaning import clean_messages
from aerowake.plans import safety, traffic
from aerowake.sources.tables import read_table
from tests.comparison import get_executed_plan


def find_python_operators(df):
    return re.findall(r"\) (\w+EvalPython|MapIn\w+)", get_executed_plan(df))


def test_cleaning_filters_are_pushed_down_and_columns_pruned(spark, small_dir):
    plan = get_executed_plan(traffic.top_countries(spark, small_dir))
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert "IsNotNull(icao24)" in pushed_filters
    assert not any(
        column in read_schema for column in ("callsign", "heading", "received_at")
    )


def test_filters_do_not_duplicate_message_parsing(spark, small_dir):
    plan = get_executed_plan(
        clean_messages(read_table(spark, small_dir, "flight_messages"))
    )
    assert plan.count("StructField(heading") == 1


def test_rule_flags_use_no_shuffle_or_python_udf(spark, small_dir):
    assert not re.search(
        "Exchange|Python", get_executed_plan(safety.rule_flags(spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["most_anomalous_aircraft", "compare_models", "explain_anomalies"]
)
def test_records_are_scored_in_one_arrow_pass(spark, small_dir, name):
    [operator] = find_python_operators(REPORTS[name](spark, small_dir))
    assert "Arrow" in operator


def test_flagged_records_are_not_rescored_on_write(spark, small_dir, monkeypatch):
    monkeypatch.setattr("aerowake.jobs.scoring.replace_table", lambda df, _path: df)
    assert find_python_operators(safety.batch_anomaly_summary(spark, small_dir)) == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize("name", ["sample_map_points", "most_anomalous_aircraft"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    plan = get_executed_plan(REPORTS[name](spark, small_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.mark.parametrize("name", ["close_approaches", "kpi_deltas", "explore_flights"])
def test_reports_use_equi_joins(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(REPORTS[name](spark, small_dir))
    )
