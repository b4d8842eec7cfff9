"""Physical plans keep the properties the jobs are built around."""

import re

import pytest

from tests.conftest import data_dir
from userlens.plans import dashboard, messages, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(messages.analytics_profiles(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "value" in schema and "key" not in schema and "timestamp" not in schema
    plan = plan_of(reports.nationality_gender_counts(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<gender:string,nationality:string>"
    assert "PushedFilters: [IsNotNull(nationality), IsNotNull(gender)]" in plan


def test_map_join_broadcasts_bounded_sides(spark):
    plan = plan_of(reports.country_coverage(spark, data_dir("sf0.01")))
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_domains_limit_before_shuffle(spark):
    plan = plan_of(reports.top_domains_by_nationality(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dashboard_counts_in_one_aggregation(spark):
    from userlens.sources.tables import read_documents
    plan = plan_of(dashboard.report_counts(read_documents(spark, data_dir("sf0.01"))))
    assert plan.count("Expand") == 1 and plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1
