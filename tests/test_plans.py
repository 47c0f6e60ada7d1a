"""Physical plan properties that keep the jobs cheap on large tables."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shelfwise.operators.profiling import profile_volume
from shelfwise.plans import profiles, reports
from shelfwise.sources.tables import read_pos_sales
from shelfwise.streaming import feed
from tests.helpers import dataset

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_questions_are_answered_from_one_silver_scan(spark):
    plan = plan_of(reports.answer_questions_report(spark, dataset("sf0.001")))
    assert plan.count("pos_sales.parquet") == 1
    assert "BroadcastExchange" in plan
    # The question table goes straight into the broadcast join: no shuffle of it.
    question_scan = plan.index("biz_questions.parquet")
    assert not re.search(r"Exchange hashpartitioning\([^)]*question", plan[question_scan:])


def test_reports_read_only_their_columns(spark):
    plan = plan_of(reports.gold_monthly_report(spark, dataset("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "region" not in schema and "loaded_at" not in schema and "record_id" not in schema
    assert "PushedFilters: [IsNotNull" in plan


def test_profile_breakdowns_share_one_pass(spark):
    plan = plan_of(profiles.profile_bronze_report(spark, dataset("sf0.001")))
    # One Expand for the distinct counts of the volume section, one for the five breakdowns.
    assert len(re.findall(r"\(\d+\) Expand", plan)) == 2


def test_scenarios_scan_silver_once(spark):
    plan = plan_of(reports.scenario_impact_report(spark, dataset("sf0.001")))
    assert plan.count("pos_sales.parquet") == 1


@pytest.mark.parametrize("name", [
    "yoy_monthly_growth_report", "month_over_month_growth_report", "top_stores_by_revenue_report", "approx_top_skus_report",
    "revenue_change_drivers_report", "promo_depth_response_report", "revenue_as_known_report",
])
def test_the_feed_is_read_once(spark, name):
    """Without adaptive execution the plan shows which shuffles are used again."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(reports, name)(spark, dataset("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("pos_sales.parquet") == 1


@pytest.mark.parametrize("name", [
    "gold_monthly_report", "seasonality_report", "revenue_anomalies_report", "answer_questions_report",
    "classify_intent_report", "scenario_impact_report", "top_skus_by_region_report",
    "rolling_store_revenue_report", "group_revenue_anomalies_report", "unanswered_questions_report",
])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(reports, name)(spark, dataset("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_near_unique_keys_are_dealt_out_before_they_are_counted(spark):
    plan = profile_volume(read_pos_sales(spark, dataset("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
