"""Physical plans of the standard reports: no Python in the hot path, no Cartesian product,
filters and column pruning reach the Parquet scan, and session-level reports need no Expand."""

from __future__ import annotations

import pytest

from clickcart.plans.nightly import STANDARD_REPORTS
from clickcart.sources.tables import ShopTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(STANDARD_REPORTS))
def test_report_plan_is_jvm_only_and_pairs_free(spark, sf_small, name):
    plan = plan_text(STANDARD_REPORTS[name](ShopTables.read(spark, sf_small)))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


@pytest.mark.parametrize("name", ["traffic_monthly", "traffic_by_channel", "volume_quarterly", "new_vs_repeat_value"])
def test_session_reports_need_no_expand(spark, sf_small, name):
    assert "Expand" not in plan_text(STANDARD_REPORTS[name](ShopTables.read(spark, sf_small)))


def test_clickthrough_reads_pageviews_twice(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    try:
        plan = plan_text(STANDARD_REPORTS["catalog_clickthrough"](ShopTables.read(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("website_pageviews.parquet") == 2


def test_returns_shuffle_only_visits_that_matter(spark, sf_small):
    plan = plan_text(STANDARD_REPORTS["time_to_return"](ShopTables.read(spark, sf_small)))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("created_at" in line.split("DataFilters: [")[1].split("Format:")[0] for line in scans)


def test_time_filter_and_pruning_reach_the_scan(spark, sf_small):
    df = STANDARD_REPORTS["traffic_monthly"](ShopTables.read(spark, sf_small))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(created_at" in text and "EqualTo(utm_source,gsearch)" in text
    assert "utm_campaign" not in text.split("ReadSchema: struct<")[1].split(">")[0]
