"""Properties that hold whatever the data: answers do not depend on how Spark partitions the
work, a cohort's sessions are part of all sessions, and per-product columns add up to totals."""

from __future__ import annotations

import math

import pytest

from clickcart import jobs
from clickcart.plans import growth, users
from clickcart.sources.tables import ShopTables

from .compare import assert_same_rows, spark_rows

REPORTS = [
    "traffic_monthly",
    "landing_funnel",
    "page_transitions",
    "time_to_return",
    "last_touch_attribution",
    "cross_sell_matrix",
    "session_landing_pages",
    "user_first_return",
]


@pytest.mark.parametrize("name", REPORTS)
def test_answers_do_not_depend_on_partitioning(spark, data_root, name):
    folder = f"{data_root}/odd"
    answers = []
    saved = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"]}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for partitions in ["1", "3", "16"]:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            answers.append(spark_rows(getattr(jobs, name)(spark, folder)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    (cols, first), *rest = answers
    assert first
    for other_cols, other in rest:
        assert_same_rows(other_cols, other, cols, first)


def test_cohort_sessions_never_exceed_all_sessions_of_the_window(spark, sf_mid):
    t = ShopTables.read(spark, sf_mid)
    cohort = {r[0]: (r[1], r[2]) for r in users.cohort_channel_mix(t).collect()}
    every = {r[0]: (r[1], r[2]) for r in users.repeat_channel_mix(t).collect()}
    assert cohort
    for channel, (new, repeat) in cohort.items():
        assert new <= every[channel][0] and repeat <= every[channel][1]


def test_product_columns_add_up_to_the_totals_when_all_products_are_listed(spark, sf_mid):
    t = ShopTables.read(spark, sf_mid)
    listed = [r.product_id for r in t.products.select("product_id").distinct().collect()]
    rows = growth.product_revenue_margin(t, products=listed).collect()
    assert rows
    for r in rows:
        d = r.asDict()
        revenue = sum(d[f"revenue_product{n}"] or 0 for n in listed)
        margin = sum(d[f"margin_product{n}"] or 0 for n in listed)
        assert math.isclose(float(revenue), float(d["total_revenue"]), abs_tol=0.005)
        assert math.isclose(float(margin), float(d["total_margin"]), abs_tol=0.005)
