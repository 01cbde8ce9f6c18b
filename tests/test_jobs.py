"""Ingest, scheduled runs, streaming jobs and approximate views."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from clickcart import jobs
from clickcart.plans import nightly
from clickcart.sources import ingest, schemas
from clickcart.sources.store import files_version, versions
from clickcart.sources.tables import ShopTables, read_table
from clickcart.streaming.jobs import window_start


def _duck(sql: str):
    return duckdb.connect().execute(sql).fetchall()


def test_schema_mismatch_fails_before_any_work(spark, sf_small, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    spark.read.parquet(os.path.join(sf_small, "website_sessions.parquet")).withColumn(
        "is_repeat_session", F.col("is_repeat_session").cast("long")
    ).write.parquet(os.path.join(bad, "website_sessions.parquet"))
    with pytest.raises(schemas.SchemaMismatch):
        ingest.ingest_table(spark, bad, "website_sessions", os.path.join(scratch_dir, "out"))


def test_invalid_and_conflicting_rows_are_quarantined(spark, scratch_dir):
    # Made-up order rows: a valid one with a copy, a negative price, two rows disagreeing on id 3,
    # and a valid row that contradicts an invalid one on id 4.
    rows = [
        (1, "2014-01-01 10:00:00", 10, 5, 1, 1, "10.00", "4.00"),
        (1, "2014-01-01 10:00:00", 10, 5, 1, 1, "10.00", "4.00"),
        (2, "2014-01-01 11:00:00", 11, 5, 1, 1, "-1.00", "4.00"),
        (3, "2014-01-01 12:00:00", 12, 6, 1, 1, "10.00", "4.00"),
        (3, "2014-01-01 12:00:00", 12, 6, 1, 2, "20.00", "8.00"),
        (4, "2014-01-01 13:00:00", 13, 7, 1, 1, "10.00", "4.00"),
        (4, "2014-01-01 13:00:00", 13, 7, 1, 1, "-10.00", "4.00"),
    ]
    df = spark.createDataFrame(rows, "order_id long, created_at string, website_session_id long, user_id long, "
                               "primary_product_id int, items_purchased int, price_usd string, cogs_usd string")
    df = df.select(
        "order_id",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        "website_session_id",
        "user_id",
        "primary_product_id",
        "items_purchased",
        F.col("price_usd").cast("decimal(12,2)").alias("price_usd"),
        F.col("cogs_usd").cast("decimal(12,2)").alias("cogs_usd"),
    )
    src = os.path.join(scratch_dir, "src")
    df.write.parquet(os.path.join(src, "shop_orders.parquet"))
    out = os.path.join(scratch_dir, "out")
    clean = ingest.ingest_table(spark, src, "shop_orders", out)
    assert [r.order_id for r in clean.collect()] == [1]
    reasons = sorted((r.order_id, r.reason) for r in spark.read.parquet(f"{out}/shop_orders_quarantine/v000001").collect())
    assert reasons == [(2, "negative_price_usd"), *[(n, "conflicting_rows") for n in (3, 3, 4, 4)]]
    again = ingest.ingest_table(spark, src, "shop_orders", out)
    assert [r.order_id for r in again.collect()] == [1]
    assert versions(spark, f"{out}/shop_orders") == [1, 2]


def test_nightly_run_resumes_without_rewriting_finished_reports(spark, sf_small, scratch_dir):
    t = ShopTables.read(spark, sf_small)
    few = {k: nightly.STANDARD_REPORTS[k] for k in ["traffic_monthly", "sales_monthly", "refund_rates"]}
    first = {r.report: r.row_count for r in nightly.nightly_report_run(t, scratch_dir, "night", dict(list(few.items())[:1])).collect()}
    second = {r.report: r.row_count for r in nightly.nightly_report_run(t, scratch_dir, "night", few).collect()}
    assert second["traffic_monthly"] == first["traffic_monthly"]
    assert versions(spark, f"{scratch_dir}/night/traffic_monthly") == [1]
    assert second["sales_monthly"] == nightly.STANDARD_REPORTS["sales_monthly"](t).count()


def test_reports_of_a_nightly_run_share_what_they_start_from(spark, sf_small, scratch_dir):
    t = ShopTables.read(spark, sf_small)
    names = ["conversion_monthly", "billing_test_lift", "efficiency_quarterly", "new_vs_repeat_value"]
    plans = {}

    def planned(name):
        def report(tables):
            df = nightly.STANDARD_REPORTS[name](tables)
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return df

        return report

    nightly.nightly_report_run(t, scratch_dir, "night", {name: planned(name) for name in names})
    assert [name for name in names if "InMemoryRelation" not in plans[name]] == []
    after = nightly.STANDARD_REPORTS["conversion_monthly"](t)._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation" not in after


def test_input_files_have_a_version_that_changes_with_them(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders")
    spark.range(3).write.parquet(folder)
    first = files_version(spark, [folder])
    assert files_version(spark, [folder]) == first
    spark.range(1).write.mode("append").parquet(folder)
    assert files_version(spark, [folder]) != first


def test_hours_of_zoneless_times_ignore_the_session_zone(spark):
    # 02:30 does not exist on that day in New York.
    times = spark.sql("SELECT TIMESTAMP_NTZ'2014-03-09 02:30:59' AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = times.select(window_start("t", 60).alias("hour"))
        assert hours.dtypes == [("hour", "timestamp_ntz")]
        assert hours.first()["hour"] == dt.datetime(2014, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streams_equal_their_batch_answers(spark, sf_small):
    folder = sf_small
    hourly = {(r.hour_start, r.utm_source): r.sessions for r in jobs.stream_sessions_hourly(spark, folder).collect()}
    want = _duck(
        f"SELECT date_trunc('hour', created_at), utm_source, COUNT(DISTINCT website_session_id) "
        f"FROM '{folder}/website_sessions.parquet' GROUP BY 1, 2"
    )
    assert hourly == {(h, s): n for h, s, n in want}
    dedup = jobs.stream_pageview_dedup(spark, folder)
    n = _duck(f"SELECT COUNT(DISTINCT website_pageview_id) FROM '{folder}/website_pageviews.parquet'")[0][0]
    assert dedup.count() == n == dedup.select("website_pageview_id").distinct().count()
    joined = jobs.stream_session_order_join(spark, folder)
    want_join = _duck(
        f"SELECT COUNT(DISTINCT o.order_id) FROM '{folder}/shop_orders.parquet' o "
        f"JOIN '{folder}/website_sessions.parquet' s USING (website_session_id)"
    )[0][0]
    assert joined.count() == want_join
