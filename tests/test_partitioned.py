"""Reports over tables stored in ``day=YYYY-MM-DD`` folders: the same answers as over the flat
files, and time windows reach the partition filter so only the window's days are read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickcart.plans import growth, products, traffic, users
from clickcart.sources.schemas import TABLES
from clickcart.sources.tables import ShopTables

from .compare import assert_same_rows, spark_rows

REPORTS = {
    "traffic_monthly": traffic.traffic_monthly,
    "landing_page_test": traffic.landing_page_test,
    "billing_page_test": traffic.billing_page_test,
    "sales_monthly": products.sales_monthly,
    "product_pathing": products.product_pathing,
    "cart_cross_sell_impact": products.cart_cross_sell_impact,
    "refund_rates": products.refund_rates,
    "repeat_visit_histogram": users.repeat_visit_histogram,
    "cohort_channel_mix": users.cohort_channel_mix,
    "cross_sell_matrix": growth.cross_sell_matrix,
    "volume_quarterly": growth.volume_quarterly,
}


@pytest.fixture(scope="module")
def partitioned(spark, data_root, tmp_path_factory) -> str:
    """A copy of the odd tables, each but ``products`` partitioned by the date of created_at."""
    src = os.path.join(data_root, "odd")
    dst = str(tmp_path_factory.mktemp("by-day"))
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        out = os.path.join(dst, f"{name}.parquet")
        if name == "products":
            df.write.parquet(out)
        else:
            df.withColumn("day", F.to_date("created_at")).write.partitionBy("day").parquet(out)
    return dst


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_partitioned_tables_give_the_same_answers(spark, data_root, partitioned, name):
    flat = spark_rows(REPORTS[name](ShopTables.read(spark, os.path.join(data_root, "odd"))))
    by_day = spark_rows(REPORTS[name](ShopTables.read(spark, partitioned)))
    assert flat[1]
    assert_same_rows(by_day[0], by_day[1], flat[0], flat[1])


def test_a_time_window_prunes_day_partitions(spark, partitioned):
    plan = traffic.traffic_monthly(ShopTables.read(spark, partitioned))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "website_sessions" in line and "PartitionFilters" in line]
    assert scans and all("day#" in line.split("PartitionFilters: [")[1].split("]")[0] for line in scans)
