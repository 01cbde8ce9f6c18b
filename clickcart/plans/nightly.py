"""The nightly run: every standard shop report with default parameters, each written to its
own folder, resumable after a stop.

A report counts as done once its output has a finished version (``clickcart.sources.store``).
A rerun with the same run id skips finished reports and writes the others afresh, so nothing
is appended twice and a half-written report is never read.

Many reports start from the same few results, such as the orders of each session. These are kept
while the run lasts, and Spark reads them wherever a report's plan has the same steps.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.operators.sessions import orders_per_session
from clickcart.plans import growth, products, traffic, users
from clickcart.sources.store import current_version, write_version
from clickcart.sources.tables import ShopTables

STANDARD_REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "traffic_monthly": traffic.traffic_monthly,
    "traffic_by_campaign": traffic.traffic_by_campaign,
    "traffic_by_device": traffic.traffic_by_device,
    "traffic_by_channel": traffic.traffic_by_channel,
    "conversion_monthly": traffic.conversion_monthly,
    "page_first_seen": traffic.page_first_seen,
    "landing_page_test": traffic.landing_page_test,
    "landing_funnel": traffic.landing_funnel,
    "billing_page_test": traffic.billing_page_test,
    "billing_page_volume": traffic.billing_page_volume,
    "billing_test_lift": traffic.billing_test_lift,
    "sales_monthly": products.sales_monthly,
    "product_launch_trend": products.product_launch_trend,
    "product_pathing": products.product_pathing,
    "product_funnel": products.product_funnel,
    "cart_cross_sell_impact": products.cart_cross_sell_impact,
    "portfolio_expansion_impact": products.portfolio_expansion_impact,
    "refund_rates": products.refund_rates,
    "repeat_visit_histogram": users.repeat_visit_histogram,
    "time_to_return": users.time_to_return,
    "cohort_channel_mix": users.cohort_channel_mix,
    "repeat_channel_mix": users.repeat_channel_mix,
    "new_vs_repeat_value": users.new_vs_repeat_value,
    "volume_quarterly": growth.volume_quarterly,
    "efficiency_quarterly": growth.efficiency_quarterly,
    "channel_orders_quarterly": growth.channel_orders_quarterly,
    "channel_conversion_quarterly": growth.channel_conversion_quarterly,
    "product_revenue_margin": growth.product_revenue_margin,
    "catalog_clickthrough": growth.catalog_clickthrough,
    "cross_sell_matrix": growth.cross_sell_matrix,
}

#: What several of the standard reports start from: a row per session with orders, and a few totals.
SHARED_RESULTS: tuple[Callable[[ShopTables], DataFrame], ...] = (
    lambda t: orders_per_session(t.orders),
    traffic.traffic_monthly,
    traffic.page_first_seen,
    traffic.billing_page_test,
    traffic.billing_page_volume,
    growth.quarterly_totals,
)


def nightly_report_run(
    t: ShopTables,
    output_root: str,
    run_id: str,
    reports: dict[str, Callable[[ShopTables], DataFrame]] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write every report to ``<output_root>/<run_id>/<report>`` unless already done; return
    one row per report with the row count of its written result.

    Reports are independent Spark jobs, submitted from ``parallelism`` threads so that small
    reports share the cluster instead of running one after another.
    """
    reports = reports or STANDARD_REPORTS
    spark = t.sessions.sparkSession
    base = f"{output_root.rstrip('/')}/{run_id}"

    def run(name: str) -> str:
        root = f"{base}/{name}"
        done = current_version(spark, root)
        return done if done is not None else write_version(reports[name](t).coalesce(1), root)

    # Nothing is computed before a report needs it.
    shared = [result(t).persist(StorageLevel.DISK_ONLY) for result in SHARED_RESULTS]
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            written = dict(zip(reports, pool.map(run, list(reports))))
    finally:
        for result in shared:
            result.unpersist()
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)
