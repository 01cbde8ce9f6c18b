"""Run a report straight from a folder of shop tables.

Every function here takes a ``SparkSession`` and the folder holding the Parquet tables
(``<folder>/<table>.parquet``), and returns the report with its default parameters as a lazy
DataFrame. Call the functions in ``clickcart.plans`` directly to change parameters.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.plans import (
    approx,
    attribution,
    behaviour,
    breaks,
    experiments,
    facts,
    graph,
    growth,
    journeys,
    landing_tests,
    launches,
    models,
    nightly,
    products,
    quality,
    relational,
    sales,
    steps,
    traffic,
    users,
    visits,
)
from clickcart.sources import ingest
from clickcart.sources.schemas import TABLES
from clickcart.sources.tables import read_table, table_path
from clickcart.streaming import jobs as streams
from clickcart.sources.store import files_version, read_current, work_dir, write_version
from clickcart.sources.tables import ShopTables


def shop(spark: SparkSession, path: str) -> ShopTables:
    """The shop tables under ``path``, checked against their declared schemas."""
    return ShopTables.read(spark, path)


def _output_root(spark: SparkSession, path: str, job: str) -> str:
    """A folder for the outputs of ``job`` on the tables at ``path``, under the work folder."""
    digest = hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/clickcart/{job}/{digest}"


def _written(report: DataFrame, path: str, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """``report`` stored as a table of its own, which replaces that of an earlier run."""
    root = _output_root(report.sparkSession, path, job)
    write_version(report, root, partition_by)
    return read_current(report.sparkSession, root)


# Traffic and site performance


def traffic_monthly(spark: SparkSession, path: str) -> DataFrame:
    return _written(traffic.traffic_monthly(shop(spark, path)), path, "traffic_monthly")


def traffic_by_campaign(spark: SparkSession, path: str) -> DataFrame:
    return traffic.traffic_by_campaign(shop(spark, path))


def traffic_by_device(spark: SparkSession, path: str) -> DataFrame:
    return traffic.traffic_by_device(shop(spark, path))


def traffic_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return traffic.traffic_by_channel(shop(spark, path))


def conversion_monthly(spark: SparkSession, path: str) -> DataFrame:
    return traffic.conversion_monthly(shop(spark, path))


def page_first_seen(spark: SparkSession, path: str) -> DataFrame:
    return traffic.page_first_seen(shop(spark, path))


def landing_page_test(spark: SparkSession, path: str) -> DataFrame:
    return traffic.landing_page_test(shop(spark, path))


def landing_funnel(spark: SparkSession, path: str) -> DataFrame:
    return traffic.landing_funnel(shop(spark, path))


def billing_page_test(spark: SparkSession, path: str) -> DataFrame:
    return traffic.billing_page_test(shop(spark, path))


def billing_page_volume(spark: SparkSession, path: str) -> DataFrame:
    return traffic.billing_page_volume(shop(spark, path))


def billing_test_lift(spark: SparkSession, path: str) -> DataFrame:
    return traffic.billing_test_lift(shop(spark, path))


# Products


def sales_monthly(spark: SparkSession, path: str) -> DataFrame:
    return products.sales_monthly(shop(spark, path))


def product_launch_trend(spark: SparkSession, path: str) -> DataFrame:
    return products.product_launch_trend(shop(spark, path))


def product_pathing(spark: SparkSession, path: str) -> DataFrame:
    return products.product_pathing(shop(spark, path))


def product_funnel(spark: SparkSession, path: str) -> DataFrame:
    return products.product_funnel(shop(spark, path))


def cart_cross_sell_impact(spark: SparkSession, path: str) -> DataFrame:
    return products.cart_cross_sell_impact(shop(spark, path))


def portfolio_expansion_impact(spark: SparkSession, path: str) -> DataFrame:
    return products.portfolio_expansion_impact(shop(spark, path))


def refund_rates(spark: SparkSession, path: str) -> DataFrame:
    return products.refund_rates(shop(spark, path))


# Users


def repeat_visit_histogram(spark: SparkSession, path: str) -> DataFrame:
    return users.repeat_visit_histogram(shop(spark, path))


def time_to_return(spark: SparkSession, path: str) -> DataFrame:
    return users.time_to_return(shop(spark, path))


def cohort_channel_mix(spark: SparkSession, path: str) -> DataFrame:
    return users.cohort_channel_mix(shop(spark, path))


def repeat_channel_mix(spark: SparkSession, path: str) -> DataFrame:
    return users.repeat_channel_mix(shop(spark, path))


def new_vs_repeat_value(spark: SparkSession, path: str) -> DataFrame:
    return users.new_vs_repeat_value(shop(spark, path))


# Growth


def volume_quarterly(spark: SparkSession, path: str) -> DataFrame:
    return growth.volume_quarterly(shop(spark, path))


def efficiency_quarterly(spark: SparkSession, path: str) -> DataFrame:
    return growth.efficiency_quarterly(shop(spark, path))


def channel_orders_quarterly(spark: SparkSession, path: str) -> DataFrame:
    return growth.channel_orders_quarterly(shop(spark, path))


def channel_conversion_quarterly(spark: SparkSession, path: str) -> DataFrame:
    return growth.channel_conversion_quarterly(shop(spark, path))


def product_revenue_margin(spark: SparkSession, path: str) -> DataFrame:
    return growth.product_revenue_margin(shop(spark, path))


def catalog_clickthrough(spark: SparkSession, path: str) -> DataFrame:
    return growth.catalog_clickthrough(shop(spark, path))


def cross_sell_matrix(spark: SparkSession, path: str) -> DataFrame:
    return growth.cross_sell_matrix(shop(spark, path))


# Fact tables


def session_orders(spark: SparkSession, path: str) -> DataFrame:
    return _written(facts.session_order_facts(shop(spark, path)), path, "session_orders")


def session_channels(spark: SparkSession, path: str) -> DataFrame:
    return facts.session_channels(shop(spark, path))


def session_landing_pages(spark: SparkSession, path: str) -> DataFrame:
    return facts.session_landing_pages(shop(spark, path))


def session_page_flags(spark: SparkSession, path: str) -> DataFrame:
    return facts.session_page_flags(shop(spark, path))


def item_refunds(spark: SparkSession, path: str) -> DataFrame:
    return facts.item_refunds(shop(spark, path))


def cross_sell_pairs(spark: SparkSession, path: str) -> DataFrame:
    return facts.cross_sell_pairs(shop(spark, path))


def user_first_return(spark: SparkSession, path: str) -> DataFrame:
    return facts.user_first_return(shop(spark, path))


def user_repeat_counts(spark: SparkSession, path: str) -> DataFrame:
    return facts.user_repeat_counts(shop(spark, path))


def cohort_sessions(spark: SparkSession, path: str) -> DataFrame:
    return facts.cohort_sessions(shop(spark, path))


def anchor_clickthrough(spark: SparkSession, path: str) -> DataFrame:
    return facts.anchor_clickthrough(shop(spark, path))


# Site behaviour


def bounce_rate_by_landing_page(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.bounce_rate_by_landing_page(shop(spark, path))


def landing_page_weekly_trend(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.landing_page_weekly_trend(shop(spark, path))


def conversion_by_hour_weekday(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.conversion_by_hour_weekday(shop(spark, path))


def session_depth_distribution(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.session_depth_distribution(shop(spark, path))


def exit_pages(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.exit_pages(shop(spark, path))


def page_transitions(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.page_transitions(shop(spark, path))


def funnel_by_device_channel(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.funnel_by_device_channel(shop(spark, path))


def cart_abandonment_monthly(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.cart_abandonment_monthly(shop(spark, path))


def session_duration_stats(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.session_duration_stats(shop(spark, path))


def new_vs_repeat_monthly(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.new_vs_repeat_monthly(shop(spark, path))


def daily_kpis_rolling(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.daily_kpis_rolling(shop(spark, path))


def top_pages_monthly(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.top_pages_monthly(shop(spark, path))


def device_conversion_monthly(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.device_conversion_monthly(shop(spark, path))


def channel_mix_monthly(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.channel_mix_monthly(shop(spark, path))


# Orders, refunds and customer value


def refund_latency(spark: SparkSession, path: str) -> DataFrame:
    return sales.refund_latency(shop(spark, path))


def margin_by_channel_month(spark: SparkSession, path: str) -> DataFrame:
    return sales.margin_by_channel_month(shop(spark, path))


def cross_sell_attach_monthly(spark: SparkSession, path: str) -> DataFrame:
    return sales.cross_sell_attach_monthly(shop(spark, path))


def refund_amounts_by_product_month(spark: SparkSession, path: str) -> DataFrame:
    return sales.refund_amounts_by_product_month(shop(spark, path))


def product_sales_share_monthly(spark: SparkSession, path: str) -> DataFrame:
    return sales.product_sales_share_monthly(shop(spark, path))


def user_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return sales.user_lifetime_value(shop(spark, path))


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    return sales.repeat_purchase_rate(shop(spark, path))


def acquisition_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return sales.acquisition_cohort_retention(shop(spark, path))


def product_pair_affinity(spark: SparkSession, path: str) -> DataFrame:
    return sales.product_pair_affinity(shop(spark, path))


# Data quality


def referential_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.referential_integrity_report(shop(spark, path))


def order_totals_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return quality.order_totals_reconciliation(shop(spark, path))


def crawler_sessions(spark: SparkSession, path: str) -> DataFrame:
    return quality.crawler_sessions(shop(spark, path))


def url_variant_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.url_variant_audit(shop(spark, path))


# Attribution


def first_touch_attribution(spark: SparkSession, path: str) -> DataFrame:
    return attribution.first_touch_attribution(shop(spark, path))


def last_touch_attribution(spark: SparkSession, path: str) -> DataFrame:
    return attribution.last_touch_attribution(shop(spark, path))


def linear_attribution(spark: SparkSession, path: str) -> DataFrame:
    return attribution.linear_attribution(shop(spark, path))


def markov_channel_attribution(spark: SparkSession, path: str) -> DataFrame:
    return attribution.markov_channel_attribution(shop(spark, path))


# Page tests


def landing_test_significance(spark: SparkSession, path: str) -> DataFrame:
    return experiments.landing_test_significance(shop(spark, path))


def billing_test_significance(spark: SparkSession, path: str) -> DataFrame:
    return experiments.billing_test_significance(shop(spark, path))


def bootstrap_test_interval(spark: SparkSession, path: str) -> DataFrame:
    return experiments.bootstrap_test_interval(shop(spark, path))


# Approximate and sampled views


def approx_daily_users(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_daily_users(shop(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_order_value_quantiles(shop(spark, path))


def approx_top_pages(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_pages(shop(spark, path))


def sampled_sessions_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return approx.sampled_sessions_by_channel(shop(spark, path))


# Intermediate steps


def classify_channel(spark: SparkSession, path: str) -> DataFrame:
    return steps.classify_channel(shop(spark, path))


def label_period(spark: SparkSession, path: str) -> DataFrame:
    return steps.label_period(shop(spark, path))


def first_pageview(spark: SparkSession, path: str) -> DataFrame:
    return steps.first_pageview(shop(spark, path))


def landing_page(spark: SparkSession, path: str) -> DataFrame:
    return steps.landing_page(shop(spark, path))


def landing_orders(spark: SparkSession, path: str) -> DataFrame:
    return steps.landing_orders(shop(spark, path))


def page_flags(spark: SparkSession, path: str) -> DataFrame:
    return steps.page_flags(shop(spark, path))


def funnel_rates(spark: SparkSession, path: str) -> DataFrame:
    return steps.funnel_rates(shop(spark, path))


def page_hits(spark: SparkSession, path: str) -> DataFrame:
    return steps.page_hits(shop(spark, path))


def clickthrough(spark: SparkSession, path: str) -> DataFrame:
    return steps.clickthrough(shop(spark, path))


def first_return(spark: SparkSession, path: str) -> DataFrame:
    return steps.first_return(shop(spark, path))


# Relational building blocks


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan_table(shop(spark, path))


def stage_result(spark: SparkSession, path: str) -> DataFrame:
    return relational.stage_result(shop(spark, path))


def drop_staged_result(spark: SparkSession, path: str) -> DataFrame:
    return relational.drop_staged_result(shop(spark, path))


def derived_table(spark: SparkSession, path: str) -> DataFrame:
    return relational.derived_table(shop(spark, path))


def project_alias(spark: SparkSession, path: str) -> DataFrame:
    return relational.project_alias(shop(spark, path))


def filter_compare(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_compare(shop(spark, path))


def filter_between(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_between(shop(spark, path))


def filter_in(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_in(shop(spark, path))


def filter_null(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_null(shop(spark, path))


def case_when(spark: SparkSession, path: str) -> DataFrame:
    return relational.case_when(shop(spark, path))


def join_inner(spark: SparkSession, path: str) -> DataFrame:
    return relational.join_inner(shop(spark, path))


def join_left(spark: SparkSession, path: str) -> DataFrame:
    return relational.join_left(shop(spark, path))


def join_left_filtered(spark: SparkSession, path: str) -> DataFrame:
    return relational.join_left_filtered(shop(spark, path))


def join_later_rows(spark: SparkSession, path: str) -> DataFrame:
    return relational.join_later_rows(shop(spark, path))


def group_by(spark: SparkSession, path: str) -> DataFrame:
    return relational.group_by(shop(spark, path))


def agg_global(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_global(shop(spark, path))


def agg_count(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_count(shop(spark, path))


def agg_count_distinct(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_count_distinct(shop(spark, path))


def agg_conditional_count(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_conditional_count(shop(spark, path))


def agg_sum(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_sum(shop(spark, path))


def agg_conditional_sum(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_conditional_sum(shop(spark, path))


def agg_avg(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_avg(shop(spark, path))


def agg_min_max(spark: SparkSession, path: str) -> DataFrame:
    return relational.agg_min_max(shop(spark, path))


def having(spark: SparkSession, path: str) -> DataFrame:
    return relational.having(shop(spark, path))


def order_by(spark: SparkSession, path: str) -> DataFrame:
    return relational.order_by(shop(spark, path))


def date_parts(spark: SparkSession, path: str) -> DataFrame:
    return relational.date_parts(shop(spark, path))


def date_diff(spark: SparkSession, path: str) -> DataFrame:
    return relational.date_diff(shop(spark, path))


def date_literal_compare(spark: SparkSession, path: str) -> DataFrame:
    return relational.date_literal_compare(shop(spark, path))


def arithmetic_ratio(spark: SparkSession, path: str) -> DataFrame:
    return relational.arithmetic_ratio(shop(spark, path))


def round_half_up(spark: SparkSession, path: str) -> DataFrame:
    return relational.round_half_up(shop(spark, path))


# Ingest and scheduled runs; outputs go under the session's shared work folder.


def load_website_sessions(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_table(spark, path, "website_sessions", _output_root(spark, path, "ingest"))


def load_website_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_table(spark, path, "website_pageviews", _output_root(spark, path, "ingest"))


def load_shop_orders(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_table(spark, path, "shop_orders", _output_root(spark, path, "ingest"))


def load_order_items(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_table(spark, path, "order_items", _output_root(spark, path, "ingest"))


def load_order_item_refunds(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_table(spark, path, "order_item_refunds", _output_root(spark, path, "ingest"))


def load_products(spark: SparkSession, path: str) -> DataFrame:
    return ingest.load_products(spark, path, _output_root(spark, path, "ingest"))


def nightly_report_run(spark: SparkSession, path: str) -> DataFrame:
    """All standard reports. A stopped run is resumed as long as its input files are the same;
    once they have changed, every report is written anew."""
    run_id = files_version(spark, [table_path(path, name) for name in TABLES])
    return nightly.nightly_report_run(shop(spark, path), _output_root(spark, path, "nightly"), run_id)


# Streaming jobs: each drains the table's files as a stream into its own output folder and
# returns the result; a rerun resumes from the checkpoint.


def _stream_dirs(spark: SparkSession, path: str, job: str) -> tuple[str, str]:
    root = _output_root(spark, path, f"streams/{job}")
    return f"{root}/output", f"{root}/checkpoint"


def stream_pageview_dedup(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "pageview_dedup")
    return streams.stream_pageview_dedup(spark, table_path(path, "website_pageviews"), out, ck)


def stream_sessions_hourly(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "sessions_hourly")
    return streams.stream_sessions_hourly(spark, table_path(path, "website_sessions"), out, ck)


def stream_orders_revenue_hourly(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "orders_revenue_hourly")
    return streams.stream_orders_revenue_hourly(spark, table_path(path, "shop_orders"), out, ck)


def stream_session_order_join(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "session_order_join")
    return streams.stream_session_order_join(
        spark, table_path(path, "website_sessions"), table_path(path, "shop_orders"), out, ck
    )


def stream_funnel_daily(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "funnel_daily")
    return streams.stream_funnel_daily(spark, table_path(path, "website_pageviews"), out, ck)


def stream_refund_alerts(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "refund_alerts")
    items = read_table(spark, path, "order_items")
    return streams.stream_refund_alerts(spark, table_path(path, "order_item_refunds"), items, out, ck)


def stream_crawler_alerts(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "crawler_alerts")
    return streams.stream_crawler_alerts(spark, table_path(path, "website_pageviews"), out, ck)


def stream_active_sessions(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, path, "active_sessions")
    return streams.stream_active_sessions(spark, table_path(path, "website_pageviews"), out, ck)


# Follow-ups of tests, launches and rules


def landing_page_test_by_device(spark: SparkSession, path: str) -> DataFrame:
    return traffic.landing_page_test_by_device(shop(spark, path))


def landing_test_revenue_impact(spark: SparkSession, path: str) -> DataFrame:
    return traffic.landing_test_revenue_impact(shop(spark, path))


def billing_test_by_source(spark: SparkSession, path: str) -> DataFrame:
    return traffic.billing_test_by_source(shop(spark, path))


def channel_report_by_rules(spark: SparkSession, path: str) -> DataFrame:
    return growth.channel_report_by_rules(shop(spark, path))


def product_refund_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return products.product_refund_cohorts(shop(spark, path))


def session_path_top_sequences(spark: SparkSession, path: str) -> DataFrame:
    return behaviour.session_path_top_sequences(shop(spark, path))


# Visit tables


def build_visit_mart(spark: SparkSession, path: str) -> DataFrame:
    """The wide visit table, stored by day. Rows are dealt by day; adaptive execution splits a
    day that is too large for one task."""
    mart = visits.visit_mart(shop(spark, path)).withColumn("day", F.to_date("created_at")).hint("rebalance", "day")
    return _written(mart, path, "visit_mart", ["day"]).drop("day")


def sessionize_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return visits.sessionize_pageviews(shop(spark, path))


def expire_visitor_data(spark: SparkSession, path: str) -> DataFrame:
    """Write sessions, pageviews and orders without visitors not seen since the cutoff; count them."""
    tables = shop(spark, path)
    expired = _written(visits.expired_users(tables), path, "expired_users")
    cleaned = {
        name: _written(rows, path, f"unexpired_{name}") for name, rows in visits.without_users(tables, expired).items()
    }
    return visits.removal_report(tables, cleaned, expired)


# Models


def conversion_propensity_model(spark: SparkSession, path: str) -> DataFrame:
    return models.conversion_propensity_model(shop(spark, path))


def refund_risk_model(spark: SparkSession, path: str) -> DataFrame:
    return models.refund_risk_model(shop(spark, path))


def repeat_visit_model(spark: SparkSession, path: str) -> DataFrame:
    return models.repeat_visit_model(shop(spark, path))


def daily_sessions_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.daily_sessions_forecast(shop(spark, path))


def user_value_segments(spark: SparkSession, path: str) -> DataFrame:
    return models.user_value_segments(shop(spark, path))


# Page graph


def page_graph_rank(spark: SparkSession, path: str) -> DataFrame:
    return graph.page_graph_rank(shop(spark, path))


# Journeys, tests in progress and launches


def ordered_checkout_funnel(spark: SparkSession, path: str) -> DataFrame:
    return journeys.ordered_checkout_funnel(shop(spark, path))


def return_survival_curve(spark: SparkSession, path: str) -> DataFrame:
    return journeys.return_survival_curve(shop(spark, path))


def page_test_early_stop(spark: SparkSession, path: str) -> DataFrame:
    return experiments.page_test_early_stop(shop(spark, path))


def launch_causal_impact(spark: SparkSession, path: str) -> DataFrame:
    return launches.launch_causal_impact(shop(spark, path))


def find_landing_tests(spark: SparkSession, path: str) -> DataFrame:
    return landing_tests.find_landing_tests(shop(spark, path))


# Growth and its breaks


def revenue_growth_drivers(spark: SparkSession, path: str) -> DataFrame:
    return growth.revenue_growth_drivers(shop(spark, path))


def traffic_breaks(spark: SparkSession, path: str) -> DataFrame:
    return breaks.traffic_breaks(shop(spark, path))
