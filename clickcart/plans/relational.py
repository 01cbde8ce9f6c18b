"""The relational building blocks the shop analyses are written in, each shown on the shop
tables: scans, staged results, filters, joins, aggregates, sorts and scalar functions.

Every query reads whole tables, so each doubles as a small check that the DataFrame form of a
building block behaves as the analyses expect (NULL handling, inclusive ends, rounding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import between, exact_ratio, month, quarter, ts, year
from clickcart.functions.shop import visit_channel
from clickcart.operators.sessions import SID
from clickcart.sources.tables import ShopTables, dedupe

PVID = "website_pageview_id"


def scan_table(t: ShopTables) -> DataFrame:
    """The whole sessions table, as stored."""
    return t.sessions


def _first_pageviews_stage(t: ShopTables, name: str) -> DataFrame:
    first = t.pageviews.groupBy(SID).agg(F.min(PVID).alias("first_pageview"))
    first.createOrReplaceTempView(name)
    return first.sparkSession.table(name)


def stage_result(t: ShopTables, name: str = "first_pageviews") -> DataFrame:
    """Stage the first pageview of every session under a temporary view name and read it back."""
    return _first_pageviews_stage(t, name)


def drop_staged_result(t: ShopTables, name: str = "first_pageviews") -> DataFrame:
    """Drop a staged view (if present) and build it again; rerunning gives the same table."""
    t.pageviews.sparkSession.catalog.dropTempView(name)
    return _first_pageviews_stage(t, name)


def derived_table(t: ShopTables) -> DataFrame:
    """A query over a derived table: sessions per number of distinct pages seen."""
    per_session = t.pageviews.groupBy(SID).agg(F.count_distinct("pageview_url").alias("pages_seen")).alias("d")
    return per_session.groupBy("pages_seen").agg(F.count(F.lit(1)).alias("sessions"))


def project_alias(t: ShopTables) -> DataFrame:
    """Projected and renamed columns of every order."""
    return dedupe(t.orders, "order_id").select(
        F.col("order_id").alias("order"),
        F.col("created_at").alias("ordered_at"),
        (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )


def filter_compare(t: ShopTables) -> DataFrame:
    """Sessions of paid nonbrand search after 2012-04-12 and before 2012-11-27, or of any source
    other than gsearch (three-valued logic: NULL sources are not 'other than gsearch')."""
    window = (F.col("created_at") > ts("2012-04-12")) & (F.col("created_at") < ts("2012-11-27"))
    cond = ((F.col("utm_campaign") == "nonbrand") & window) | (F.col("utm_source") != "gsearch")
    return dedupe(t.sessions.where(cond), SID)


def filter_between(t: ShopTables) -> DataFrame:
    """Pageviews between 2012-10-27 and 2012-11-27, both midnights included."""
    return dedupe(t.pageviews.where(between("created_at", "2012-10-27", "2012-11-27", "both")), PVID)


def filter_in(t: ShopTables) -> DataFrame:
    """Pageviews of either billing page."""
    return dedupe(t.pageviews.where(F.col("pageview_url").isin([shop.BILLING, shop.BILLING_2])), PVID)


def filter_null(t: ShopTables) -> DataFrame:
    """Unpaid sessions that came from some referring site (organic traffic)."""
    return dedupe(t.sessions.where(F.col("utm_source").isNull() & F.col("http_referer").isNotNull()), SID)


def case_when(t: ShopTables) -> DataFrame:
    """Every distinct session with its visit channel, 'other' when no rule matches."""
    return dedupe(t.sessions, SID).select(SID, visit_channel("other").alias("channel_group"))


def join_inner(t: ShopTables) -> DataFrame:
    """Orders with the device of the session that placed them; orders of unknown sessions drop."""
    s = dedupe(t.sessions, SID).select(SID, "device_type")
    return dedupe(t.orders, "order_id").select("order_id", SID, "price_usd").join(s, SID, "inner")


def join_left(t: ShopTables) -> DataFrame:
    """Every distinct session with each of its orders, or once with a NULL order."""
    o = dedupe(t.orders, "order_id").select(SID, "order_id")
    return dedupe(t.sessions, SID).select(SID, "created_at").join(o, SID, "left")


def join_left_filtered(t: ShopTables) -> DataFrame:
    """Every distinct order with its add-on items only; orders without add-ons keep one row."""
    addons = dedupe(t.items.where(F.col("is_primary_item") == 0), "order_item_id").select(
        "order_id", F.col("product_id").alias("addon_product_id")
    )
    return dedupe(t.orders, "order_id").select("order_id", "primary_product_id").join(addons, "order_id", "left")


def join_later_rows(t: ShopTables) -> DataFrame:
    """Per cart pageview, whether the session has any later pageview (by id).

    A later pageview exists when the session's highest id is higher, so no row is joined to all
    later rows, and nothing is sorted.
    """
    carts = dedupe(t.pageviews.where(F.col("pageview_url") == shop.CART), PVID).select(PVID, SID)
    last = t.pageviews.groupBy(SID).agg(F.max(PVID).alias("_last"))
    return carts.join(last, SID).select(PVID, SID, (F.col("_last") > F.col(PVID)).cast("int").alias("has_later_pageview"))


def group_by(t: ShopTables) -> DataFrame:
    """Sessions per month and device type."""
    return (
        dedupe(t.sessions, SID)
        .groupBy(year().alias("year"), month().alias("month"), "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def agg_global(t: ShopTables) -> DataFrame:
    """One row over all orders: count, first and last order time (one row even when empty)."""
    o = dedupe(t.orders, "order_id")
    return o.agg(F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def agg_count(t: ShopTables) -> DataFrame:
    """Pageview rows and non-NULL urls per month; COUNT(column) skips NULLs."""
    return t.pageviews.groupBy(year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("pageview_url").alias("urls")
    )


def agg_count_distinct(t: ShopTables) -> DataFrame:
    """Exact distinct sessions and users per month."""
    return t.sessions.groupBy(year().alias("year"), month().alias("month")).agg(
        F.count_distinct(SID).alias("sessions"), F.count_distinct("user_id").alias("users")
    )


def agg_conditional_count(t: ShopTables) -> DataFrame:
    """Monthly sessions per device as a hand-written pivot; an empty cell is 0."""
    s = dedupe(t.sessions, SID)
    return s.groupBy(year().alias("year"), month().alias("month")).agg(
        *[F.count_if(F.col("device_type") == d).alias(f"{d}_sessions") for d in ("desktop", "mobile", "tablet")]
    )


def agg_sum(t: ShopTables) -> DataFrame:
    """Monthly order revenue and cost."""
    o = dedupe(t.orders, "order_id")
    return o.groupBy(year().alias("year"), month().alias("month")).agg(
        F.sum("price_usd").alias("revenue"), F.sum("cogs_usd").alias("cogs")
    )


def agg_conditional_sum(t: ShopTables) -> DataFrame:
    """Monthly item revenue per product as conditional sums; an empty cell is NULL."""
    i = dedupe(t.items, "order_item_id")
    return i.groupBy(year().alias("year"), month().alias("month")).agg(
        *[F.sum(F.when(F.col("product_id") == p, F.col("price_usd"))).alias(f"revenue_product{p}") for p in shop.PRODUCT_IDS]
    )


def agg_avg(t: ShopTables) -> DataFrame:
    """Monthly mean order value and items per order."""
    o = dedupe(t.orders, "order_id")
    return o.groupBy(year().alias("year"), month().alias("month")).agg(
        F.avg(F.col("price_usd").cast("double")).alias("average_order_value"), F.avg("items_purchased").alias("items_per_order")
    )


def agg_min_max(t: ShopTables) -> DataFrame:
    """Per url: lowest and highest pageview id and first and last load time."""
    return t.pageviews.groupBy("pageview_url").agg(
        F.min(PVID).alias("first_id"),
        F.max(PVID).alias("last_id"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def having(t: ShopTables) -> DataFrame:
    """Users with two or more distinct sessions."""
    s = t.sessions.where(F.col("user_id").isNotNull())
    return s.groupBy("user_id").agg(F.count_distinct(SID).alias("sessions")).where(F.col("sessions") >= 2)


def order_by(t: ShopTables) -> DataFrame:
    """Monthly orders sorted by period."""
    o = dedupe(t.orders, "order_id")
    return (
        o.groupBy(year().alias("year"), month().alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("year", "month")
    )


def date_parts(t: ShopTables) -> DataFrame:
    """Sessions per year, quarter and month."""
    s = dedupe(t.sessions, SID)
    return s.groupBy(year().alias("year"), quarter().alias("quarter"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def date_diff(t: ShopTables) -> DataFrame:
    """Calendar days from each sale to each of its refunds."""
    i = dedupe(t.items, "order_item_id").select("order_item_id", F.col("created_at").alias("sold_at"))
    r = dedupe(t.refunds, "order_item_refund_id").select("order_item_refund_id", "order_item_id", "created_at")
    return r.join(i, "order_item_id", "inner").select(
        "order_item_refund_id",
        F.datediff(F.to_date("created_at"), F.to_date("sold_at")).alias("days_to_refund"),
    )


def date_literal_compare(t: ShopTables) -> DataFrame:
    """Orders placed after 2014-12-05 (a date literal meaning its midnight, strict)."""
    return dedupe(t.orders.where(F.col("created_at") > ts("2014-12-05")), "order_id")


def arithmetic_ratio(t: ShopTables) -> DataFrame:
    """Monthly margin and conversion of sessions to orders (NULL on a zero denominator)."""
    o = dedupe(t.orders, "order_id").groupBy(year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")
    )
    s = dedupe(t.sessions, SID).groupBy(year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return s.join(o, ["year", "month"], "left").select(
        "year", "month", "sessions", "orders", "margin", F.try_divide(F.col("orders"), F.col("sessions")).alias("ratio")
    )


def round_half_up(t: ShopTables) -> DataFrame:
    """Monthly revenue per order rounded half away from zero to 0, 2 and 3 places."""
    o = dedupe(t.orders, "order_id")
    g = o.groupBy(year().alias("year"), month().alias("month")).agg(
        F.sum("price_usd").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    return g.select(
        "year",
        "month",
        *[exact_ratio(F.col("_rev"), F.col("_n"), s).alias(f"revenue_per_order_{s}") for s in (0, 2, 3)],
    )
