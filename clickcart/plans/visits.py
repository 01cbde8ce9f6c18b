"""Wide and cleaned tables of visits: the visit mart, visits cut by inactivity, and the removal
of visitors who have not been seen for long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions.expressions import TimeLike, money_zero, ts
from clickcart.functions.shop import PROBE_URLS, visit_channel
from clickcart.operators.ordered import count_before, spread
from clickcart.operators.sessions import SID
from clickcart.sources.tables import ShopTables

PVID = "website_pageview_id"


def visit_mart(t: ShopTables, crawler_pageviews: int = 200) -> DataFrame:
    """One row per distinct session: its visitor, channel, first and last page, orders and refunds.

    ``visit_number`` counts the user's sessions up to this one by id. A crawler loads more than
    ``crawler_pageviews`` pages or any page that only crawlers request. Missing counts and sums
    are 0.
    """
    visits = count_before(t.distinct_sessions(), "user_id", SID, "_earlier").select(
        SID,
        "created_at",
        "user_id",
        F.when(F.col("user_id").isNotNull(), F.col("_earlier") + 1).alias("visit_number"),
        "device_type",
        visit_channel().alias("channel"),
    )
    pages = t.pageviews.groupBy(SID).agg(
        F.min_by("pageview_url", PVID).alias("landing_page"),
        F.max_by("pageview_url", PVID).alias("exit_page"),
        F.count_distinct(PVID).alias("pageviews"),
        F.max(F.col("pageview_url").isin(PROBE_URLS)).alias("_probed"),
    )
    refunds = t.distinct_refunds().groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    orders = (
        t.distinct_orders()
        .join(refunds, "order_id", "left")
        .groupBy(SID)
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.sum("cogs_usd").alias("cogs"),
            F.sum("refunded").alias("refunded"),
        )
    )
    many = F.coalesce("pageviews", F.lit(0)) > crawler_pageviews
    return (
        visits.join(pages, SID, "left")
        .join(orders, SID, "left")
        .select(
            *visits.columns,
            "landing_page",
            "exit_page",
            F.coalesce("pageviews", F.lit(0)).alias("pageviews"),
            (many | F.coalesce("_probed", F.lit(False))).alias("is_crawler"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            *[money_zero(F.col(c)).alias(c) for c in ("revenue", "cogs", "refunded")],
        )
    )


def sessionize_pageviews(t: ShopTables, timeout_seconds: int = 30 * 60) -> DataFrame:
    """Each visitor's page loads cut into visits wherever more than the timeout passes between two.

    A visitor is a user, or a session whose user is unknown. Page loads of one slot of the day,
    no longer than the timeout, always share a visit. They are added up first, so the step that
    needs a visitor's history in order sees a few rows a day, also for a crawler.
    """
    users = t.distinct_sessions().select(SID, "user_id")
    second = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.second("created_at")
    slot = [F.to_date("created_at").alias("day"), F.floor(second / timeout_seconds).alias("slot")]
    # Copies share their session and slot, so one shuffle serves to drop them and to add up.
    loads = spread(t.pageviews.select(SID, PVID, "created_at", *slot), t.pageviews.count(), SID, "day", "slot")
    loads = loads.dropDuplicates([SID, "day", "slot", PVID])
    slots = loads.groupBy(SID, "day", "slot").agg(F.min("created_at").alias("began"), F.max("created_at").alias("ended"), F.count(F.lit(1)).alias("loads"))
    visitor = F.struct("user_id", F.when(F.col("user_id").isNull(), F.col(SID)))
    in_order = Window.partitionBy("visitor").orderBy("began")
    last_load = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause_ends = last_load + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")
    visits = (
        slots.join(users, SID, "left")
        .withColumn("visitor", visitor)
        .withColumn("starts", F.coalesce(F.col("began") > pause_ends, F.lit(True)).cast("int"))
        .withColumn("visit", F.sum("starts").over(in_order))
    )
    return (
        visits.groupBy("visitor", "visit")
        .agg(
            F.min(SID).alias("first_session_id"),
            F.min("began").alias("started_at"),
            F.max("ended").alias("ended_at"),
            F.count_distinct(SID).alias("tracked_sessions"),
            F.sum("loads").alias("pageviews"),
        )
        .select("visitor.user_id", "first_session_id", "started_at", "ended_at", "tracked_sessions", "pageviews")
    )


def expired_users(t: ShopTables, cutoff: TimeLike = "2013-03-20") -> DataFrame:
    """Users of sessions or orders without a session, page load or order from ``cutoff`` on.

    A trace without a time counts as recent, so nobody is removed by mistake.
    """
    recent = (F.col("created_at") >= ts(cutoff)) | F.col("created_at").isNull()
    known = t.sessions.select("user_id").union(t.orders.select("user_id")).where("user_id IS NOT NULL").distinct()
    viewed = t.sessions.join(t.pageviews.where(recent).select(SID).distinct(), SID, "left_semi")
    seen = t.sessions.where(recent).select("user_id").union(t.orders.where(recent).select("user_id")).union(viewed.select("user_id"))
    return known.join(seen.distinct(), "user_id", "left_anti")


def without_users(t: ShopTables, users: DataFrame) -> dict[str, DataFrame]:
    """Sessions, pageviews and orders without the traces of ``users``, and without copies.

    Their sessions and the pageviews of those are gone; their orders stay, with no ``user_id``.
    """
    gone = t.sessions.join(users, "user_id", "left_semi").select(SID).distinct()
    orders = t.distinct_orders().join(users.withColumn("_gone", F.lit(True)), "user_id", "left")
    cleared = {"user_id": F.when(F.col("_gone").isNull(), F.col("user_id")).alias("user_id")}
    return {
        "website_sessions": t.distinct_sessions().join(gone, SID, "left_anti").select(*t.sessions.columns),
        "website_pageviews": t.distinct_pageviews().join(gone, SID, "left_anti").select(*t.pageviews.columns),
        "shop_orders": orders.select(*[cleared.get(c, F.col(c)) for c in t.orders.columns]),
    }


def removal_report(t: ShopTables, cleaned: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Per table: distinct rows before, rows removed, and rows kept without their ``user_id``."""

    def count(name: str, what: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.agg(F.count_distinct(key).alias("n")).select(F.lit(name).alias("table_name"), F.lit(what).alias("what"), "n")

    counts = count("shop_orders", "cleared", t.orders.join(users, "user_id", "left_semi"), "order_id")
    for name, key in {"website_sessions": SID, "website_pageviews": PVID, "shop_orders": "order_id"}.items():
        counts = counts.union(count(name, "before", t.table(name), key)).union(count(name, "after", cleaned[name], key))

    def total(what: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0))

    return counts.groupBy("table_name").agg(
        total("before").alias("rows_before"),
        (total("before") - total("after")).alias("rows_removed"),
        total("cleared").alias("rows_cleared"),
    )
