"""Site behaviour reports: bounces, exits, page paths, visit depth and length, daily KPIs.

Pageview-heavy reports first reduce pageviews to one row per session with partial
aggregation, so the crawler session never lands whole in one task; page-to-page paths use the
block-wise ordered operator of ``clickcart.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import exact_ratio, flag_any, in_time, money_zero, month, plain_ratio, url_in, year
from clickcart.functions.shop import visit_channel
from clickcart.operators.ordered import BLOCK, following_rows, in_blocks, next_row, spread
from clickcart.operators.pages import first_pageviews
from clickcart.operators.sessions import SID, orders_per_session, session_orders
from clickcart.sources.tables import ShopTables, dedupe

PVID = "website_pageview_id"


def bounce_rate_by_landing_page(t: ShopTables) -> DataFrame:
    """Monthly sessions and bounce rate (one pageview only) per landing page.

    The landing page is the url of the session's lowest pageview id, as stored; the month is
    that pageview's time.
    """
    f = first_pageviews(t.pageviews)
    g = f.groupBy(year("landed_at").alias("year"), month("landed_at").alias("month"), "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pageviews") == 1).alias("bounced_sessions")
    )
    return g.withColumn("bounce_rate", exact_ratio(F.col("bounced_sessions"), F.col("sessions"), 4))


def landing_page_weekly_trend(
    t: ShopTables,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    pages: Sequence[str] = (shop.HOME, shop.LANDER_1),
) -> DataFrame:
    """Weekly sessions of one paid campaign, their bounce rate and sessions per landing page.

    Weeks start on Monday of the session's start. Only sessions with pageviews count.
    """
    s = dedupe(
        t.sessions.where((F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)), SID
    ).select(SID, F.to_date(F.date_trunc("week", "created_at")).alias("week_start"))
    f = first_pageviews(t.pageviews).join(s, SID, "inner")
    home, lander = pages
    g = f.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("pageviews") == 1).alias("_bounced"),
        F.count_if(F.col("landing_page") == home).alias("home_sessions"),
        F.count_if(F.col("landing_page") == lander).alias("lander_sessions"),
    )
    return g.select(
        "week_start",
        "sessions",
        exact_ratio(F.col("_bounced"), F.col("sessions"), 4).alias("bounce_rate"),
        "home_sessions",
        "lander_sessions",
    )


def _weekday(col: str):
    """Day of the week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(col) + 1).cast("int")


def conversion_by_hour_weekday(t: ShopTables, start: str = "2012-09-15", end: str = "2012-11-15") -> DataFrame:
    """Average sessions per day and conversion by weekday (1 = Monday) and hour of session start,
    over sessions in [start, end).

    ``days`` counts the calendar dates of the window that fall on each weekday.
    """
    s = in_time(t.sessions, start, end, "left")
    so = session_orders(s, t.orders, ["created_at"])
    g = so.groupBy(_weekday("created_at").alias("weekday"), F.hour("created_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    )
    calendar = (
        g.sparkSession.range(1)
        .select(F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("d"))
        .groupBy(_weekday("d").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return g.join(F.broadcast(calendar), "weekday", "left").select(
        "weekday",
        "hour",
        "sessions",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        plain_ratio(F.col("sessions"), F.col("days")).alias("avg_sessions_per_day"),
        "orders",
        plain_ratio(F.col("orders"), F.col("sessions")).alias("conv_rate"),
    )


def session_depth_distribution(t: ShopTables) -> DataFrame:
    """How many sessions have each number of distinct pageviews (0 included), and how many of
    them ordered. No cap: a crawler's very large depth forms its own row.
    """
    depth = t.pageviews.groupBy(SID).agg(F.count_distinct(PVID).alias("depth"))
    s = dedupe(t.sessions, SID).select(SID)
    per = s.join(depth, SID, "left").join(orders_per_session(t.orders).select(SID, "orders"), SID, "left")
    return per.groupBy(F.coalesce("depth", F.lit(0)).cast("long").alias("depth")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("orders") > 0).alias("ordered_sessions")
    )


def exit_pages(t: ShopTables) -> DataFrame:
    """Per url: sessions that loaded it, sessions that left from it (their highest pageview id)
    and the exit rate. Pageviews without a url are ignored.
    """
    pv = t.pageviews.where(F.col("pageview_url").isNotNull())
    seen = pv.groupBy("pageview_url").agg(F.count_distinct(SID).alias("sessions"))
    exits = (
        pv.groupBy(SID)
        .agg(F.max_by("pageview_url", PVID).alias("pageview_url"))
        .groupBy("pageview_url")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    joined = seen.join(exits, "pageview_url", "left").withColumn("exits", F.coalesce("exits", F.lit(0)).cast("long"))
    return joined.withColumn("exit_rate", exact_ratio(F.col("exits"), F.col("sessions"), 4))


def page_moves(t: ShopTables) -> DataFrame:
    """Each move from one page to the next within a session: ``from_url``, ``to_url`` and session.

    A reload gives a url-to-same-url move; moves to or from a pageview without a url are
    skipped, but such a pageview still breaks the chain. Copies of a pageview are not moves.
    """
    pairs = next_row(t.pageviews, SID, PVID, ["pageview_url"])
    moves = pairs.where(
        (F.col(f"next_{PVID}") != F.col(PVID))
        & F.col("pageview_url").isNotNull()
        & F.col("next_pageview_url").isNotNull()
    )
    return moves.select(F.col("pageview_url").alias("from_url"), F.col("next_pageview_url").alias("to_url"), SID)


def page_transitions(t: ShopTables) -> DataFrame:
    """How often, and in how many sessions, each move from one page to the next occurs."""
    per_session = page_moves(t).groupBy("from_url", "to_url", SID).agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("from_url", "to_url").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


FUNNEL_STEPS = [
    ("to_products", [shop.PRODUCTS]),
    ("to_product_page", shop.PRODUCT_PAGES),
    ("to_cart", [shop.CART]),
    ("to_shipping", [shop.SHIPPING]),
    ("to_billing", [shop.BILLING, shop.BILLING_2]),
    ("to_thank_you", [shop.THANK_YOU]),
]


def funnel_by_device_channel(t: ShopTables) -> DataFrame:
    """Sessions reaching each funnel step, by device, source and campaign as stored, all time."""
    steps = t.pageviews.where(url_in([url for _, urls in FUNNEL_STEPS for url in urls]))
    flags = steps.groupBy(SID).agg(*[flag_any(url_in(urls)).alias(name) for name, urls in FUNNEL_STEPS])
    s = dedupe(t.sessions, SID).select(SID, "device_type", "utm_source", "utm_campaign")
    per = s.join(flags, SID, "left").join(orders_per_session(t.orders).select(SID, "orders"), SID, "left")
    return per.groupBy("device_type", "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(name) == 1).alias(name) for name, _ in FUNNEL_STEPS],
        F.count_if(F.col("orders") > 0).alias("ordered"),
    )


def cart_abandonment_monthly(t: ShopTables, cart: str = shop.CART) -> DataFrame:
    """Monthly cart sessions, those that ordered and the share that did not (4 places).

    The month is that of the session's first cart pageview by id.
    """
    carts = t.pageviews.where(url_in(cart)).groupBy(SID).agg(F.min_by("created_at", PVID).alias("cart_at"))
    per = carts.join(orders_per_session(t.orders).select(SID, "orders"), SID, "left")
    g = per.groupBy(year("cart_at").alias("year"), month("cart_at").alias("month")).agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(F.col("orders") > 0).alias("ordered_sessions")
    )
    return g.withColumn(
        "abandonment_rate",
        exact_ratio(F.col("cart_sessions") - F.col("ordered_sessions"), F.col("cart_sessions"), 4),
    )


def session_duration_stats(t: ShopTables) -> DataFrame:
    """Monthly visit length per device, from the first to the last pageview time, in seconds."""
    spans = t.pageviews.groupBy(SID).agg(
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.count_distinct(PVID).alias("_pageviews"),
    )
    s = dedupe(t.sessions, SID).select(SID, "created_at", "device_type")
    per = s.join(spans, SID, "inner").withColumn("_seconds", F.timestamp_diff("SECOND", "_first", "_last"))
    return per.groupBy(year().alias("year"), month().alias("month"), "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_pageviews") >= 2).alias("multi_page_sessions"),
        F.avg("_seconds").cast("double").alias("avg_seconds"),
        F.max("_seconds").cast("long").alias("max_seconds"),
    )


def new_vs_repeat_monthly(t: ShopTables) -> DataFrame:
    """Monthly sessions, orders and revenue of new and of repeat visits."""
    so = session_orders(t.sessions, t.orders, ["created_at", "is_repeat_session"])
    new = F.col("is_repeat_session") == 0
    rep = F.col("is_repeat_session") == 1
    return so.groupBy(year().alias("year"), month().alias("month")).agg(
        F.count_if(new).alias("new_sessions"),
        F.count_if(rep).alias("repeat_sessions"),
        F.coalesce(F.sum(F.when(new, F.col("orders"))), F.lit(0)).cast("long").alias("new_orders"),
        F.coalesce(F.sum(F.when(rep, F.col("orders"))), F.lit(0)).cast("long").alias("repeat_orders"),
        money_zero(F.sum(F.when(new, F.col("revenue")))).alias("new_revenue"),
        money_zero(F.sum(F.when(rep, F.col("revenue")))).alias("repeat_revenue"),
    )


def daily_kpis_rolling(t: ShopTables, days: int = 7) -> DataFrame:
    """Daily sessions, orders and revenue, with trailing totals over ``days`` days and their
    conversion, for every date from the first to the last session date.

    Orders count on their own date. The calendar has one row per day, so the trailing window
    runs over a table whose size is set by the date range, not by the data volume.
    """
    s = dedupe(t.sessions, SID).groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    o = (
        dedupe(t.orders, "order_id")
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"))
    )
    bounds = s.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = (
        calendar.join(s, "day", "left")
        .join(o, "day", "left")
        .select(
            "day",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            money_zero(F.col("revenue")).alias("revenue"),
        )
    )
    trailing = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return daily.select(
        "day",
        "sessions",
        "orders",
        "revenue",
        F.sum("sessions").over(trailing).alias("sessions_7d"),
        F.sum("orders").over(trailing).alias("orders_7d"),
        F.sum("revenue").over(trailing).cast("decimal(22,2)").alias("revenue_7d"),
    ).withColumn("conv_rate_7d", plain_ratio(F.col("orders_7d"), F.col("sessions_7d")))


def top_pages_monthly(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` most loaded urls of each month, with their sessions; ties go to the smaller url."""
    loads = t.pageviews.where(F.col("pageview_url").isNotNull())
    loads = in_blocks(loads.select(year().alias("year"), month().alias("month"), "pageview_url", SID, PVID), SID, PVID)
    url = ["year", "month", "pageview_url"]
    per_block = spread(loads, t.pageviews.count(), SID, BLOCK).distinct().groupBy(SID, BLOCK, *url).agg(F.count(PVID).alias("_n"))
    # Only a session of several blocks can have a url in more than one of these rows.
    cut = F.when(F.col(BLOCK) > 0, F.col(SID)).alias("_cut")
    merged = per_block.groupBy(*url, cut).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_sessions"))
    per_url = merged.groupBy(*url).agg(
        F.sum("_n").alias("pageviews"), F.sum(F.when(F.col("_cut").isNull(), F.col("_sessions")).otherwise(1)).alias("sessions")
    )
    rank = Window.partitionBy("year", "month").orderBy(F.col("pageviews").desc(), F.col("pageview_url").asc())
    ranked = per_url.withColumn("page_rank", F.row_number().over(rank).cast("int"))
    return ranked.where(F.col("page_rank") <= k).select(
        "year", "month", "page_rank", "pageview_url", "pageviews", "sessions"
    )


def device_conversion_monthly(t: ShopTables) -> DataFrame:
    """Monthly conversion and revenue per session by device type (unrounded)."""
    so = session_orders(t.sessions, t.orders, ["created_at", "device_type"])
    g = so.groupBy(year().alias("year"), month().alias("month"), "device_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("_revenue")
    )
    return g.select(
        "year",
        "month",
        "device_type",
        "sessions",
        "orders",
        plain_ratio(F.col("orders"), F.col("sessions")).alias("conv_rate"),
        plain_ratio(F.col("_revenue"), F.col("sessions")).alias("revenue_per_session"),
    )


def channel_mix_monthly(t: ShopTables) -> DataFrame:
    """Monthly sessions per visit channel ('other' when no rule matches) and their share."""
    s = dedupe(t.sessions, SID).select("created_at", visit_channel("other").alias("channel"))
    g = s.groupBy(year().alias("year"), month().alias("month"), "channel").agg(F.count(F.lit(1)).alias("sessions"))
    per_month = Window.partitionBy("year", "month")
    return g.withColumn("share", plain_ratio(F.col("sessions"), F.sum("sessions").over(per_month)))


def session_path_top_sequences(t: ShopTables) -> DataFrame:
    """Sequences of three consecutive pages per landing page, ranked by how many sessions open
    with them. A session of one or two pageviews has one sequence, all of its pages.

    Runs are counted inside each session, or each block of a very large one, before they are
    shuffled, and ranks come from the number of sequences per count. So no task holds all runs
    of a large session or all sequences of a landing page.
    """
    loads = t.pageviews.select(SID, PVID, F.col("pageview_url").alias("page"))
    runs = following_rows(loads, SID, PVID, ["page"], ["next_", "then_"], distinct=True).select(
        SID,
        BLOCK,
        F.col("first_page").alias("landing_page"),
        (1 + F.col(f"next_{PVID}").isNotNull().cast("int") + F.col(f"then_{PVID}").isNotNull().cast("int")).alias("pages"),
        F.col("page").alias("page_1"),
        F.col("next_page").alias("page_2"),
        F.col("then_page").alias("page_3"),
        (F.col(PVID) == F.col(f"first_{PVID}")).cast("int").alias("_opens"),
    )
    sequence = ["landing_page", "pages", "page_1", "page_2", "page_3"]
    per_block = runs.where("pages = 3 OR _opens = 1").groupBy(SID, BLOCK, *sequence).agg(F.count(F.lit(1)).alias("_n"), F.sum("_opens").alias("_opens"))
    # Only a session of several blocks can have a sequence in more than one of these rows.
    cut = F.when(F.col(BLOCK) > 0, F.col(SID)).alias("_cut")
    merged = per_block.groupBy(*sequence, cut).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_sessions"), F.sum("_opens").alias("_opens"))
    sequences = (
        merged.groupBy(*sequence)
        .agg(
            F.sum("_n").alias("occurrences"),
            F.sum(F.when(F.col("_cut").isNull(), F.col("_sessions")).otherwise(1)).alias("sessions"),
            F.sum("_opens").alias("opening_sessions"),
        )
        .checkpoint()
    )
    more = Window.partitionBy("landing_page").orderBy(F.desc("opening_sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        sequences.groupBy("landing_page", "opening_sessions")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("landing_page").alias("_page"),
            F.col("opening_sessions").alias("_openings"),
            (1 + F.coalesce(F.sum("_n").over(more), F.lit(0))).alias("path_rank"),
        )
    )
    same = F.col("landing_page").eqNullSafe(F.col("_page")) & (F.col("opening_sessions") == F.col("_openings"))
    return sequences.join(ranks, same).drop("_page", "_openings")
