"""Fact tables built from the shop tables: one row per session, item, order or first visit.

These are the reusable intermediate results of the reports, exposed as tables of their own so
that analysts can query them directly or write them once and share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.shop import conversion_channel, order_channel, visit_channel
from clickcart.operators import baskets, retention
from clickcart.operators.pages import first_pageviews, later_pageview_flag, page_flags, page_hits
from clickcart.operators.sessions import SID, session_orders
from clickcart.sources.tables import ShopTables, dedupe

SESSION_PAGE_FLAGS = {
    "saw_home": [shop.HOME],
    "saw_lander_1": [shop.LANDER_1],
    "saw_products": [shop.PRODUCTS],
    "saw_product_1": [shop.PRODUCT_1],
    "saw_product_2": [shop.PRODUCT_2],
    "saw_cart": [shop.CART],
    "saw_shipping": [shop.SHIPPING],
    "saw_billing": [shop.BILLING],
    "saw_billing_2": [shop.BILLING_2],
    "saw_thank_you": [shop.THANK_YOU],
}

DEFAULT_ANCHORS = [shop.PRODUCTS, shop.CART, shop.SHIPPING, shop.BILLING, shop.BILLING_2]


def session_order_facts(t: ShopTables) -> DataFrame:
    """One row per distinct session: its start, order count, items, revenue and cost.

    Counts are 0 and money NULL for sessions without orders.
    """
    so = session_orders(t.sessions, t.orders, ["created_at"])
    return so.select(
        SID,
        "created_at",
        "orders",
        "items",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("cogs").cast("decimal(22,2)").alias("cogs"),
    )


def session_channels(t: ShopTables) -> DataFrame:
    """Every distinct session labelled under the visit, order and conversion channel rules."""
    return dedupe(t.sessions, SID).select(
        SID,
        visit_channel().alias("visit_channel"),
        order_channel().alias("order_channel"),
        conversion_channel().alias("conversion_channel"),
    )


def session_landing_pages(
    t: ShopTables,
    pages: Sequence[str] | None = None,
    from_id: int | None = None,
    before: str | None = None,
) -> DataFrame:
    """The first qualifying pageview of every session with one: id, url, time and count."""
    return first_pageviews(t.pageviews, pages, from_id, before).select(
        SID, "first_pageview_id", "landing_page", "landed_at", "pageviews"
    )


def session_page_flags(t: ShopTables, flags: Mapping[str, Sequence[str]] = SESSION_PAGE_FLAGS) -> DataFrame:
    """0/1 flags per session with pageviews: whether it saw each page of the funnel."""
    return page_flags(t.pageviews, dict(flags))


def item_refunds(t: ShopTables) -> DataFrame:
    """Every item sold with each of its refunds, or once with NULL refund columns."""
    return baskets.item_refunds(t.items, t.refunds)


def cross_sell_pairs(t: ShopTables, after: str | None = None) -> DataFrame:
    """Each order with each of its add-on items, or once without."""
    return baskets.cross_sell_pairs(t.orders, t.items, after)


def user_first_return(t: ShopTables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each first visit (optionally in [start, end]) with the user's next repeat visit."""
    window = (start, end) if start is not None or end is not None else None
    return retention.first_return(t.sessions, window)


def user_repeat_counts(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-01") -> DataFrame:
    """Sessions and repeat sessions in [start, end] of users first seen there."""
    return retention.user_repeat_counts(t.sessions, (start, end)).select("user_id", "sessions", "repeat_sessions")


def cohort_sessions(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-05") -> DataFrame:
    """All in-window sessions of users acquired in [start, end], each once."""
    return retention.cohort_sessions(t.sessions, (start, end))


def anchor_clickthrough(
    t: ShopTables,
    anchors: Sequence[str] = tuple(DEFAULT_ANCHORS),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Per session and anchor page: anchor loads in the window and whether a later page followed.

    A later page is any pageview of the session, at any time, with a higher id than the first
    of those anchor loads.
    """
    hits = page_hits(t.pageviews, list(anchors), start, end, "both").withColumn("anchor_url", F.col("pageview_url"))
    return later_pageview_flag(hits, t.pageviews, ["anchor_url"], count_hits=True).select(SID, "anchor_url", "hits", "clicked")

