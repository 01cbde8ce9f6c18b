"""The intermediate steps of the shop analyses, each as a table of its own.

The reports chain these steps; exposing them lets an analyst inspect or reuse any stage, for
example the first qualifying pageview of each session in the landing-page test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import month, year
from clickcart.functions.shop import visit_channel
from clickcart.operators import pages, retention
from clickcart.operators import sessions as session_ops
from clickcart.operators.sessions import SID
from clickcart.plans.traffic import page_first_seen
from clickcart.sources.tables import ShopTables, dedupe

LANDING_TEST = {"pages": [shop.HOME, shop.LANDER_1], "before": "2012-07-28"}


def classify_channel(t: ShopTables) -> DataFrame:
    """Every distinct session with its channel group under the visit rules (NULL if none)."""
    return dedupe(t.sessions, SID).select(SID, visit_channel().alias("channel_group"))


def label_period(t: ShopTables, cutover: str = "2013-12-12") -> DataFrame:
    """Every distinct session labelled before or after a launch; the cutover instant is after."""
    s = dedupe(t.sessions, SID).select(SID, "created_at")
    return s.withColumn(
        "time_period", session_ops.label_period("created_at", cutover, "A. Pre_Cross_Sell", "B. Post_Cross_Sell")
    )


def _landing_test_sessions(t: ShopTables) -> DataFrame:
    start = page_first_seen(t, shop.LANDER_1).scalar()
    first = pages.first_pageviews(t.pageviews, LANDING_TEST["pages"], start, LANDING_TEST["before"])
    paid = t.sessions.where((F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")).select(SID)
    return first.join(paid, SID, "left_semi")


def first_pageview(t: ShopTables) -> DataFrame:
    """The first qualifying pageview id of each gsearch nonbrand session of the landing test."""
    return _landing_test_sessions(t).select(SID, F.col("first_pageview_id").alias("first_pageview"))


def landing_page(t: ShopTables) -> DataFrame:
    """The landing page (url of that first qualifying pageview) of each landing-test session."""
    return _landing_test_sessions(t).select(SID, "landing_page")


def landing_orders(t: ShopTables) -> DataFrame:
    """Orders credited to the landing page of their session: one row per order, or one row
    with a NULL order for a session without orders."""
    landed = _landing_test_sessions(t).select(SID, "landing_page")
    orders = dedupe(t.orders, "order_id").select(SID, "order_id")
    return landed.join(orders, SID, "left")


def page_flags(t: ShopTables) -> DataFrame:
    """Per session with pageviews, whether it saw each page of the landing funnel."""
    flags = {
        "homepage": [shop.HOME],
        "lander1": [shop.LANDER_1],
        "products": [shop.PRODUCTS],
        "product1": [shop.PRODUCT_1],
        "cart": [shop.CART],
        "shipping": [shop.SHIPPING],
        "billing": [shop.BILLING, shop.BILLING_2],
        "thankyou": [shop.THANK_YOU],
    }
    return pages.page_flags(t.pageviews, flags)


def funnel_rates(t: ShopTables) -> DataFrame:
    """Step-to-step funnel rates (4 places) by device type over all sessions with pageviews."""
    flags = pages.page_flags(
        t.pageviews,
        {
            "_products": [shop.PRODUCTS],
            "_product": shop.PRODUCT_PAGES,
            "_cart": [shop.CART],
            "_shipping": [shop.SHIPPING],
            "_billing": [shop.BILLING, shop.BILLING_2],
            "_thanks": [shop.THANK_YOU],
        },
    )
    devices = dedupe(t.sessions, SID).select(SID, "device_type")
    per = flags.join(devices, SID, "inner")
    steps = [
        ("to_products_cvr", "_products"),
        ("to_product_cvr", "_product"),
        ("to_cart_cvr", "_cart"),
        ("to_shipping_cvr", "_shipping"),
        ("to_billing_cvr", "_billing"),
        ("to_thankyou_cvr", "_thanks"),
    ]
    return pages.funnel_rates(per, "device_type", steps, 4)


def page_hits(t: ShopTables) -> DataFrame:
    """The cart pageviews of the cross-sell analysis window, labelled by period."""
    hits = pages.page_hits(t.pageviews, shop.CART, "2013-08-25", "2013-10-25", "both")
    return dedupe(hits, "website_pageview_id").select(
        "website_pageview_id",
        SID,
        "created_at",
        session_ops.label_period("created_at", "2013-09-25", "Pre_Cross_Sell", "Post_Cross_Sell").alias("period"),
    )


def clickthrough(t: ShopTables) -> DataFrame:
    """Per session and month of its catalog-page loads: whether any later pageview followed."""
    hits = t.pageviews.where(F.col("pageview_url") == shop.PRODUCTS).withColumns({"year": year(), "month": month()})
    return pages.later_pageview_flag(hits, t.pageviews, ["year", "month"]).select(SID, "year", "month", "clicked")


def first_return(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-02") -> DataFrame:
    """First visits in [start, end] with the time of the user's next repeat visit."""
    r = retention.first_return(t.sessions, (start, end))
    return r.select(
        SID,
        "user_id",
        "first_session_at",
        "second_session_at",
    )

