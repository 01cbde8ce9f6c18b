"""Traffic and site performance reports: channel trends, landing-page and billing-page tests.

Each report takes a ``ShopTables`` and returns a lazy DataFrame. Session-level reports are
built on ``session_orders``: one row per distinct session carrying its order count, so that
every conditional count below is a plain sum and Spark needs no ``Expand`` for distinct
aggregates. The dates, sources and pages are parameters; the defaults are the shop's standard
analysis dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import count_when, exact_ratio, in_time, month, plain_ratio, sum_when, url_in, year
from clickcart.operators.pages import first_pageviews, funnel_rates, page_flags, page_hits
from clickcart.operators.sessions import SID, orders_per_session, session_orders
from clickcart.sources.tables import ShopTables, dedupe


def _src() -> Column:
    return F.col("utm_source")


def _cmp() -> Column:
    return F.col("utm_campaign")


def _source_sessions(t: ShopTables, source: str, before: str) -> DataFrame:
    return in_time(t.sessions.where(_src() == source), end=before, closed="neither")


def traffic_monthly(t: ShopTables, source: str = "gsearch", before: str = "2012-11-27") -> DataFrame:
    """Monthly sessions of one paid source and the orders those sessions placed.

    Sessions match ``source`` exactly and start before ``before``; orders count whatever their
    own time. One row per (year, month) of session time.
    """
    so = session_orders(_source_sessions(t, source, before), t.orders, ["created_at"])
    return so.groupBy(year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    )


def traffic_by_campaign(
    t: ShopTables,
    source: str = "gsearch",
    campaigns: Sequence[str] = ("brand", "nonbrand"),
    before: str = "2012-11-27",
) -> DataFrame:
    """``traffic_monthly`` with a sessions and an orders column per campaign.

    Sessions of other campaigns count in no column but still give their month a row.
    """
    so = session_orders(_source_sessions(t, source, before), t.orders, ["created_at", "utm_campaign"])
    aggs = []
    for c in campaigns:
        aggs += [
            count_when(_cmp() == c).alias(f"{c}_sessions"),
            sum_when(_cmp() == c, F.col("orders")).alias(f"{c}_orders"),
        ]
    return so.groupBy(year().alias("year"), month().alias("month")).agg(*aggs)


def traffic_by_device(
    t: ShopTables,
    source: str = "gsearch",
    campaign: str | None = None,
    devices: Sequence[str] = ("mobile", "desktop"),
    before: str = "2012-11-27",
) -> DataFrame:
    """``traffic_monthly`` with a sessions and an orders column per device, optionally one campaign."""
    s = _source_sessions(t, source, before)
    if campaign is not None:
        s = s.where(_cmp() == campaign)
    so = session_orders(s, t.orders, ["created_at", "device_type"])
    dev = F.col("device_type")
    aggs = []
    for d in devices:
        aggs += [
            count_when(dev == d).alias(f"{d}_sessions"),
            sum_when(dev == d, F.col("orders")).alias(f"{d}_orders"),
        ]
    return so.groupBy(year().alias("year"), month().alias("month")).agg(*aggs)


def traffic_by_channel(
    t: ShopTables,
    sources: Sequence[str] = ("gsearch", "bsearch"),
    before: str = "2012-11-27",
) -> DataFrame:
    """Monthly sessions and orders per paid search source, plus organic and direct sessions.

    Organic is an unpaid visit with a referrer, direct one without. Other sources and case
    variants fall in no column but still give their month a row.
    """
    s = in_time(t.sessions, end=before, closed="neither")
    so = session_orders(s, t.orders, ["created_at", "utm_source", "http_referer"])
    ref = F.col("http_referer")
    aggs = []
    for src in sources:
        aggs += [
            count_when(_src() == src).alias(f"{src}_sessions"),
            sum_when(_src() == src, F.col("orders")).alias(f"{src}_orders"),
        ]
    aggs += [
        count_when(_src().isNull() & ref.isNotNull()).alias("organic_sessions"),
        count_when(_src().isNull() & ref.isNull()).alias("direct_type_in_sessions"),
    ]
    return so.groupBy(year().alias("year"), month().alias("month")).agg(*aggs)


def conversion_monthly(
    t: ShopTables, source: str = "gsearch", before: str = "2012-11-27", by_year: bool = False
) -> DataFrame:
    """Orders per session of one paid source by month of the year (4 places).

    By default the same month of different years forms one row; ``by_year`` splits them.
    """
    keys = ["year", "month"] if by_year else ["month"]
    return traffic_monthly(t, source, before).groupBy(*keys).agg(
        exact_ratio(F.sum("orders"), F.sum("sessions"), 4).alias("session_order_ratio")
    )


def page_first_seen(t: ShopTables, url: str = shop.LANDER_1) -> DataFrame:
    """The lowest pageview id of ``url`` (exact match): one row, NULL if never seen."""
    return t.pageviews.where(url_in(url)).agg(F.min("website_pageview_id").alias("first_pageview_id"))


def landing_page_test(
    t: ShopTables,
    pages: Sequence[str] = (shop.HOME, shop.LANDER_1),
    source: str = "gsearch",
    campaign: str = "nonbrand",
    from_id: int | None = None,
    before: str = "2012-07-28",
    test_page: str = shop.LANDER_1,
) -> DataFrame:
    """Sessions, orders and conversion rate per landing page of an A/B test.

    The test starts at ``from_id``, by default the first pageview of ``test_page``; that id is
    computed as a scalar subquery, which Spark evaluates first and pushes into the pageview scan.
    A session's landing page is the url of its lowest qualifying pageview, even if the visit
    began on another page. Orders count whatever their time.
    """
    start = F.lit(from_id) if from_id is not None else page_first_seen(t, test_page).scalar()
    landings = first_pageviews(t.pageviews, pages, start, before).select(SID, "landing_page")
    paid = t.sessions.where((_src() == source) & (_cmp() == campaign)).select(SID)
    landed = landings.join(paid, SID, "left_semi")
    with_orders = landed.join(orders_per_session(t.orders).select(SID, "orders"), SID, "left")
    return with_orders.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
    ).withColumn("conv_rate", exact_ratio(F.col("orders"), F.col("sessions"), 4))


LANDING_FUNNEL_STEPS = [
    ("to_products_cvr", [shop.PRODUCTS]),
    ("to_product1_cvr", [shop.PRODUCT_1]),
    ("to_cart_cvr", [shop.CART]),
    ("to_shipping_cvr", [shop.SHIPPING]),
    ("to_billing_cvr", [shop.BILLING]),
    ("to_thankyou_cvr", [shop.THANK_YOU]),
]


def landing_funnel(
    t: ShopTables,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    start: str = "2012-06-19",
    end: str = "2012-07-28",
    landers: Sequence[tuple[str, str]] = (("seen_homepage", shop.HOME), ("seen_lander1", shop.LANDER_1)),
    steps: Sequence[tuple[str, Sequence[str]]] = tuple(LANDING_FUNNEL_STEPS),
    fallback: str = "error",
) -> DataFrame:
    """Step-to-step funnel rates per landing page for one paid campaign.

    Sessions match ``source`` and ``campaign`` and start strictly inside (start, end); sessions
    without pageviews stay in. A session's group is the first of ``landers`` whose page it saw
    at all, else ``fallback``. Pages count in any order and at any time, so rates may exceed 1.
    """
    s = in_time(t.sessions.where((_src() == source) & (_cmp() == campaign)), start, end, "neither")
    flags = {f"_l{i}": [url] for i, (_, url) in enumerate(landers)}
    flags.update({f"_s{i}": list(urls) for i, (_, urls) in enumerate(steps)})
    # Sessions that saw none of these pages have no flags, which reads as 0.
    seen = page_flags(t.pageviews.where(url_in([url for urls in flags.values() for url in urls])), flags)
    per_session = s.select(SID).distinct().join(seen, SID, "left").fillna(0, subset=list(flags))
    group = F.lit(fallback)
    for i, (name, _) in reversed(list(enumerate(landers))):
        group = F.when(F.col(f"_l{i}") == 1, F.lit(name)).otherwise(group)
    per_session = per_session.withColumn("landing_page", group)
    return funnel_rates(per_session, "landing_page", [(name, f"_s{i}") for i, (name, _) in enumerate(steps)], 4)


def _billing_views(t: ShopTables, pages: Sequence[str], start: str, end: str) -> DataFrame:
    """Per (session, billing page): distinct pageviews of it in the open window (start, end)."""
    hits = page_hits(t.pageviews, list(pages), start, end, "neither")
    return hits.groupBy(SID, F.col("pageview_url").alias("billing_version")).agg(
        F.count_distinct("website_pageview_id").alias("views")
    )


def billing_page_test(
    t: ShopTables,
    pages: Sequence[str] = (shop.BILLING, shop.BILLING_2),
    start: str = "2012-09-10",
    end: str = "2012-11-10",
    dedupe: bool = False,
) -> DataFrame:
    """Sessions and revenue per billing page seen, per billing page of a test.

    Each billing pageview in the open window pairs with every order of its session, so a reload
    repeats its session's revenue and a session that saw both pages counts in both rows. With
    ``dedupe`` a session's revenue counts once per billing page it saw, however often it loaded it.
    """
    views = _billing_views(t, pages, start, end)
    rev = orders_per_session(t.orders).select(SID, "revenue")
    pairs = views.join(rev, SID, "left")
    revenue = F.col("revenue") if dedupe else F.col("views") * F.col("revenue")
    return pairs.groupBy("billing_version").agg(
        F.count(F.lit(1)).alias("sessions"),
        exact_ratio(F.sum(revenue), F.count(F.lit(1)), 2).alias("revenue_per_billing_page_seen"),
    )


def billing_page_volume(
    t: ShopTables,
    pages: Sequence[str] = (shop.BILLING, shop.BILLING_2),
    start: str = "2012-10-27",
    end: str = "2012-11-27",
    dedupe: bool = False,
) -> DataFrame:
    """Billing pageviews (reloads included) in the closed window [start, end]: one row.

    With ``dedupe`` it counts the sessions that loaded a billing page instead, as the column
    name says.
    """
    hits = page_hits(t.pageviews, list(pages), start, end, "both")
    counted = SID if dedupe else "website_pageview_id"
    return hits.agg(F.count_distinct(counted).alias("billing_sessions_last_month"))


def billing_test_lift(
    t: ShopTables,
    control: str = shop.BILLING,
    variant: str = shop.BILLING_2,
    test_start: str = "2012-09-10",
    test_end: str = "2012-11-10",
    volume_start: str = "2012-10-27",
    volume_end: str = "2012-11-27",
) -> DataFrame:
    """Value of switching billing pages: revenue lift per billing session times billing volume.

    One row. The lift is NULL when either page has no pageview in the test window.
    """
    test = billing_page_test(t, [control, variant], test_start, test_end)
    # A page that was seen without an order earned nothing; only a page never seen has no value.
    value = F.coalesce("revenue_per_billing_page_seen", F.lit(0)).cast("decimal(22,2)")
    per_page = test.agg(
        (
            F.max(F.when(F.col("billing_version") == variant, value))
            - F.max(F.when(F.col("billing_version") == control, value))
        ).alias("lift")
    )
    volume = billing_page_volume(t, [control, variant], volume_start, volume_end).scalar()
    return per_page.select(
        F.col("lift").cast("double").alias("lift_per_session"),
        volume.alias("billing_sessions"),
        (F.col("lift") * volume).cast("double").alias("lift_value"),
    )


def landing_page_test_by_device(
    t: ShopTables,
    pages: Sequence[str] = (shop.HOME, shop.LANDER_1),
    source: str = "gsearch",
    campaign: str = "nonbrand",
    before: str = "2012-07-28",
    test_page: str = shop.LANDER_1,
) -> DataFrame:
    """The landing-page test split by device type, with revenue per session.

    Sessions land as in ``landing_page_test``, so both reports add up to the same totals.
    """
    landings = first_pageviews(t.pageviews, pages, page_first_seen(t, test_page).scalar(), before)
    paid = t.sessions.where((_src() == source) & (_cmp() == campaign))
    devices = session_orders(paid, t.orders, ["device_type"])
    return (
        landings.select(SID, "landing_page")
        .join(devices, SID)
        .groupBy("device_type", "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            exact_ratio(F.sum("orders"), F.count(F.lit(1)), 4).alias("conv_rate"),
            exact_ratio(F.sum("revenue"), F.count(F.lit(1)), 2).alias("revenue_per_session"),
        )
    )


def landing_test_revenue_impact(
    t: ShopTables,
    control: str = shop.HOME,
    variant: str = shop.LANDER_1,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    test_end: str = "2012-07-28",
    until: str = "2012-11-27",
) -> DataFrame:
    """Revenue that the new landing page brought between the end of its test and ``until``.

    One row: the campaign's later sessions times the difference in conversion gives the extra
    orders, and their mean order value the revenue. It is negative if the new page did worse.
    """
    test = landing_page_test(t, [control, variant], source, campaign, before=test_end, test_page=variant)

    def conversion(page: str) -> Column:
        return F.max(F.when(F.col("landing_page") == page, plain_ratio(F.col("orders"), F.col("sessions"))))

    lift = test.agg((conversion(variant) - conversion(control)).alias("conv_lift")).scalar()
    sessions = in_time(t.sessions.where((_src() == source) & (_cmp() == campaign)), test_end, until, "left")
    later = session_orders(sessions, t.orders, ["created_at"]).agg(
        F.count(F.lit(1)).alias("later_sessions"),
        plain_ratio(F.sum("revenue"), F.sum("orders")).alias("average_order_value"),
    )
    extra = F.col("conv_lift") * F.col("later_sessions")
    return later.withColumn("conv_lift", lift).select(
        "conv_lift",
        "later_sessions",
        extra.alias("extra_orders"),
        "average_order_value",
        (extra * F.col("average_order_value")).alias("revenue_impact"),
    )


def billing_test_by_source(
    t: ShopTables,
    control: str = shop.BILLING,
    variant: str = shop.BILLING_2,
    start: str = "2012-09-10",
    end: str = "2012-11-10",
) -> DataFrame:
    """The billing-page test split by traffic source, counted as in ``billing_page_test``.

    Pageviews of unknown sessions belong to the NULL source, like unpaid visits.
    """
    views = _billing_views(t, [control, variant], start, end)
    sources = dedupe(t.sessions.select(SID, "utm_source"), SID)
    seen = views.join(sources, SID, "left").join(orders_per_session(t.orders).select(SID, "revenue"), SID, "left")

    def sessions(page: str) -> Column:
        return count_when(F.col("billing_version") == page)

    def revenue(page: str) -> Column:
        return exact_ratio(sum_when(F.col("billing_version") == page, F.col("views") * F.col("revenue")), sessions(page), 2)

    return (
        seen.groupBy("utm_source")
        .agg(
            sessions(control).alias("control_sessions"),
            sessions(variant).alias("variant_sessions"),
            revenue(control).alias("control_revenue"),
            revenue(variant).alias("variant_revenue"),
        )
        .withColumn("lift", F.col("variant_revenue") - F.col("control_revenue"))
    )
