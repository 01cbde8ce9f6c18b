"""Product reports: sales trends, launches, product pathing, checkout funnels and refunds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import exact_ratio, in_time, month, month_start, plain_ratio, year
from clickcart.operators.pages import funnel_rates, later_pageview_flag, page_flags, page_hits
from clickcart.operators.sessions import SID, label_period, orders_per_session, session_orders
from clickcart.sources.tables import ShopTables, dedupe

NUMBER_WORDS = {1: "one", 2: "two", 3: "three", 4: "four"}


def sales_monthly(t: ShopTables, before: str = "2013-01-04") -> DataFrame:
    """Monthly order count, revenue and margin (price minus cost) before a cutoff, sorted.

    Revenue and margin are rounded half away from zero to whole dollars.
    """
    o = dedupe(in_time(t.orders, end=before, closed="neither"), "order_id")
    return (
        o.groupBy(year().alias("year"), month().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("number_of_sales"),
            F.round(F.sum("price_usd"), 0).cast("double").alias("total_revenue"),
            F.round(F.sum(F.col("price_usd") - F.col("cogs_usd")), 0).cast("double").alias("total_margin"),
        )
        .orderBy("year", "month")
    )


def product_launch_trend(
    t: ShopTables,
    products: Sequence[int] = (1, 2),
    start: str = "2012-04-01",
    end: str = "2013-04-01",
) -> DataFrame:
    """Monthly orders, conversion, revenue per session and orders per primary product.

    Sessions start strictly inside (start, end); their orders count whatever their time.
    """
    s = in_time(t.sessions, start, end, "neither")
    so = session_orders(s, t.orders, ["created_at"], products)
    per_product = [
        F.sum(f"product_{n}_orders").alias(f"product_{NUMBER_WORDS.get(n, str(n))}_orders") for n in products
    ]
    g = so.groupBy(year().alias("year"), month().alias("month")).agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("revenue").alias("_revenue"),
        *per_product,
    )
    return g.select(
        "year",
        "month",
        "orders",
        exact_ratio(F.col("orders"), F.col("_sessions"), 4).alias("conv_rate"),
        exact_ratio(F.col("_revenue"), F.col("_sessions"), 2).alias("revenue_per_session"),
        *[f"product_{NUMBER_WORDS.get(n, str(n))}_orders" for n in products],
    )


def product_pathing(
    t: ShopTables,
    anchor: str = shop.PRODUCTS,
    product_pages: Sequence[str] = (shop.PRODUCT_1, shop.PRODUCT_2),
    cutover: str = "2013-01-06",
    start: str = "2012-10-06",
    end: str = "2013-04-06",
    labels: tuple[str, str] = ("A. Pre_Product_2", "B. Post_Product_2"),
) -> DataFrame:
    """Share of anchor-page sessions that saw each product page, before and after a launch.

    The closed window [start, end] applies to sessions and to pageviews. Product pages count in
    any order relative to the anchor.
    """
    flags = {"_anchor": [anchor]}
    flags.update({f"_p{i}": [url] for i, url in enumerate(product_pages)})
    seen = page_flags(in_time(t.pageviews, start, end, "both"), flags).where(F.col("_anchor") == 1)
    s = dedupe(in_time(t.sessions, start, end, "both"), SID).select(SID, "created_at")
    kept = seen.join(s, SID, "inner").withColumn("period", label_period("created_at", cutover, *labels))
    any_product = F.greatest(*[F.col(f"_p{i}") for i in range(len(product_pages))])
    g = kept.groupBy("period").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(any_product).alias("sessions_moved_next_page"),
        *[F.sum(f"_p{i}").alias(f"to_product{i + 1}") for i in range(len(product_pages))],
    )
    cols = ["period", "sessions", "sessions_moved_next_page"]
    out = [F.col(c) for c in cols]
    out.append(exact_ratio(F.col("sessions_moved_next_page"), F.col("sessions"), 4).alias("pct_sessions_next_page"))
    for i in range(len(product_pages)):
        out += [
            F.col(f"to_product{i + 1}"),
            exact_ratio(F.col(f"to_product{i + 1}"), F.col("sessions"), 4).alias(f"pct_to_product{i + 1}"),
        ]
    return g.select(*out)


def product_funnel(
    t: ShopTables,
    product_pages: Sequence[tuple[str, str]] = (("product1", shop.PRODUCT_1), ("product2", shop.PRODUCT_2)),
    steps: Sequence[tuple[str, Sequence[str]]] = (
        ("product_page_click_rate", [shop.CART]),
        ("cart_click_rate", [shop.SHIPPING]),
        ("shipping_click_rate", [shop.BILLING_2]),
        ("billing_click_rate", [shop.THANK_YOU]),
    ),
    start: str = "2013-01-06",
    end: str = "2013-04-10",
    both_label: str = "both",
) -> DataFrame:
    """Checkout funnel rates per product page seen, over pageviews in [start, end].

    Sessions that saw both product pages form their own group; sessions that saw neither are
    dropped. Rates are rounded to 3 places and may exceed 1.
    """
    flags = {f"_p{i}": [url] for i, (_, url) in enumerate(product_pages)}
    flags.update({f"_s{i}": list(urls) for i, (_, urls) in enumerate(steps)})
    seen = page_flags(in_time(t.pageviews, start, end, "both"), flags)
    (n1, _), (n2, _) = product_pages
    group = (
        F.when((F.col("_p0") == 1) & (F.col("_p1") == 1), F.lit(both_label))
        .when(F.col("_p0") == 1, F.lit(n1))
        .when(F.col("_p1") == 1, F.lit(n2))
    )
    grouped = seen.withColumn("product_seen", group).where(F.col("product_seen").isNotNull())
    return funnel_rates(
        grouped, "product_seen", [(name, f"_s{i}") for i, (name, _) in enumerate(steps)], 3, sessions_col=None
    )


def cart_cross_sell_impact(
    t: ShopTables,
    anchor: str = shop.CART,
    cutover: str = "2013-09-25",
    start: str = "2013-08-25",
    end: str = "2013-10-25",
    labels: tuple[str, str] = ("Pre_Cross_Sell", "Post_Cross_Sell"),
    dedupe: bool = False,
    revenue: str = "avg",
) -> DataFrame:
    """Cart clickthrough, items per order and order value before and after a cart change.

    Cart pageviews in [start, end] are labelled by their own time, so a session can fall in both
    periods. A (session, period) clicked through when the session has a later pageview with a
    url at any time. By default each (session, period) pairs with every order of the session:
    clickthroughs counts pairs, and revenue per cart session divides the average order value by
    the sessions. With ``dedupe`` a (session, period) clicks through once however many orders it
    has; with ``revenue='sum'`` revenue per cart session divides the total revenue by the
    sessions. Sorted by period descending.
    """
    if revenue not in ("avg", "sum"):
        raise ValueError(f"revenue must be 'avg' or 'sum', not {revenue!r}")
    hits = page_hits(t.pageviews, anchor, start, end, "both").withColumn(
        "period", label_period("created_at", cutover, *labels)
    )
    clicked = later_pageview_flag(hits, t.pageviews, ["period"], require_url=True)
    per = clicked.join(orders_per_session(t.orders).select(SID, "orders", "items", "revenue"), SID, "left")
    pairs = F.lit(1) if dedupe else F.greatest(F.coalesce(F.col("orders"), F.lit(0)), F.lit(1))
    g = per.groupBy("period").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.sum(F.col("clicked") * pairs).alias("_clicks"),
        F.sum("orders").alias("_orders"),
        F.sum("items").alias("_items"),
        F.sum("revenue").alias("_revenue"),
    )
    return g.select(
        "period",
        "cart_sessions",
        F.col("_clicks").cast("double").alias("clickthroughs"),
        exact_ratio(F.col("_clicks"), F.col("cart_sessions"), 3).alias("cart_clickthrough_ratio"),
        exact_ratio(F.col("_items"), F.col("_orders"), 3).alias("products_per_order"),
        exact_ratio(F.col("_revenue"), F.col("_orders"), 3).alias("average_order_value"),
        exact_ratio(
            F.col("_revenue"), F.col("cart_sessions") * (F.col("_orders") if revenue == "avg" else F.lit(1)), 3
        ).alias("revenue_per_cart_session"),
    ).orderBy(F.col("period").desc())


def portfolio_expansion_impact(
    t: ShopTables,
    cutover: str = "2013-12-12",
    start: str = "2013-11-12",
    end: str = "2014-01-12",
    labels: tuple[str, str] = ("A. Pre_Cross_Sell", "B. Post_Cross_Sell"),
) -> DataFrame:
    """Conversion, order value, items per order and revenue per session around a launch.

    Sessions in [start, end] are labelled by their start time; means are over distinct orders
    and NULL for a period without orders. All values are rounded to 3 places.
    """
    s = in_time(t.sessions, start, end, "both")
    so = session_orders(s, t.orders, ["created_at"]).withColumn(
        "time_period", label_period("created_at", cutover, *labels)
    )
    g = so.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("orders").alias("_orders"),
        F.sum("items").alias("_items"),
        F.sum("revenue").alias("_revenue"),
    )
    return g.select(
        "time_period",
        exact_ratio(F.col("_orders"), F.col("_sessions"), 3).alias("conv_rate"),
        exact_ratio(F.col("_revenue"), F.col("_orders"), 3).alias("average_order_value"),
        exact_ratio(F.col("_items"), F.col("_orders"), 3).alias("products_per_order"),
        exact_ratio(F.col("_revenue"), F.col("_sessions"), 3).alias("revenue_per_session"),
    )


def refunds_per_item(refunds: DataFrame) -> DataFrame:
    """One row per refunded item id: ``refunds`` = its distinct refunds, ``refunded`` = their sum."""
    per_refund = refunds.groupBy("order_item_id", "order_item_refund_id").agg(
        F.max("refund_amount_usd").alias("refund_amount_usd")
    )
    return per_refund.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount_usd").alias("refunded")
    )


def refund_rates(
    t: ShopTables,
    products: Sequence[int] = tuple(shop.PRODUCT_IDS),
    before: str = "2014-10-15",
    dedupe: bool = False,
) -> DataFrame:
    """Monthly items sold and refund rate per product, by month of sale.

    Each item sold before the cutoff pairs with each of its refunds (or none), whatever the
    refund's time, so an item refunded twice counts twice in both numerator and denominator.
    With ``dedupe`` each item counts once, and the rate is the share of items with a refund.
    """
    items = in_time(t.items, end=before, closed="neither").dropDuplicates(["order_item_id"]).select(
        "order_item_id", "created_at", "product_id"
    )
    per_item = items.join(refunds_per_item(t.refunds).select("order_item_id", "refunds"), "order_item_id", "left")
    r = F.coalesce(F.col("refunds"), F.lit(0))
    if dedupe:
        r = F.least(r, F.lit(1))
    aggs = []
    for n in products:
        is_n = F.col("product_id") == n
        aggs += [
            F.sum(F.when(is_n, F.greatest(r, F.lit(1))).otherwise(0)).alias(f"p{n}_orders"),
            F.sum(F.when(is_n, r).otherwise(0)).alias(f"_r{n}"),
        ]
    g = per_item.groupBy(year().alias("year"), month().alias("month")).agg(*aggs)
    out = ["year", "month"]
    cols = [F.col(c) for c in out]
    for n in products:
        cols += [
            F.col(f"p{n}_orders").cast("long").alias(f"p{n}_orders"),
            exact_ratio(F.col(f"_r{n}"), F.col(f"p{n}_orders"), 3).alias(f"product{n}_refund_rate"),
        ]
    return g.select(*cols)


def product_refund_cohorts(t: ShopTables) -> DataFrame:
    """Refund rate per product, month of sale and whole weeks since the sale.

    A cohort has a row for every week up to its last refund, also for weeks without refunds. A
    refund dated before its sale counts in week 0.
    """
    cohort = ["product_id", "sale_month"]
    items = t.distinct_items().select(
        "order_item_id", "product_id", F.to_date("created_at").alias("_sold"), month_start().alias("sale_month")
    )
    refunds = t.distinct_refunds().select("order_item_id", F.to_date("created_at").alias("_refunded"))
    week = F.expr("greatest(datediff(_refunded, _sold), 0) div 7").cast("int")
    weekly = refunds.join(items, "order_item_id").groupBy(*cohort, week.alias("weeks_since_sale")).agg(
        F.count(F.lit(1)).alias("refunds")
    )
    last = weekly.groupBy(*cohort).agg(F.max("weeks_since_sale").alias("_last"))
    weeks = F.explode(F.sequence(F.lit(0), F.coalesce("_last", F.lit(0)))).alias("weeks_since_sale")
    sold = items.groupBy(*cohort).agg(F.count(F.lit(1)).alias("items_sold")).join(last, cohort, "left")
    rows = sold.select(*cohort, weeks, "items_sold").join(weekly, [*cohort, "weeks_since_sale"], "left")
    so_far = Window.partitionBy(*cohort).orderBy("weeks_since_sale")
    return rows.withColumn("refunds", F.coalesce("refunds", F.lit(0))).select(
        *cohort,
        "weeks_since_sale",
        "items_sold",
        "refunds",
        plain_ratio(F.col("refunds"), F.col("items_sold")).alias("refund_rate"),
        plain_ratio(F.sum("refunds").over(so_far), F.col("items_sold")).alias("cumulative_refund_rate"),
    )
