"""Growth reports: quarterly volume and efficiency, channels, product margins, catalog
clickthrough and the cross-sell matrix."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import exact_ratio, in_time, money_zero, month, plain_ratio, quarter, url_in, year
from clickcart.functions.shop import CHANNEL_RULES, conversion_channel, order_channel
from clickcart.operators.pages import later_pageview_flag
from clickcart.operators.sessions import SID, orders_per_session, session_orders
from clickcart.sources.tables import ShopTables, dedupe


def _quarterly_sessions(t: ShopTables, before: str, columns: list[str]) -> DataFrame:
    s = in_time(t.sessions, end=before, closed="neither")
    return session_orders(s, t.orders, ["created_at", *columns])


def quarterly_totals(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Sessions of each quarter, the orders they placed and their revenue."""
    return _quarterly_sessions(t, before, []).groupBy(year().alias("year"), quarter().alias("quarter")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def volume_quarterly(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Quarterly sessions and the orders they placed, by session quarter, sorted by period."""
    return quarterly_totals(t, before).drop("revenue").orderBy("year", "quarter")


def efficiency_quarterly(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Quarterly conversion (4 places), revenue per order and per session (6 places)."""
    return quarterly_totals(t, before).select(
        "year",
        "quarter",
        exact_ratio(F.col("orders"), F.col("sessions"), 4).alias("session_to_order_conversion_rate"),
        exact_ratio(F.col("revenue"), F.col("orders"), 6).alias("revenue_per_order"),
        exact_ratio(F.col("revenue"), F.col("sessions"), 6).alias("revenue_per_session"),
    )


ORDER_CHANNEL_COLUMNS = [
    ("gsearch_nonbrand", "gsearch__nonbrand_orders"),
    ("bsearch_nonbrand", "bsearch__nonbrand_orders"),
    ("paid_social", "paid_social_orders"),
    ("organic_search", "organic_search_orders"),
    ("paid_brand", "paid_brand_orders"),
    ("direct_type_in", "direct_type_in_orders"),
]


def channel_orders_quarterly(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Quarterly orders per channel of the session that placed them, by order time.

    Orders whose session is not recorded are dropped; orders of no channel only give their
    quarter a row.
    """
    o = dedupe(in_time(t.orders, end=before, closed="neither"), "order_id").select("order_id", SID, "created_at")
    # Few sessions place an order, so the others go before copies are removed.
    s = dedupe(t.sessions.join(t.orders.select(SID), SID, "left_semi"), SID).select(SID, order_channel().alias("channel"))
    joined = o.join(s, SID, "inner")
    return joined.groupBy(year().alias("year"), quarter().alias("quarter")).agg(
        *[F.count_if(F.col("channel") == c).alias(name) for c, name in ORDER_CHANNEL_COLUMNS]
    )


CONVERSION_CHANNEL_COLUMNS = [
    ("gsearch_nonbrand", "gsearch_nonbrand_conversion_rate"),
    ("bsearch_nonbrand", "bsearch_nonbrand_conversion_rate"),
    ("organic_search", "organic_search_conversion_rate"),
    ("brand", "brand_conversion_rate"),
    ("direct_type_in", "direct_type_in__conversion_rate"),
]


def channel_conversion_quarterly(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Quarterly orders per session of each channel (4 places), by session time.

    A channel without sessions in a quarter gives NULL.
    """
    s = in_time(t.sessions, end=before, closed="neither").withColumn("channel", conversion_channel())
    so = session_orders(s, t.orders, ["created_at", "channel"])
    aggs = []
    for c, _ in CONVERSION_CHANNEL_COLUMNS:
        is_c = F.col("channel") == c
        aggs += [F.count_if(is_c).alias(f"_n_{c}"), F.sum(F.when(is_c, F.col("orders"))).alias(f"_o_{c}")]
    g = so.groupBy(year().alias("year"), quarter().alias("quarter")).agg(*aggs)
    return g.select(
        "year",
        "quarter",
        *[exact_ratio(F.col(f"_o_{c}"), F.col(f"_n_{c}"), 4).alias(name) for c, name in CONVERSION_CHANNEL_COLUMNS],
    )


def product_revenue_margin(t: ShopTables, products: Sequence[int] = tuple(shop.PRODUCT_IDS)) -> DataFrame:
    """Monthly revenue and margin per product and in total, by item time, over all time.

    A product without sales in a month gives NULL; the totals include unlisted products.
    """
    i = dedupe(t.items, "order_item_id").select("created_at", "product_id", "price_usd", "cogs_usd")
    margin = F.col("price_usd") - F.col("cogs_usd")
    money = "decimal(22,2)"
    aggs = [F.sum(F.when(F.col("product_id") == n, F.col("price_usd"))).cast(money).alias(f"revenue_product{n}") for n in products]
    aggs += [F.sum(F.when(F.col("product_id") == n, margin)).cast(money).alias(f"margin_product{n}") for n in products]
    aggs += [F.sum("price_usd").cast(money).alias("total_revenue"), F.sum(margin).cast(money).alias("total_margin")]
    return i.groupBy(year().alias("year"), month().alias("month")).agg(*aggs)


def catalog_clickthrough(t: ShopTables, anchor: str = shop.PRODUCTS) -> DataFrame:
    """Monthly sessions that loaded the anchor page, their clickthrough share and conversion.

    A session with anchor loads in two months counts in both. It clicked through in a month
    when it has any pageview with a higher id than that month's first anchor load.
    """
    hits = t.pageviews.where(url_in(anchor)).withColumns({"year": year(), "month": month()})
    clicked = later_pageview_flag(hits, t.pageviews, ["year", "month"])
    per = clicked.join(orders_per_session(t.orders).select(SID, "orders"), SID, "left")
    g = per.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sessions_products"),
        F.sum("clicked").alias("_clicked"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("_orders"),
    )
    return g.select(
        "year",
        "month",
        "sessions_products",
        exact_ratio(F.col("_clicked"), F.col("sessions_products"), 4).alias("clickthrough_rate"),
        exact_ratio(F.col("_orders"), F.col("sessions_products"), 4).alias("products_orders_conversion_rate"),
    )


def cross_sell_matrix(
    t: ShopTables, products: Sequence[int] = tuple(shop.PRODUCT_IDS), after: str = "2014-12-05"
) -> DataFrame:
    """Per primary product: orders after the cutoff and how many carried each add-on product.

    An order with two different add-ons counts in both columns; orders without add-on items,
    or without any item rows, count as "none". Shares are fractions rounded to 4 places.
    """
    o = dedupe(in_time(t.orders, start=after, closed="neither"), "order_id").select("order_id", "primary_product_id")
    addons = t.items.where(F.col("is_primary_item") == 0).groupBy("order_id").agg(
        F.lit(1).alias("_any"),
        *[F.max(F.when(F.col("product_id") == n, 1).otherwise(0)).alias(f"_a{n}") for n in products],
    )
    per_order = o.join(addons, "order_id", "left")
    g = per_order.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("_any").isNull()).alias("cross_sell_orders_product_none"),
        *[F.count_if(F.col(f"_a{n}") == 1).alias(f"cross_sell_orders_product_{n}") for n in products],
    )
    pct = [
        exact_ratio(F.col(f"cross_sell_orders_product_{k}"), F.col("total_orders"), 4).alias(f"cross_sell_pct_product_{k}")
        for k in ["none", *products]
    ]
    return g.select(
        "primary_product_id",
        "total_orders",
        "cross_sell_orders_product_none",
        *[f"cross_sell_orders_product_{n}" for n in products],
        *pct,
    )


def channel_report_by_rules(
    t: ShopTables, rules: Mapping[str, Callable[[], Column]] = CHANNEL_RULES
) -> DataFrame:
    """Quarterly sessions, orders and conversion per channel under each of several rule sets.

    Sessions are first counted per combination of their labels under all rule sets, of which
    there are few, so that no session is copied per rule set.
    """
    so = session_orders(t.sessions, t.orders, ["created_at", "is_repeat_session", "utm_source", "utm_campaign", "http_referer"])
    labels = F.array(*[F.struct(F.lit(n).alias("rule_set"), rule().alias("channel")) for n, rule in rules.items()])
    counted = so.groupBy(year().alias("year"), quarter().alias("quarter"), labels.alias("labels")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_repeat_session") == 0).alias("new_sessions"),
        F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
        F.sum("orders").alias("orders"),
    )
    return (
        counted.select("*", F.inline("labels"))
        .groupBy("rule_set", "year", "quarter", "channel")
        .agg(
            F.sum("new_sessions").alias("new_sessions"),
            F.sum("repeat_sessions").alias("repeat_sessions"),
            F.sum("orders").alias("orders"),
            plain_ratio(F.sum("orders"), F.sum("sessions")).alias("conv_rate"),
        )
    )


def revenue_growth_drivers(t: ShopTables, before: str = "2015-01-01") -> DataFrame:
    """Each quarter's change in revenue, explained by traffic, its mix, conversion and order value.

    Sessions fall into segments by source, campaign and device, as stored. The change since the
    calendar quarter before is split into what more sessions alone would have brought, the shift
    between segments, their conversion and their order value; the four effects add up to the
    change. A segment that is new takes last quarter's conversion and order value of the whole
    shop. Without orders in the quarter before, only ``revenue`` is known.
    """
    segment = ["utm_source", "utm_campaign", "device_type"]
    visits = _quarterly_sessions(t, before, segment)
    number = (F.year("created_at") * 4 + F.quarter("created_at") - 1).alias("_q")
    totals = visits.groupBy(number, *segment).agg(
        F.count("*").cast("double").alias("s"), F.sum("orders").cast("double").alias("o"), money_zero(F.sum("revenue")).alias("r")
    )
    # Each segment's quarter counts as the present of its own row and as the past of the next.
    sides = F.explode(F.array(F.struct(F.lit(0).alias("late"), F.lit(1).alias("side")), F.struct(F.lit(1).alias("late"), F.lit(0).alias("side"))))
    both = totals.select("*", sides.alias("_as")).groupBy((F.col("_q") + F.col("_as.late")).alias("_q"), *segment).agg(
        *[F.sum(F.when(F.col("_as.side") == side, F.col(c)).otherwise(0)).alias(f"{c}{side}") for c in "sor" for side in (0, 1)]
    )
    shop_wide = both.groupBy("_q").agg(*[F.sum(f"{c}{side}").alias(f"{c.upper()}_{side}") for c in "sor" for side in (0, 1)])
    rows = both.join(F.broadcast(shop_wide.where("S_1 > 0")), "_q")  # one row per quarter

    def per(top: str, bottom: str) -> Column:
        return F.try_divide(F.col(top).cast("double"), F.col(bottom))

    k0, a0 = F.coalesce(per("o0", "s0"), per("O_0", "S_0")), F.coalesce(per("r0", "o0"), per("R_0", "O_0"))
    mix = (F.col("s1") - F.col("s0") * per("S_1", "S_0")) * k0 * a0
    conversion = (F.col("o1") - F.col("s1") * k0) * a0
    order_value = F.col("r1").cast("double") - F.col("o1") * a0
    first = [F.first(c).alias(c) for c in ("R_0", "R_1", "S_0", "S_1", "O_0")]
    found = rows.groupBy("_q").agg(*first, F.sum(mix).alias("mix"), F.sum(conversion).alias("conversion"), F.sum(order_value).alias("order_value"))

    def known(effect: Column, name: str) -> Column:
        return F.when(F.col("O_0") > 0, F.round(effect.cast("double"), 2)).alias(name)

    return found.select(
        F.expr("_q div 4").cast("int").alias("year"),
        (F.col("_q") % 4 + 1).cast("int").alias("quarter"),
        F.col("R_1").cast("decimal(22,2)").alias("revenue"),
        known(F.col("R_1") - F.col("R_0"), "revenue_change"),
        known(F.col("R_0").cast("double") * (per("S_1", "S_0") - 1), "traffic_effect"),
        known(F.col("mix"), "mix_effect"),
        known(F.col("conversion"), "conversion_effect"),
        known(F.col("order_value"), "order_value_effect"),
    )
