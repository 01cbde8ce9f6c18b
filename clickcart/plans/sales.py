"""Order, refund and customer-value reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions.expressions import exact_ratio, money_zero, month, month_start, plain_ratio, year
from clickcart.functions.shop import visit_channel
from clickcart.operators.sessions import SID, session_orders
from clickcart.sources.tables import ShopTables, dedupe

MONEY = "decimal(22,2)"


def refunds_per_order(refunds: DataFrame) -> DataFrame:
    """One row per order id with refunds: the sum of its distinct refunds' amounts."""
    per_refund = refunds.groupBy("order_id", "order_item_refund_id").agg(F.max("refund_amount_usd").alias("_amount"))
    return per_refund.groupBy("order_id").agg(F.sum("_amount").alias("refunded"))


def refund_latency(t: ShopTables) -> DataFrame:
    """Per product: refunds of known items and the calendar days from sale to refund."""
    r = dedupe(t.refunds, "order_item_refund_id").select("order_item_id", F.col("created_at").alias("refunded_at"))
    i = dedupe(t.items, "order_item_id").select("order_item_id", "product_id", "created_at")
    days = F.datediff(F.to_date("refunded_at"), F.to_date("created_at"))
    joined = r.join(i, "order_item_id", "inner").withColumn("_days", days)
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.avg("_days").cast("double").alias("avg_days"),
        F.min("_days").cast("int").alias("min_days"),
        F.max("_days").cast("int").alias("max_days"),
        F.count_if(F.col("_days") <= 30).alias("within_30_days"),
    )


def margin_by_channel_month(t: ShopTables) -> DataFrame:
    """Monthly revenue, cost, refunds and net margin per visit channel of the ordering session.

    Sessions matching no rule are 'other'; orders of unrecorded sessions are 'unknown'. Refunds
    count against their order, whatever the refund's time.
    """
    o = dedupe(t.orders, "order_id").select("order_id", SID, "created_at", "price_usd", "cogs_usd")
    s = dedupe(t.sessions, SID).select(SID, visit_channel("other").alias("_channel"))
    joined = (
        o.join(s, SID, "left")
        .join(refunds_per_order(t.refunds), "order_id", "left")
        .withColumn("channel", F.coalesce("_channel", F.lit("unknown")))
    )
    g = joined.groupBy(year().alias("year"), month().alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        money_zero(F.sum("price_usd")).alias("revenue"),
        money_zero(F.sum("cogs_usd")).alias("cogs"),
        money_zero(F.sum("refunded")).alias("refunded"),
    )
    return g.withColumn("net_margin", (F.col("revenue") - F.col("cogs") - F.col("refunded")).cast(MONEY))


def cross_sell_attach_monthly(t: ShopTables) -> DataFrame:
    """Monthly orders, the share with an add-on item (4 places) and the add-ons' revenue."""
    o = dedupe(t.orders, "order_id").select("order_id", "created_at")
    addons = (
        dedupe(t.items.where(F.col("is_primary_item") == 0), "order_item_id")
        .groupBy("order_id")
        .agg(F.sum("price_usd").alias("_addon_revenue"))
    )
    g = o.join(addons, "order_id", "left").groupBy(year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_addon_revenue").alias("orders_with_addon"),
        money_zero(F.sum("_addon_revenue")).alias("addon_revenue"),
    )
    return g.select(
        "year",
        "month",
        "orders",
        "orders_with_addon",
        exact_ratio(F.col("orders_with_addon"), F.col("orders"), 4).alias("attach_rate"),
        "addon_revenue",
    )


def refund_amounts_by_product_month(t: ShopTables) -> DataFrame:
    """Monthly refunds paid per product, by refund time; refunds of unknown items under NULL."""
    r = dedupe(t.refunds, "order_item_refund_id").select("order_item_id", "created_at", "refund_amount_usd")
    i = dedupe(t.items, "order_item_id").select("order_item_id", "product_id", F.col("price_usd").alias("_price"))
    joined = r.join(i, "order_item_id", "left")
    return joined.groupBy("product_id", year().alias("year"), month().alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_distinct("order_item_id").alias("refunded_items"),
        F.sum("refund_amount_usd").cast(MONEY).alias("refund_amount"),
        F.count_if(F.col("refund_amount_usd") == F.col("_price")).alias("full_refunds"),
    )


def product_sales_share_monthly(t: ShopTables) -> DataFrame:
    """Monthly orders, revenue and share of orders per primary product, with days since launch."""
    o = dedupe(t.orders, "order_id").select("created_at", "primary_product_id", "price_usd")
    g = o.groupBy(year().alias("year"), month().alias("month"), "primary_product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY).alias("revenue")
    )
    products = t.products.select(
        F.col("product_id").alias("primary_product_id"), "product_name", F.col("created_at").alias("_launched")
    ).dropDuplicates(["primary_product_id"])
    per_month = Window.partitionBy("year", "month")
    first_day = F.make_date("year", "month", F.lit(1))
    return g.join(products, "primary_product_id", "left").select(
        "year",
        "month",
        "primary_product_id",
        "product_name",
        "orders",
        "revenue",
        plain_ratio(F.col("orders"), F.sum("orders").over(per_month)).alias("order_share"),
        F.datediff(first_day, F.to_date("_launched")).cast("int").alias("days_since_launch"),
    )


def user_lifetime_value(t: ShopTables) -> DataFrame:
    """Per user: first visit, visits, orders, revenue, refunds and net revenue over all time.

    Orders belong to the user of the session that placed them; refunds to their order.
    """
    s = t.sessions.where(F.col("user_id").isNotNull())
    so = session_orders(s, t.orders, ["user_id", "created_at"])
    o = dedupe(t.orders, "order_id").select("order_id", SID)
    refunded = o.join(refunds_per_order(t.refunds), "order_id", "inner").groupBy(SID).agg(
        F.sum("refunded").alias("_refunded")
    )
    per = so.join(refunded, SID, "left")
    g = per.groupBy("user_id").agg(
        F.min_by("created_at", SID).alias("first_seen"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        money_zero(F.sum("revenue")).alias("revenue"),
        money_zero(F.sum("_refunded")).alias("refunded"),
    )
    return g.withColumn("net_revenue", (F.col("revenue") - F.col("refunded")).cast(MONEY))


def repeat_purchase_rate(t: ShopTables) -> DataFrame:
    """Buyers by month of their first order (lowest order id), and the share who bought again."""
    o = dedupe(t.orders.where(F.col("user_id").isNotNull()), "order_id")
    buyers = o.groupBy("user_id").agg(
        F.min_by("created_at", "order_id").alias("_first_at"), F.count(F.lit(1)).alias("_orders")
    )
    g = buyers.groupBy(month_start("_first_at").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
        F.sum("_orders").alias("_all_orders"),
    )
    return g.select(
        "first_order_month",
        "buyers",
        "repeat_buyers",
        plain_ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"),
        plain_ratio(F.col("_all_orders"), F.col("buyers")).alias("avg_orders"),
    )


def acquisition_cohort_retention(t: ShopTables) -> DataFrame:
    """Monthly acquisition cohorts (month of a user's lowest session id) and the share of each
    cohort active in every later calendar month.

    Sessions are first reduced to distinct (user, month) pairs, so the join to each user's
    cohort carries at most one row per user and month.
    """
    s = t.sessions.where(F.col("user_id").isNotNull())
    cohorts = s.groupBy("user_id").agg(month_start(F.min_by("created_at", SID)).alias("cohort_month"))
    active = s.groupBy("user_id", month_start("created_at").alias("_month")).agg(F.lit(1).alias("_x"))
    joined = active.join(cohorts, "user_id", "inner").withColumn(
        "months_since", F.months_between("_month", "cohort_month").cast("int")
    )
    g = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return g.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        plain_ratio(F.col("active_users"), F.col("cohort_users")).alias("retention"),
    )


def product_pair_affinity(t: ShopTables, products: Sequence[int] | None = None) -> DataFrame:
    """Support, confidence and lift of each ordered pair of products bought together.

    Each basket (order) is reduced to its distinct products, and its pairs are counted in rows,
    within each task first, so the plan is the same for any catalog. With ``products`` only
    pairs of these are reported; support still relates to all baskets.
    """
    items = t.items if products is None else t.items.where(F.col("product_id").isin(list(products)))
    baskets = items.groupBy("order_id").agg(F.collect_set("product_id").alias("_basket"))
    firsts = baskets.select(F.explode("_basket").alias("product_a"), "_basket")
    counts = firsts.select("product_a", F.explode("_basket").alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("_n"))
    # A product paired with itself counts the baskets that hold it.
    own = counts.where("product_a = product_b")
    of_a, of_b = own.select("product_a", F.col("_n").alias("_a")), own.select("product_b", F.col("_n").alias("_b"))
    pairs = counts.where("product_a <> product_b").join(of_a, "product_a").join(of_b, "product_b")
    total = t.items.groupBy("order_id").agg(F.lit(1)).agg(F.count("*").cast("double")).scalar()
    both = F.col("_n").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        F.col("_n").alias("orders_with_both"),
        (both / total).alias("support"),
        (both / F.col("_a")).alias("confidence"),
        ((both / F.col("_a")) / (F.col("_b") / total)).alias("lift"),
    )
