"""Session-level operators: orders per session, channel labels and before/after periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import TimeLike, ts
from clickcart.functions.shop import CHANNEL_RULES
from clickcart.sources.tables import dedupe

SID = "website_session_id"


def orders_per_session(orders: DataFrame, products: Sequence[int] = ()) -> DataFrame:
    """One row per session id with orders: ``orders``, ``items``, ``revenue``, ``cogs``.

    For each of ``products`` a column ``product_<n>_orders`` counts the orders whose primary
    product is ``n``. Copies of an order count once. The partial aggregates run before each
    shuffle, so a session with very many orders never lands whole in one task.
    """
    per_order = orders.groupBy(SID, "order_id").agg(
        F.max("items_purchased").alias("items_purchased"),
        F.max("price_usd").alias("price_usd"),
        F.max("cogs_usd").alias("cogs_usd"),
        F.max("primary_product_id").alias("primary_product_id"),
    )
    return per_order.groupBy(SID).agg(
        F.count("order_id").alias("orders"),
        F.sum("items_purchased").alias("items"),
        F.sum("price_usd").alias("revenue"),
        F.sum("cogs_usd").alias("cogs"),
        *[F.count_if(F.col("primary_product_id") == n).alias(f"product_{n}_orders") for n in products],
    )


def session_orders(
    sessions: DataFrame,
    orders: DataFrame,
    columns: list[str] | None = None,
    products: Sequence[int] = (),
) -> DataFrame:
    """One row per distinct session with its order count, items, revenue and cost.

    ``sessions`` should already carry the report's filters, so that they reach the scan.
    Sessions without orders keep 0 orders and 0 items; their revenue and cost stay NULL.
    ``columns`` picks the session columns to keep (all by default). Orders of unknown sessions
    drop out. Both sides end up hash-partitioned on the session id, so the join adds no shuffle.
    """
    s = dedupe(sessions, SID)
    if columns is not None:
        s = s.select(SID, *[c for c in columns if c != SID])
    o = orders_per_session(orders, products)
    joined = s.join(o, SID, "left")
    counts = ["orders", "items"] + [f"product_{n}_orders" for n in products]
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counts})


def classify_channel(sessions: DataFrame, rules: str = "visit", name: str = "channel_group") -> DataFrame:
    """Add ``name`` with the session's channel under rule set 'visit', 'order' or 'conversion'."""
    return sessions.withColumn(name, CHANNEL_RULES[rules]())


def label_period(time: str | Column, cutover: TimeLike, pre: str, post: str) -> Column:
    """``pre`` before ``cutover`` and ``post`` from it on; the cutover instant counts as after."""
    c = F.col(time) if isinstance(time, str) else time
    return F.when(c < ts(cutover), F.lit(pre)).otherwise(F.lit(post))
