"""Order and item operators: refunds per item and add-on items per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import TimeLike, in_time
from clickcart.sources.tables import dedupe


def item_refunds(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every item sold with each of its refunds, or once with NULL refund columns.

    Copies count once; refunds of unknown items are dropped. Both sides are keyed by item id,
    so the join needs no extra shuffle after removing copies.
    """
    i = dedupe(items, "order_item_id").select("order_item_id", "order_id", "product_id", "created_at", "price_usd")
    r = dedupe(refunds, "order_item_refund_id").select(
        "order_item_id",
        "order_item_refund_id",
        F.col("created_at").alias("refunded_at"),
        "refund_amount_usd",
    )
    return i.join(r, "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "created_at",
        "price_usd",
        "order_item_refund_id",
        "refunded_at",
        "refund_amount_usd",
    )


def cross_sell_pairs(orders: DataFrame, items: DataFrame, after: TimeLike | None = None) -> DataFrame:
    """Each order with each of its add-on items (``is_primary_item`` 0), or once with NULLs.

    Items are filtered to add-ons before the join, so orders without add-ons, and orders
    lacking item rows, keep one row.
    """
    o = in_time(orders, start=after, closed="neither") if after is not None else orders
    o = dedupe(o, "order_id").select("order_id", "primary_product_id")
    addons = dedupe(items.where(F.col("is_primary_item") == 0), "order_item_id").select(
        "order_id",
        F.col("order_item_id").alias("cross_sell_item_id"),
        F.col("product_id").alias("cross_sell_product_id"),
    )
    return o.join(addons, "order_id", "left")
