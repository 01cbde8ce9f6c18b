"""Declared schemas of the shop tables.

Every table is flat. Ids are 64-bit and rise with the time a row was recorded, times are
zone-less (``timestamp_ntz``) and money is ``decimal(12,2)`` US dollars. Nullability follows
what the shop guarantees; the readers compare names and types only, because Parquet writers
differ in how they mark nullability.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

WEBSITE_SESSIONS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("is_repeat_session", T.IntegerType(), False),
        T.StructField("utm_source", T.StringType(), True),
        T.StructField("utm_campaign", T.StringType(), True),
        T.StructField("utm_content", T.StringType(), True),
        T.StructField("device_type", T.StringType(), False),
        T.StructField("http_referer", T.StringType(), True),
    ]
)

WEBSITE_PAGEVIEWS = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("website_session_id", T.LongType(), False),
        T.StructField("pageview_url", T.StringType(), True),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("website_session_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("primary_product_id", T.IntegerType(), False),
        T.StructField("items_purchased", T.IntegerType(), False),
        T.StructField("price_usd", MONEY, False),
        T.StructField("cogs_usd", MONEY, False),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("product_id", T.IntegerType(), False),
        T.StructField("is_primary_item", T.IntegerType(), False),
        T.StructField("price_usd", MONEY, False),
        T.StructField("cogs_usd", MONEY, False),
    ]
)

ORDER_ITEM_REFUNDS = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("order_item_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("refund_amount_usd", MONEY, False),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("product_name", T.StringType(), False),
    ]
)

# Table name -> (declared schema, key column). Rows that share a key are delivered copies.
TABLES: dict[str, tuple[T.StructType, str]] = {
    "website_sessions": (WEBSITE_SESSIONS, "website_session_id"),
    "website_pageviews": (WEBSITE_PAGEVIEWS, "website_pageview_id"),
    "shop_orders": (SHOP_ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "order_item_refunds": (ORDER_ITEM_REFUNDS, "order_item_refund_id"),
    "products": (PRODUCTS, "product_id"),
}


# Optional date partition column: a table stored in ``day=YYYY-MM-DD`` folders, where ``day`` is
# the date of ``created_at``, carries it after its declared columns.
DAY = "day"


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has exactly the declared names and types.

    A trailing ``day`` date column, the partition column of a day-partitioned table, is allowed.
    """
    fields = list(actual.fields)
    if fields and fields[-1].name == DAY and isinstance(fields[-1].dataType, T.DateType):
        fields = fields[:-1]
    got = [(f.name, f.dataType) for f in fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(
            f"{name}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
