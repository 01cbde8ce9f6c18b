"""Ingest raw shop tables into clean tables, quarantining invalid and conflicting rows.

Each table is read with its declared schema; a file whose columns or types differ fails the
job before any work. A row fails validation when a required column is NULL or a value is out
of range; it goes to the quarantine table with the first failed rule as its reason. Identical
repeated rows are kept once. When one key appears in rows that differ in any column, all rows
of that key are quarantined as conflicting. Values are kept exactly as read.

Copies collapse in a map-side aggregate before any shuffle, so a row delivered a great many
times costs no more than one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.sources.schemas import TABLES
from clickcart.sources.store import read_current, write_version
from clickcart.sources.tables import check_files, read_table


@dataclass(frozen=True)
class Rules:
    """Validation of one table: required columns and named range checks."""

    required: tuple[str, ...]
    checks: tuple[tuple[str, str], ...] = ()


def _all(name: str) -> tuple[str, ...]:
    return tuple(f.name for f in TABLES[name][0].fields)


RULES: dict[str, Rules] = {
    "website_sessions": Rules(
        ("website_session_id", "created_at", "is_repeat_session", "device_type"),
        (("is_repeat_session_not_0_or_1", "is_repeat_session IN (0, 1)"),),
    ),
    "website_pageviews": Rules(("website_pageview_id", "created_at", "website_session_id")),
    "shop_orders": Rules(
        ("order_id", "created_at", "website_session_id", "primary_product_id", "items_purchased", "price_usd", "cogs_usd"),
        (
            ("items_purchased_below_1", "items_purchased >= 1"),
            ("negative_price_usd", "price_usd >= 0"),
            ("negative_cogs_usd", "cogs_usd >= 0"),
        ),
    ),
    "order_items": Rules(
        _all("order_items"),
        (
            ("is_primary_item_not_0_or_1", "is_primary_item IN (0, 1)"),
            ("negative_price_usd", "price_usd >= 0"),
            ("negative_cogs_usd", "cogs_usd >= 0"),
        ),
    ),
    "order_item_refunds": Rules(
        _all("order_item_refunds"), (("negative_refund_amount_usd", "refund_amount_usd >= 0"),)
    ),
    "products": Rules(_all("products")),
}


def failure_reason(rules: Rules) -> Column:
    """The first failed rule of a row as text, or NULL for a valid row."""
    reason = F.lit(None).cast("string")
    checks = [(f"null_{c}", F.col(c).isNull()) for c in rules.required]
    checks += [(name, ~F.coalesce(F.expr(cond), F.lit(True))) for name, cond in rules.checks]
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


@dataclass(frozen=True)
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def split_rows(raw: DataFrame, key: str, rules: Rules) -> Ingested:
    """Clean rows (one per key) and quarantined rows with a ``reason``, as lazy DataFrames."""
    columns = raw.columns
    distinct = raw.dropDuplicates()
    # Rows that contradict each other are all suspect, also where only one of them is valid.
    per_key = distinct.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    conflicting_keys = per_key.where(F.col("_versions") > 1).select(key)
    conflicting = distinct.join(conflicting_keys, key, "left_semi").withColumn("reason", F.lit("conflicting_rows"))
    marked = distinct.join(conflicting_keys, key, "left_anti").withColumn("reason", failure_reason(rules))
    clean = marked.where(F.col("reason").isNull()).select(*columns)
    invalid = marked.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return Ingested(clean=clean, quarantine=invalid.unionByName(conflicting.select(*columns, "reason")))


def ingest_table(spark: SparkSession, source_root: str, name: str, output_root: str) -> DataFrame:
    """Ingest table ``name`` from ``source_root`` into ``<output_root>/<name>`` and its quarantine
    into ``<output_root>/<name>_quarantine``; return the clean table as written.

    Each run writes a new version of both tables, so a rerun replaces the earlier result without
    deleting it and a stopped run leaves no partial table behind.
    """
    check_files(spark, source_root, name)
    raw = read_table(spark, source_root, name)
    _, key = TABLES[name]
    parts = split_rows(raw, key, RULES[name])
    root = output_root.rstrip("/")
    write_version(parts.quarantine, f"{root}/{name}_quarantine")
    write_version(parts.clean, f"{root}/{name}")
    return read_current(spark, f"{root}/{name}")


def load_products(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Load the product list as a small dimension table: one row per product id, as read."""
    check_files(spark, source_root, "products")
    raw = read_table(spark, source_root, "products")
    root = output_root.rstrip("/")
    write_version(raw.dropDuplicates().dropDuplicates(["product_id"]).coalesce(1), f"{root}/products")
    return read_current(spark, f"{root}/products")
