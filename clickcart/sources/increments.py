"""Incremental updates of curated tables: keyed upserts and appends of unseen keys.

Both keep every write immutable (see ``clickcart.sources.store``): applying the same batch
twice gives the same table, and a stop part way leaves an unfinished version that readers
ignore and the next attempt supersedes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.sources.store import _children, current_version, read_current, write_version


def one_row_per_key(batch: DataFrame, key: str) -> DataFrame:
    """One row per key; copies collapse, and of differing rows the greatest one wins, so the
    choice does not depend on partitioning."""
    cols = [c for c in batch.columns if c != key]
    return batch.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_r")).select(key, "_r.*")


def merge_increment(spark: SparkSession, table_root: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into the curated table at ``table_root``, keyed by ``key``.

    A batch row with a new key is inserted once; one with an existing key replaces that row.
    The merged table is written as a new version and returned as read back.
    """
    rows = one_row_per_key(batch, key).select(*batch.columns)
    if current_version(spark, table_root) is None:
        merged = rows
    else:
        current = read_current(spark, table_root).select(*batch.columns)
        merged = current.join(rows.select(key), key, "left_anti").unionByName(rows)
    write_version(merged, table_root)
    return read_current(spark, table_root)


def _batch_root(table_root: str, batch_id: str) -> str:
    return f"{table_root.rstrip('/')}/batch={batch_id}"


def read_appended(spark: SparkSession, table_root: str, exclude: str | None = None) -> DataFrame | None:
    """Union of the finished version of every batch of an append-only table (or None)."""
    parts = []
    for name in sorted(_children(spark, table_root)):
        if not name.startswith("batch=") or name == f"batch={exclude}":
            continue
        path = current_version(spark, f"{table_root.rstrip('/')}/{name}")
        if path is not None:
            parts.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, parts) if parts else None


def append_new_keys(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    key: str,
    batch_id: str,
    day_column: str = "created_at",
) -> DataFrame:
    """Append the rows of ``batch`` whose key is not yet in the table, each key once.

    Every batch is stored in its own folder, partitioned by the day of ``day_column``. A batch
    that already finished is not written again, so a rerun is a no-op; an unfinished one is
    written afresh. Returns the whole table after the append.

    Rows that share a key are copies, so they share their day: a batch key can only be present
    in the day partitions the batch itself covers. The check for present keys reads just those
    partitions, not the whole history.
    """
    columns = batch.columns
    if current_version(spark, _batch_root(table_root, batch_id)) is None:
        rows = one_row_per_key(batch, key).select(*columns).withColumn("day", F.to_date(day_column))
        existing = read_appended(spark, table_root, exclude=batch_id)
        if existing is not None:
            # The batch's distinct days: at most one value per calendar day it spans.
            days = [r.day for r in rows.select("day").distinct().collect()]
            present = existing.where(F.col("day").isin(days)).select(key, "day")
            rows = rows.join(present, [key, "day"], "left_anti")
        write_version(rows, _batch_root(table_root, batch_id), ["day"])
    table = read_appended(spark, table_root)
    return table.select(*columns)
