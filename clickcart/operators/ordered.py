"""Ordered steps within a group, safe for groups that hold a large share of all rows.

"The next pageview of a session" or "the earliest later visit of a user" need rows in order
within a group. A window partitioned by the group alone would send a whole group to one task,
and a crawler session can own a tenth of all pageviews. Here a group of more than ``width`` rows
is cut into blocks, ranges of ``order`` of equal length. A window runs inside each block, and a
second step over one summary row per block carries values across block edges. Only large groups
have such edges, so this step is tiny. The one large shuffle is keyed by (group, block), which
spreads a large group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 17

#: The block of a row: 0 in a group of at most ``width`` rows, from 1 on in a larger one. A row
#: without a key is a group of its own, with a negative number.
BLOCK = "_block"


def in_blocks(df: DataFrame, key: str, order: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``BLOCK``, the block of each row."""
    n, least, most = F.count(F.lit(1)), F.min(order).cast("double"), F.max(order).cast("double")
    large = df.groupBy(F.col(key).alias("_large")).agg(n.alias("_n"), least.alias("_least"), most.alias("_most"))
    large = large.where((F.col("_n") > width) & F.col("_large").isNotNull())
    length = (F.col("_most") - F.col("_least") + 1) / F.ceil(F.col("_n") / width)
    block = 1 + F.floor((F.col(order).cast("double") - F.col("_least")) / length)
    found = df.join(F.broadcast(large), F.col(key) == F.col("_large"), "left")
    alone = F.when(F.col(key).isNull(), -1 - F.abs(order))
    return found.select(*df.columns, F.coalesce(block, alone, F.lit(0)).alias(BLOCK))


def spread(df: DataFrame, rows: int, *keys: str, per_task: int = 250_000) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into tasks of about ``per_task`` rows, given that it has ``rows``.

    Aggregates by these and further keys then need no other shuffle, and their memory stays the
    same however large the table is.
    """
    return df.repartition(1 + rows // per_task, *keys)


def following_rows(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    prefixes: Sequence[str],
    width: int = DEFAULT_WIDTH,
    distinct: bool = False,
) -> DataFrame:
    """Add the next rows of the same ``key``, one for each of ``prefixes``, and its first row.

    Of each such row there are ``<prefix><order>`` and ``<prefix><column>``, NULL behind the last
    row; the first row has the prefix ``first_``. With ``distinct``, rows of equal ``order`` are
    copies and one of them stays. The result is partitioned by ``key`` and ``BLOCK``.
    """
    carried = [order, *[c for c in columns if c != order]]
    b = in_blocks(df.select(key, *carried), key, order, width)
    inside = Window.partitionBy(key, BLOCK).orderBy(order)
    if distinct:
        b = b.withColumn("_copy", F.coalesce(F.lag(order).over(inside) == F.col(order), F.lit(False))).where("NOT _copy")
    row, n = F.struct(*carried), len(prefixes)
    rows = b.select(
        key,
        BLOCK,
        *carried,
        *[F.lead(row, k).over(inside).alias(f"_ahead_{k}") for k in range(1, n + 1)],
        F.first(row).over(inside).alias("_first"),
        F.row_number().over(inside).alias("_pos"),
    )
    starts = rows.where((F.col(BLOCK) > 0) & (F.col("_pos") <= n)).groupBy(key, BLOCK).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    across = Window.partitionBy(key).orderBy(BLOCK)
    edges = starts.select(
        key,
        BLOCK,
        F.flatten(F.collect_list("_rows").over(across.rowsBetween(1, n))).alias("_behind"),
        F.first("_rows").over(across)[0].alias("_opening"),
    )
    # Rows that the block itself still has after this one; the others come from the next blocks.
    here = sum((F.col(f"_ahead_{k}").isNotNull().cast("int") for k in range(1, n + 1)), F.lit(0))
    joined = rows.join(F.broadcast(edges), [key, BLOCK], "left").select(
        key,
        BLOCK,
        *carried,
        *[F.coalesce(f"_ahead_{k}", F.get("_behind", k - 1 - here)).alias(f"_ahead_{k}") for k in range(1, n + 1)],
        F.coalesce("_opening", "_first").alias("_first"),
    )
    found = {**{p: f"_ahead_{k}" for k, p in enumerate(prefixes, 1)}, "first_": "_first"}
    return joined.select(key, BLOCK, *carried, *[F.col(f"{at}.{c}").alias(p + c) for p, at in found.items() for c in carried])


def next_row(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    width: int = DEFAULT_WIDTH,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><order>`` and ``<prefix><column>`` of the next row of the same ``key``.

    The next row is the one with the smallest greater ``order`` value; the last row of a key
    gets NULLs. Rows with equal ``order`` (copies) are neighbours of each other, so callers
    that must skip copies drop pairs where ``<prefix><order>`` equals ``order``.
    """
    carried = [order, *[c for c in columns if c != order]]
    return following_rows(df, key, order, columns, [prefix], width).select(key, *carried, *[prefix + c for c in carried])


def min_after(
    df: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``name``: the least ``value`` over rows of the same ``key`` with a greater ``order``.

    NULL values are skipped; ``name`` is NULL when no later row has a value. ``order`` must be
    unique within a key (remove copies first).
    """
    b = in_blocks(df.withColumn("_value", value), key, order, width)
    inside = Window.partitionBy(key, BLOCK).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = b.withColumn("_inside", F.min("_value").over(inside))
    blocks = b.where(F.col(BLOCK) > 0).groupBy(key, BLOCK).agg(F.min("_value").alias("_block_min"))
    across = Window.partitionBy(key).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select(key, BLOCK, F.min("_block_min").over(across).alias("_later"))
    joined = rows.join(F.broadcast(later), [key, BLOCK], "left")
    return joined.withColumn(name, F.least("_inside", "_later")).drop("_value", "_inside", "_later", BLOCK)


def max_before(
    df: DataFrame,
    key: str,
    order: str,
    value: Column,
    name: str,
    width: int = DEFAULT_WIDTH,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows of the same ``key`` with a smaller ``order``
    (or equal, with ``inclusive``). NULL values are skipped. ``order`` must be unique per key.
    """
    b = in_blocks(df.withColumn("_value", value), key, order, width)
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    rows = b.withColumn("_inside", F.max("_value").over(inside))
    blocks = b.where(F.col(BLOCK) > 0).groupBy(key, BLOCK).agg(F.max("_value").alias("_block_max"))
    across = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select(key, BLOCK, F.max("_block_max").over(across).alias("_earlier"))
    joined = rows.join(F.broadcast(earlier), [key, BLOCK], "left")
    return joined.withColumn(name, F.greatest("_inside", "_earlier")).drop("_value", "_inside", "_earlier", BLOCK)


def count_before(df: DataFrame, key: str, order: str, name: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``name``: how many rows of the same ``key`` have a smaller ``order``, which must be
    unique within a key. Rows without a key get a number without meaning."""
    b = in_blocks(df, key, order, width)
    rows = b.withColumn("_inside", F.row_number().over(Window.partitionBy(key, BLOCK).orderBy(order)) - 1)
    across = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = b.where(F.col(BLOCK) > 0).groupBy(key, BLOCK).count().select(key, BLOCK, F.sum("count").over(across).alias("_earlier_blocks"))
    joined = rows.join(F.broadcast(blocks), [key, BLOCK], "left")
    counted = F.col("_inside") + F.coalesce("_earlier_blocks", F.lit(0))
    return joined.withColumn(name, counted.cast("long")).drop("_inside", "_earlier_blocks", BLOCK)
