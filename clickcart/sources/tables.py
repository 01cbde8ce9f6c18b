"""Reading the shop tables.

``ShopTables`` holds the six tables as lazy DataFrames and opens each one only when a report
first uses it, so a report pays for the file listing and schema check of its own tables alone.
Nothing is scanned until an action runs, and every report prunes columns and pushes its time
filters into the Parquet scan.

The raw tables may carry delivered copies: rows that share a key are identical. Reports remove
them inside the aggregation they already need (distinct counts, ``max`` flags, ``min_by``), so a
copy never costs an extra shuffle. Where a report needs each row once, ``distinct_*`` gives the
table reduced to one row per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickcart.sources.schemas import TABLES, check_schema


TableSource = DataFrame | Callable[[], DataFrame]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` (a file or folder)."""
    return os.path.join(root, f"{name}.parquet")


# (Spark application id, table path) pairs whose files already passed the schema check.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one shop table; with ``check``, fail unless it has the declared names and types.

    The check infers the schema from the Parquet footers, which costs a small Spark job. It
    runs once per application and path; later reads pass the declared schema and skip it.
    """
    declared, _ = TABLES[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, os.path.abspath(path) if "://" not in path else path)
    if key in _CHECKED:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    if check:
        check_schema(name, df.schema, declared)
        _CHECKED.add(key)
    return df


def check_files(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every file of a table has the declared columns and types.

    Spark takes a table's schema from one file and fills columns that another file lacks with
    NULLs. Here every footer is read, and one file of each layout found is held against the
    declared schema.
    """
    declared, _ = TABLES[name]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def layout(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    files = spark.read.schema(declared).parquet(table_path(root, name)).inputFiles()
    with ThreadPoolExecutor(32) as pool:
        layouts = dict(pool.map(layout, files))
    for file in layouts.values():
        check_schema(name, spark.read.parquet(file).schema, declared)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``. Rows sharing a key are copies, so any of them may stay."""
    return df.dropDuplicates([key])


class ShopTables:
    """The shop's six tables as raw DataFrames, each read on first use.

    Each argument is a DataFrame or a function of no arguments that returns one. ``read``
    passes functions, so a report opens (and schema-checks) only the tables it touches.
    """

    def __init__(
        self,
        website_sessions: TableSource,
        website_pageviews: TableSource,
        shop_orders: TableSource,
        order_items: TableSource,
        order_item_refunds: TableSource,
        products: TableSource,
    ) -> None:
        self._sources: dict[str, TableSource] = {
            "website_sessions": website_sessions,
            "website_pageviews": website_pageviews,
            "shop_orders": shop_orders,
            "order_items": order_items,
            "order_item_refunds": order_item_refunds,
            "products": products,
        }
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, root: str, check: bool = True) -> ShopTables:
        """The six tables under ``root`` (see ``table_path``), each read when first used."""
        return cls(**{name: partial(read_table, spark, root, name, check) for name in TABLES})

    def table(self, name: str) -> DataFrame:
        """Table ``name``, read now if it has not been read yet."""
        if name not in self._opened:
            source = self._sources[name]
            self._opened[name] = source if isinstance(source, DataFrame) else source()
        return self._opened[name]

    @property
    def website_sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @property
    def website_pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_item_refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sessions(self) -> DataFrame:
        return self.website_sessions

    @property
    def pageviews(self) -> DataFrame:
        return self.website_pageviews

    @property
    def orders(self) -> DataFrame:
        return self.shop_orders

    @property
    def items(self) -> DataFrame:
        return self.order_items

    @property
    def refunds(self) -> DataFrame:
        return self.order_item_refunds

    def distinct_sessions(self) -> DataFrame:
        return dedupe(self.website_sessions, "website_session_id")

    def distinct_pageviews(self) -> DataFrame:
        return dedupe(self.website_pageviews, "website_pageview_id")

    def distinct_orders(self) -> DataFrame:
        return dedupe(self.shop_orders, "order_id")

    def distinct_items(self) -> DataFrame:
        return dedupe(self.order_items, "order_item_id")

    def distinct_refunds(self) -> DataFrame:
        return dedupe(self.order_item_refunds, "order_item_refund_id")
