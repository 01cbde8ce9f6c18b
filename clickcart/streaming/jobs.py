"""Structured Streaming jobs over the shop's tables read as streams of files.

Every job takes the folder (or file pattern) of a table, an output folder and a checkpoint
folder. ``run`` drains what is available (``availableNow``) and stops; on a cluster the same
query runs with a processing-time trigger. After a stop the query resumes from its checkpoint.

Results are exact whatever order and however late files arrive, because nothing depends on a
watermark. A micro-batch first lands the rows whose id has not landed before (``land_rows``);
ids rise with time, so only the landed files of the batch's own range of ids are looked up.
Live counts are then sums over the new rows alone: each micro-batch writes its own counts, and
readers add them up. So all state lies in tables, and none has to fit in memory.

A micro-batch takes waiting files up to a size, not a number, so that a backlog of many small
files costs a few batches, and a live stream still takes each file as it comes.

A micro-batch writes to ``<output>/epoch=<n>/attempt=<k>``. One replayed after a stop finds a
finished attempt and skips it, or writes a new attempt beside an unfinished one, which readers
leave out.

Recorded times are zone-less wall-clock times; windows are cut from them directly, so results
do not depend on the session's time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcart.functions import shop
from clickcart.functions.expressions import flag_any, url_in
from clickcart.sources.increments import one_row_per_key
from clickcart.sources.schemas import ORDER_ITEM_REFUNDS, SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS
from clickcart.sources.store import _children, _fs, is_complete

SID = "website_session_id"
PVID = "website_pageview_id"
#: Bytes of waiting files that a micro-batch takes; one larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table as a stream of its files, in file order, with its declared schema.

    ``path`` is a folder of Parquet files, a glob pattern, or a single file. Files count however
    old their time is, for restored and copied files often keep an old one.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).option("maxFileAge", "36500d")
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A file source takes folders or glob patterns; a one-character class turns the file
        # name into a pattern that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def window_start(col: str, minutes: int) -> Column:
    """The start of the window of ``minutes`` (a divisor of 60) that a zone-less time lies in."""
    past = F.minute(col) % minutes
    return F.col(col) - F.make_dt_interval(F.lit(0), F.lit(0), past, F.expr(f"extract(SECOND FROM {col})"))


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _finished(spark: SparkSession, root: str) -> dict[int, str]:
    """The finished attempt of each epoch under ``root``."""
    fs, p = _fs(spark, f"{root}/epoch=*/attempt=*/_SUCCESS")
    folders = [str(f.getPath().getParent().toString()) for f in fs.globStatus(p) or []]
    return {int(f.rsplit("/epoch=", 1)[1].split("/")[0]): f for f in sorted(folders)}


def _write_epoch(rows: DataFrame, root: str, epoch: int) -> None:
    """Write the rows of an epoch, unless an attempt at it has finished already."""
    spark, path = rows.sparkSession, f"{root}/epoch={epoch:012d}"
    attempts = sorted(int(n.split("=")[1]) for n in _children(spark, path) if n.startswith("attempt="))
    if not any(is_complete(spark, f"{path}/attempt={a}") for a in attempts):
        rows.write.mode("errorifexists").parquet(f"{path}/attempt={(attempts[-1] + 1) if attempts else 0}")


def read_epochs(spark: SparkSession, root: str, schema, epochs: Callable[[int], bool] = lambda _: True) -> DataFrame:
    """The rows that finished epochs wrote under ``root``; none before the first."""
    paths = [path for epoch, path in _finished(spark, root).items() if epochs(epoch)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())


def _within(rows: DataFrame, column: str) -> Column:
    """That ``column`` lies in the range of its values in ``rows``. Ids rise with time, so the
    statistics of Parquet files let Spark skip most of a landed table."""
    least, most = rows.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(least, most)


def land_rows(batch: DataFrame, key: str, root: str, epoch: int) -> DataFrame:
    """Store the rows of a micro-batch whose ``key`` has not landed in an earlier one, each key
    once, and return them as read back. Rows that share a key are copies."""
    finished = _finished(batch.sparkSession, root)
    if epoch not in finished:
        new = one_row_per_key(batch, key).select(*batch.columns)
        if any(e < epoch for e in finished):
            landed = read_epochs(batch.sparkSession, root, batch.schema, lambda e: e < epoch).where(_within(batch, key))
            new = new.join(landed.select(key), key, "left_anti")
        _write_epoch(new, root, epoch)
    return read_epochs(batch.sparkSession, root, batch.schema, lambda e: e == epoch)


def _each_batch(stream: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None]) -> None:
    """Drain a stream, handing every micro-batch with its number to ``work``."""
    run(stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _live_sums(
    rows: DataFrame,
    key: str,
    counted: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Sums per group over the distinct rows of a stream.

    ``counted`` aggregates rows to the columns ``by`` and sums of a fixed type. It runs on the new
    rows of each micro-batch, and the reader adds its results up.
    """
    root = output.rstrip("/")
    schema = counted(rows.sparkSession.createDataFrame([], rows.schema)).schema

    def work(batch: DataFrame, epoch: int) -> None:
        _write_epoch(counted(land_rows(batch, key, f"{root}/rows", epoch)), f"{root}/sums", epoch)

    _each_batch(rows, checkpoint, work)
    sums = read_epochs(rows.sparkSession, f"{root}/sums", schema)
    return sums.groupBy(*by).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in by])


def stream_pageview_dedup(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Land pageviews in a curated table, each id once."""
    _each_batch(read_stream(spark, source, WEBSITE_PAGEVIEWS), checkpoint, lambda batch, epoch: land_rows(batch, PVID, output, epoch))
    return read_epochs(spark, output, WEBSITE_PAGEVIEWS)


def stream_sessions_hourly(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Hourly distinct sessions per traffic source, updated as sessions arrive."""
    sessions = read_stream(spark, source, WEBSITE_SESSIONS).select(SID, "created_at", "utm_source")

    def hourly(rows: DataFrame) -> DataFrame:
        return rows.groupBy(window_start("created_at", 60).alias("hour_start"), "utm_source").agg(F.count(F.lit(1)).alias("sessions"))

    return _live_sums(sessions, SID, hourly, ["hour_start", "utm_source"], output, checkpoint)


def stream_orders_revenue_hourly(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Hourly orders, revenue and items; a late-recorded order updates its own hour however late."""
    orders = read_stream(spark, source, SHOP_ORDERS).select("order_id", "created_at", "price_usd", "items_purchased")

    def hourly(rows: DataFrame) -> DataFrame:
        return rows.groupBy(window_start("created_at", 60).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").cast("decimal(22,2)").alias("revenue"),
            F.sum("items_purchased").cast("long").alias("items"),
        )

    return _live_sums(orders, "order_id", hourly, ["hour_start"], output, checkpoint)


def stream_session_order_join(spark: SparkSession, sessions: str, orders: str, output: str, checkpoint: str) -> DataFrame:
    """A table of orders enriched with their session's start, source, campaign and device.

    Both tables are one stream. An order whose session has landed is enriched at once; any other
    waits in a table of its own until its session arrives, however much later.
    """
    root = output.rstrip("/")
    source = ["utm_source", "utm_campaign", "device_type"]
    visits = read_stream(spark, sessions, WEBSITE_SESSIONS).select(F.struct(SID, "created_at", *source).alias("visit"))
    sales = read_stream(spark, orders, SHOP_ORDERS).select(F.struct("order_id", SID, "created_at", "price_usd").alias("sale"))
    both = visits.unionByName(sales, allowMissingColumns=True)
    visit, sale = both.schema["visit"].dataType, both.schema["sale"].dataType

    def enriched(orders: DataFrame, visits: DataFrame) -> DataFrame:
        seconds = F.timestamp_diff("SECOND", "session_start", "created_at").alias("seconds_to_order")
        found = orders.join(visits.withColumnRenamed("created_at", "session_start"), SID)
        return found.select("order_id", SID, "session_start", *source, "price_usd", seconds)

    def work(batch: DataFrame, epoch: int) -> None:
        new_visits = land_rows(batch.where("visit IS NOT NULL").select("visit.*"), SID, f"{root}/visits", epoch)
        new_sales = land_rows(batch.where("sale IS NOT NULL").select("sale.*"), "order_id", f"{root}/sales", epoch)
        known = read_epochs(spark, f"{root}/visits", visit, lambda e: e <= epoch).where(_within(new_sales, SID))
        waiting = read_epochs(spark, f"{root}/waiting", sale, lambda e: e < epoch)
        _write_epoch(new_sales.join(known, SID, "left_anti"), f"{root}/waiting", epoch)
        _write_epoch(enriched(new_sales, known).unionAll(enriched(waiting, new_visits)), f"{root}/enriched", epoch)

    _each_batch(both, checkpoint, work)
    none = enriched(spark.createDataFrame([], sale), spark.createDataFrame([], visit))
    return read_epochs(spark, f"{root}/enriched", none.schema)


FUNNEL = [
    ("to_products", [shop.PRODUCTS]),
    ("to_cart", [shop.CART]),
    ("to_billing", [shop.BILLING, shop.BILLING_2]),
    ("to_thank_you", [shop.THANK_YOU]),
]


def stream_funnel_daily(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Daily sessions reaching the catalog, cart, billing and confirmation pages.

    Each micro-batch writes the state of the sessions it has pageviews of: the lowest pageview
    with its date, and the steps seen. Pageviews of a session that arrive later, in any order and
    however late, add a state of their own. Lowest pageview and steps seen are a minimum and
    maxima, so the reader merges all states of a session into its exact final one, and copies of
    a pageview change nothing. No session is ever closed, and none is held in memory.
    """
    root, steps = output.rstrip("/"), [name for name, _ in FUNNEL]
    first = F.struct(F.min(PVID).alias(PVID), F.min_by("day", PVID).alias("day")).alias("_first")

    def states(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("day", F.to_date("created_at"))
        return rows.groupBy(SID).agg(first, *[flag_any(url_in(urls)).alias(name) for name, urls in FUNNEL])

    pageviews = read_stream(spark, source, WEBSITE_PAGEVIEWS)
    _each_batch(pageviews, checkpoint, lambda batch, epoch: _write_epoch(states(batch), root, epoch))
    stored = read_epochs(spark, root, states(spark.createDataFrame([], WEBSITE_PAGEVIEWS)).schema)
    sessions = stored.select(SID, "_first.*", *steps).groupBy(SID).agg(first, *[F.max(name).alias(name) for name in steps])
    return sessions.groupBy(F.col("_first.day").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(name).cast("long").alias(name) for name in steps]
    )


def stream_refund_alerts(
    spark: SparkSession, refunds: str, items: DataFrame, output: str, checkpoint: str, threshold: int = 3
) -> DataFrame:
    """Alert rows for (product, refund day) pairs with at least ``threshold`` refunds.

    Refunds stream in and are matched to the items table; refunds of unknown items are ignored
    and copies count once. A row shows when its day reaches the threshold and rises as more
    refunds of that day arrive.
    """
    stream = read_stream(spark, refunds, ORDER_ITEM_REFUNDS).select("order_item_refund_id", "created_at", "order_item_id", "refund_amount_usd")

    def daily(rows: DataFrame) -> DataFrame:
        # Only the batch's own items have to be freed of copies.
        refunded = items.select("order_item_id", "product_id").join(rows.select("order_item_id").distinct(), "order_item_id")
        return (
            rows.join(refunded.dropDuplicates(["order_item_id"]), "order_item_id")
            .groupBy("product_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount_usd").cast("decimal(22,2)").alias("refund_amount"))
        )

    return _live_sums(stream, "order_item_refund_id", daily, ["product_id", "day"], output, checkpoint).where(F.col("refunds") >= threshold)


def _pageviews_per_window(spark: SparkSession, source: str, output: str, checkpoint: str, minutes: int) -> DataFrame:
    """Distinct pageviews per session and window of ``minutes``, kept up to date by a stream."""
    pageviews = read_stream(spark, source, WEBSITE_PAGEVIEWS).select(PVID, SID, "created_at")

    def per_window(rows: DataFrame) -> DataFrame:
        return rows.groupBy(SID, window_start("created_at", minutes).alias("window_start")).agg(F.count(F.lit(1)).alias("pageviews"))

    return _live_sums(pageviews, PVID, per_window, [SID, "window_start"], output, checkpoint)


def stream_crawler_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, limit: int = 20) -> DataFrame:
    """Sessions with more than ``limit`` distinct pageviews in a ten-minute window.

    The counts are published with every micro-batch, so an alert shows as soon as a window
    exceeds ``limit`` and rises with later pageviews, however late they arrive.
    """
    return _pageviews_per_window(spark, source, output, checkpoint, 10).where(F.col("pageviews") > limit)


def stream_active_sessions(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Distinct sessions and pageviews per five-minute window; late rows update their window."""
    return _pageviews_per_window(spark, source, output, checkpoint, 5).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("active_sessions"), F.sum("pageviews").cast("long").alias("pageviews")
    )
