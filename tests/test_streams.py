"""Streaming jobs give their batch answer after a stop and a resume.

Each table of the folder with odd rows (copies, NULLs, late rows) is cut into three Parquet
files in row order, so copies of a row can fall into different micro-batches and rows of any
time can arrive in any file.
A job first drains two files and stops; the third file then lands and the job resumes from its
checkpoint. The final result must equal a DuckDB query over the whole original table, with no
row counted twice or lost. Thresholds are lowered so that the alert jobs fire on this small
data.
"""

from __future__ import annotations

import os
import time
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickcart.sources.tables import read_table
from clickcart.streaming import jobs as streams


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def _cut(src: str, folder: str, parts: int = 3) -> list[tuple[str, object]]:
    """Three slices of table file ``src`` as (path in ``folder``, arrow table), not yet written."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    return [(os.path.join(folder, f"part-{k}.parquet"), table.slice(k * step, step)) for k in range(parts)]


def _write(part, path: str, days_ago: int) -> None:
    pq.write_table(part, path)
    written = time.time() - days_ago * 86400
    os.utime(path, (written, written))


def _run_in_two_steps(scratch: str, odd: str, tables: list[str], job, last_days_ago: int = 0) -> list[tuple]:
    """Land all but the last slice of every table, run ``job``, land the rest, run it again.

    The last slice's file gets a time ``last_days_ago`` days back.
    """
    folders, pending = {}, []
    for name in tables:
        folders[name] = os.path.join(scratch, "in", name)
        os.makedirs(folders[name])
        slices = _cut(os.path.join(odd, f"{name}.parquet"), folders[name])
        for path, part in slices[:-1]:
            _write(part, path, 0)
        pending.append(slices[-1])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    job(folders, out, ck)
    for path, part in pending:
        _write(part, path, last_days_ago)
    return [tuple(r) for r in job(folders, out, ck).collect()]


def _duck(odd: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ["website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _same(got: list[tuple], want: list[tuple]) -> None:
    def norm(rows):
        return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows), key=repr)

    assert norm(got) == norm(want)
    assert want, "the check needs rows"


CASES = {
    "pageview_dedup": (
        ["website_pageviews"],
        lambda spark, f, o, c: streams.stream_pageview_dedup(spark, f["website_pageviews"], o, c),
        "SELECT DISTINCT * FROM website_pageviews",
    ),
    "sessions_hourly": (
        ["website_sessions"],
        lambda spark, f, o, c: streams.stream_sessions_hourly(spark, f["website_sessions"], o, c),
        "SELECT date_trunc('hour', created_at), utm_source, COUNT(DISTINCT website_session_id) "
        "FROM website_sessions GROUP BY 1, 2",
    ),
    "orders_revenue_hourly": (
        ["shop_orders"],
        lambda spark, f, o, c: streams.stream_orders_revenue_hourly(spark, f["shop_orders"], o, c),
        "WITH o AS (SELECT DISTINCT * FROM shop_orders) "
        "SELECT date_trunc('hour', created_at), COUNT(*), SUM(price_usd), SUM(items_purchased) FROM o GROUP BY 1",
    ),
    "session_order_join": (
        ["website_sessions", "shop_orders"],
        lambda spark, f, o, c: streams.stream_session_order_join(spark, f["website_sessions"], f["shop_orders"], o, c),
        "WITH s AS (SELECT DISTINCT * FROM website_sessions), o AS (SELECT DISTINCT * FROM shop_orders) "
        "SELECT o.order_id, o.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type, "
        "o.price_usd, epoch(o.created_at)::BIGINT - epoch(s.created_at)::BIGINT FROM o JOIN s USING (website_session_id)",
    ),
    "funnel_daily": (
        ["website_pageviews"],
        lambda spark, f, o, c: streams.stream_funnel_daily(spark, f["website_pageviews"], o, c),
        "WITH s AS (SELECT website_session_id, CAST(arg_min(created_at, website_pageview_id) AS DATE) AS d, "
        "max((pageview_url = '/products')::INT) AS a, max((pageview_url = '/cart')::INT) AS b, "
        "max((pageview_url IN ('/billing', '/billing-2'))::INT) AS c, "
        "max((pageview_url = '/thank-you-for-your-order')::INT) AS e FROM website_pageviews GROUP BY 1) "
        "SELECT d, COUNT(*), SUM(a), SUM(b), SUM(c), SUM(e) FROM s GROUP BY 1",
    ),
    "refund_alerts": (
        ["order_item_refunds"],
        lambda spark, f, o, c: streams.stream_refund_alerts(
            spark, f["order_item_refunds"], read_table(spark, ODD[0], "order_items"), o, c, threshold=1
        ),
        "WITH r AS (SELECT DISTINCT * FROM order_item_refunds), "
        "i AS (SELECT DISTINCT order_item_id, product_id FROM order_items) "
        "SELECT product_id, CAST(r.created_at AS DATE), COUNT(*) AS n, SUM(refund_amount_usd) "
        "FROM r JOIN i USING (order_item_id) GROUP BY 1, 2 HAVING n >= 1",
    ),
    "crawler_alerts": (
        ["website_pageviews"],
        lambda spark, f, o, c: streams.stream_crawler_alerts(spark, f["website_pageviews"], o, c, limit=4),
        "SELECT website_session_id, time_bucket(INTERVAL 10 MINUTE, created_at) AS w, "
        "COUNT(DISTINCT website_pageview_id) AS n FROM website_pageviews GROUP BY 1, 2 HAVING n > 4",
    ),
    "active_sessions": (
        ["website_pageviews"],
        lambda spark, f, o, c: streams.stream_active_sessions(spark, f["website_pageviews"], o, c),
        "SELECT time_bucket(INTERVAL 5 MINUTE, created_at), COUNT(DISTINCT website_session_id), "
        "COUNT(DISTINCT website_pageview_id) FROM website_pageviews GROUP BY 1",
    ),
}

# The folder of odd rows, set by the test for the refund case's static items table.
ODD: list[str] = []


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_resumes_to_its_batch_answer(spark, odd, scratch_dir, case):
    ODD[:] = [odd]
    tables, job, sql = CASES[case]
    got = _run_in_two_steps(scratch_dir, odd, tables, lambda f, o, c: job(spark, f, o, c))
    _same(got, _duck(odd, sql))


@pytest.mark.parametrize("case", sorted(CASES))
def test_files_with_an_old_time_count(spark, odd, scratch_dir, case):
    """The files that land last keep a time 30 days before that of the first ones."""
    ODD[:] = [odd]
    tables, job, sql = CASES[case]
    got = _run_in_two_steps(scratch_dir, odd, tables, lambda f, o, c: job(spark, f, o, c), last_days_ago=30)
    _same(got, _duck(odd, sql))


BACKLOG = sorted(CASES)


@pytest.mark.parametrize("case", BACKLOG)
def test_a_backlog_of_small_files_is_one_batch(spark, odd, scratch_dir, case):
    ODD[:] = [odd]
    tables, job, sql = CASES[case]
    folders = {name: os.path.join(scratch_dir, name) for name in tables}
    for name, folder in folders.items():
        os.makedirs(folder)
        for path, part in _cut(os.path.join(odd, f"{name}.parquet"), folder, 6):
            _write(part, path, 0)
    ck = os.path.join(scratch_dir, "ck")
    _same([tuple(r) for r in job(spark, folders, os.path.join(scratch_dir, "out"), ck).collect()], _duck(odd, sql))
    assert [f for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit()] == ["0"]


def test_an_unfinished_write_is_left_out_and_made_up_for(spark, scratch_dir):
    rows = spark.range(7).withColumn("created_at", F.lit("2014-02-03").cast("timestamp_ntz"))
    # What a stopped write leaves: files, but no marker.
    first = rows.where("id < 5")
    first.write.parquet(f"{scratch_dir}/epoch=000000000000/attempt=0/part")
    assert streams.read_epochs(spark, scratch_dir, rows.schema).count() == 0
    for _ in range(2):
        assert streams.land_rows(first.unionAll(first), "id", scratch_dir, 0).count() == 5
    assert streams.land_rows(rows, "id", scratch_dir, 1).count() == 2
    assert streams.read_epochs(spark, scratch_dir, rows.schema).count() == 7


def test_windows_do_not_depend_on_the_time_zone(spark):
    """02:37 does not exist in New York on the day its clocks change."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2014-03-09 02:37:12.5' AS t")
        got = df.select(*[streams.window_start("t", m).cast("string") for m in (5, 10, 60)]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == ("2014-03-09 02:35:00", "2014-03-09 02:30:00", "2014-03-09 02:00:00")
