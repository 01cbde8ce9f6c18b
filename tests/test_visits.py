"""Visit tables and late touches on a few made-up visits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickcart.plans import attribution, cube, graph, visits
from clickcart.sources import schemas
from clickcart.sources.tables import ShopTables


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def make_shop(spark):
    def make(sessions, pageviews, orders) -> ShopTables:
        s = [(sid, _t(at), user, 0, source, None, None, "desktop", None) for sid, at, user, source in sessions]
        p = [(pid, _t(at), sid, "/home") for pid, at, sid in pageviews]
        o = [(oid, _t(at), sid, user, 1, 1, Decimal("60.00"), Decimal("20.00")) for oid, at, sid, user in orders]
        return ShopTables(
            website_sessions=spark.createDataFrame(s, schemas.WEBSITE_SESSIONS),
            website_pageviews=spark.createDataFrame(p, schemas.WEBSITE_PAGEVIEWS),
            shop_orders=spark.createDataFrame(o, schemas.SHOP_ORDERS),
            order_items=spark.createDataFrame([], schemas.ORDER_ITEMS),
            order_item_refunds=spark.createDataFrame([], schemas.ORDER_ITEM_REFUNDS),
            products=spark.createDataFrame([], schemas.PRODUCTS),
        )

    return make


def test_a_touch_recorded_before_the_ordering_session_counts_on_a_later_day(make_shop):
    shop = make_shop(
        [(1, "2014-01-05 10:00", 7, "socialbook"), (2, "2014-01-02 10:00", 7, None)], [], [(1, "2014-01-02 10:05", 2, 7)]
    )
    got = {r.channel: (r.attributed_orders, r.attributed_revenue) for r in attribution.linear_attribution(shop).collect()}
    assert got == {"paid_social": (0.5, 30.0), "direct_type_in": (0.5, 30.0)}


def test_exactly_the_timeout_continues_a_visit_over_midnight_and_sessions(make_shop):
    loads = [(1, "2014-01-01 23:40:00", 1), (2, "2014-01-02 00:10:00", 2), (3, "2014-01-02 00:40:01", 2), (3, "2014-01-02 00:40:01", 2)]
    loads += [(4, "2014-01-02 00:10:00", 3), (5, "2014-01-02 00:10:00", 9)]
    shop = make_shop([(1, "2014-01-01 23:40", 7, None), (2, "2014-01-02 00:10", 7, None), (3, "2014-01-02 00:10", None, None)], loads, [])
    got = {tuple(r) for r in visits.sessionize_pageviews(shop).collect()}
    ten = _t("2014-01-02 00:10:00")
    assert got == {
        (7, 1, _t("2014-01-01 23:40:00"), ten, 2, 2),
        (7, 2, _t("2014-01-02 00:40:01"), _t("2014-01-02 00:40:01"), 1, 1),
        (None, 3, ten, ten, 1, 1),
        (None, 9, ten, ten, 1, 1),
    }


def test_any_trace_from_the_cutoff_on_keeps_a_visitor_and_orders_always_stay(make_shop):
    sessions = [(n, "2013-03-01 10:00", n, None) for n in (1, 2, 3, 4)]
    loads = [(1, "2013-03-01 10:00", 1), (2, "2013-03-20 00:00", 2)]
    shop = make_shop(sessions, loads, [(1, "2013-03-01 10:05", 1, 1), (2, "2013-04-01 10:05", 3, 3)])
    users = visits.expired_users(shop)
    assert sorted(r.user_id for r in users.collect()) == [1, 4]
    cleaned = visits.without_users(shop, users)
    assert sorted(r.website_session_id for r in cleaned["website_sessions"].collect()) == [2, 3]
    assert sorted((r.order_id, r.user_id) for r in cleaned["shop_orders"].collect()) == [(1, None), (2, 3)]
    again = ShopTables(**cleaned, order_items=shop.items, order_item_refunds=shop.refunds, products=shop.products)
    assert visits.expired_users(again).isEmpty()


def test_a_refresh_writes_only_the_months_that_new_rows_touch(spark, make_shop, scratch_dir):
    sessions = [(1, "2014-01-05 10:00", 1, None), (2, "2014-02-05 10:00", 2, None), (3, "2014-03-05 10:00", 3, None)]
    before = make_shop(sessions[:2], [], [])
    after = make_shop(sessions, [], [(1, "2014-03-01 10:00", 1, 1)])
    cube.refresh_cube(before.sessions, before.orders, before.sessions, before.orders, scratch_dir)
    got = cube.refresh_cube(after.sessions, after.orders, after.sessions.where("website_session_id = 3"), after.orders, scratch_dir)
    assert sorted(got.collect(), key=str) == sorted(cube.kpi_cube(after.sessions, after.orders).collect(), key=str)
    written = spark.read.parquet(f"{scratch_dir}/v000002").select("month").distinct().collect()
    assert sorted(r.month for r in written) == [1, 3]


def test_page_ranks_do_not_store_urls_in_every_iteration(spark, make_shop):
    """Ad clicks leave urls of thousands of characters; these are made up for the test."""
    urls = [f"/home?gclid={n}{'x' * 3000}" for n in range(40)]
    loads = [(n, _t("2014-01-01"), n // 8, urls[n % 40]) for n in range(160)]
    tables = make_shop([], [], [])
    tables._opened["website_pageviews"] = spark.createDataFrame(loads, schemas.WEBSITE_PAGEVIEWS)
    folder = spark.sparkContext.getCheckpointDir()
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = lambda: fs.getContentSummary(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)).getLength()
    before = size()
    ranks = graph.page_graph_rank(tables).collect()
    assert {r.pageview_url for r in ranks} == set(urls)
    assert size() - before < 5 * sum(map(len, urls))
