"""Hand-checked answers on eight made-up sessions that hold the awkward cases: a reload, two
orders in one session, an item refunded twice, visits at and just after midnight, a session
without pageviews and an unpaid visit from another site.

Pageview ``n`` of session ``s`` has id ``s * 100 + n`` and comes ``n - 1`` minutes after the
session starts. All rows are invented for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickcart.plans import growth, products, traffic, users
from clickcart.sources import schemas
from clickcart.sources.tables import ShopTables

G = "https://www.gsearch.example"
X = "https://blog.example"
A = "/the-classic-woolly-yak"
B = "/the-moonlit-cuddle-bear"
THANKS = "/thank-you-for-your-order"

SESSIONS = [
    (1, "2013-12-20 10:00", 1, 0, "gsearch", "nonbrand", "desktop", G, ["/home"]),
    (2, "2014-01-05 23:59", 2, 0, "gsearch", "nonbrand", "mobile", G,
     ["/lander-1", "/products", A, "/cart", "/shipping", "/billing", "/billing", THANKS]),
    (3, "2014-01-06 00:01", 2, 1, None, None, "mobile", None, ["/home", "/products"]),
    (4, "2014-01-10 09:00", 1, 1, "gsearch", "brand", "desktop", G, ["/home", "/products", A, B, "/cart"]),
    (5, "2014-01-31 23:58", 3, 0, "gsearch", "nonbrand", "desktop", G,
     ["/products", "/home", B, "/cart", "/shipping", "/billing-2", THANKS]),
    (6, "2014-02-10 12:00", 4, 0, "socialbook", "brand", "mobile", X, []),
    (7, "2014-03-01 00:00", 5, 0, None, None, "desktop", X, ["/lander-1", "/home"]),
    (8, "2014-03-01 00:01", 3, 1, None, None, "desktop", G, ["/home", A, "/products"]),
]
ORDERS = [
    (1, "2014-01-06 00:06", 2, 2, 1, 2, "60.00", "22.00"),
    (2, "2014-02-01 00:04", 5, 3, 2, 1, "55.50", "22.00"),
    (3, "2014-02-01 00:05", 5, 3, 1, 1, "40.00", "15.00"),
]
ITEMS = [
    (1, 1, 1, 1, "40.00", "15.00"),
    (2, 1, 4, 0, "20.00", "7.00"),
    (3, 2, 2, 1, "55.50", "22.00"),
    (4, 3, 1, 1, "40.00", "15.00"),
]
REFUNDS = [(1, 1, 1, "40.00"), (2, 1, 1, "40.00")]


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark) -> ShopTables:
    sessions, pageviews = [], []
    for sid, start, user, rep, src, cmp, dev, ref, path in SESSIONS:
        sessions.append((sid, _t(start), user, rep, src, cmp, None, dev, ref))
        for n, url in enumerate(path, start=1):
            pageviews.append((sid * 100 + n, _t(start) + dt.timedelta(minutes=n - 1), sid, url))
    order_time = {oid: _t(at) for oid, at, *_ in ORDERS}
    orders = [(oid, _t(at), sid, uid, p, n, Decimal(pr), Decimal(c)) for oid, at, sid, uid, p, n, pr, c in ORDERS]
    items = [(iid, order_time[oid], oid, p, prim, Decimal(pr), Decimal(c)) for iid, oid, p, prim, pr, c in ITEMS]
    refunds = [
        (rid, order_time[1] + dt.timedelta(days=3), iid, oid, Decimal(a)) for rid, iid, oid, a in REFUNDS
    ]
    products_rows = [(1, _t("2012-03-19 09:00"), "The Classic Woolly Yak")]
    return ShopTables(
        website_sessions=spark.createDataFrame(sessions, schemas.WEBSITE_SESSIONS),
        website_pageviews=spark.createDataFrame(pageviews, schemas.WEBSITE_PAGEVIEWS),
        shop_orders=spark.createDataFrame(orders, schemas.SHOP_ORDERS),
        order_items=spark.createDataFrame(items, schemas.ORDER_ITEMS),
        order_item_refunds=spark.createDataFrame(refunds, schemas.ORDER_ITEM_REFUNDS),
        products=spark.createDataFrame(products_rows, schemas.PRODUCTS),
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_orders_count_in_their_sessions_month(shop):
    got = rows(traffic.traffic_monthly(shop, before="2014-03-01"))
    assert got == [(2013, 12, 1, 0), (2014, 1, 3, 3)]


def test_a_reload_repeats_revenue_in_the_billing_test(shop):
    got = rows(traffic.billing_page_test(shop, start="2014-01-01", end="2014-03-01"))
    assert got == [("/billing", 1, 120.0), ("/billing-2", 1, 95.5)]


def test_billing_volume_counts_pageviews(shop):
    assert rows(traffic.billing_page_volume(shop, start="2014-01-01", end="2014-03-01")) == [(3,)]


def test_deduplicated_billing_views_count_revenue_and_sessions_once(shop):
    got = rows(traffic.billing_page_test(shop, start="2014-01-01", end="2014-03-01", dedupe=True))
    assert got == [("/billing", 1, 60.0), ("/billing-2", 1, 95.5)]
    assert rows(traffic.billing_page_volume(shop, start="2014-01-01", end="2014-03-01", dedupe=True)) == [(2,)]


def test_cart_clickthrough_counts_pairs_unless_deduplicated(shop):
    window = dict(cutover="2014-01-20", start="2014-01-01", end="2014-03-01")
    got = {r[0]: r for r in rows(products.cart_cross_sell_impact(shop, **window))}
    assert got["Pre_Cross_Sell"] == ("Pre_Cross_Sell", 2, 1.0, 0.5, 2.0, 60.0, 30.0)
    assert got["Post_Cross_Sell"] == ("Post_Cross_Sell", 1, 2.0, 2.0, 1.0, 47.75, 47.75)
    once = {r[0]: r for r in rows(products.cart_cross_sell_impact(shop, **window, dedupe=True, revenue="sum"))}
    assert once["Pre_Cross_Sell"] == ("Pre_Cross_Sell", 2, 1.0, 0.5, 2.0, 60.0, 30.0)
    assert once["Post_Cross_Sell"] == ("Post_Cross_Sell", 1, 1.0, 1.0, 1.0, 47.75, 95.5)


def test_sales_round_half_away_from_zero(shop):
    got = rows(products.sales_monthly(shop, before="2014-03-01"))
    assert got == [(2014, 1, 1, 60.0, 38.0), (2014, 2, 2, 96.0, 59.0)]


def test_two_refunds_repeat_an_item_and_empty_products_are_null(shop):
    got = rows(products.refund_rates(shop, before="2014-03-01"))
    jan = [r for r in got if r[:2] == (2014, 1)]
    assert jan == [(2014, 1, 2, 1.0, 0, None, 0, None, 1, 0.0)]
    once = [r for r in rows(products.refund_rates(shop, before="2014-03-01", dedupe=True)) if r[:2] == (2014, 1)]
    assert once == [(2014, 1, 1, 1.0, 0, None, 0, None, 1, 0.0)]


def test_the_window_keeps_its_last_midnight_only(shop):
    got = rows(users.repeat_visit_histogram(shop, start="2014-01-01", end="2014-03-01"))
    assert got == [(0, 3), (1, 1)]


def test_two_minutes_make_a_day_and_late_returns_count(shop):
    got = rows(users.time_to_return(shop, start="2014-01-01", end="2014-03-01"))
    assert got == [(15.0, 1, 29)]


def test_revenue_without_orders_is_null(shop):
    got = rows(users.new_vs_repeat_value(shop, start="2014-01-01", end="2014-03-01"))
    assert got == [(0, 4, 0.75, 38.88), (1, 2, 0.0, None)]


def test_an_anchor_that_is_the_last_page_is_no_clickthrough(shop):
    got = rows(growth.catalog_clickthrough(shop))
    assert got == [(2014, 1, 4, 0.75, 0.75), (2014, 3, 1, 0.0, 0.0)]


def test_an_unmatched_channel_forms_its_own_row(shop):
    got = {r[0]: (r[1], r[2]) for r in users.cohort_channel_mix(shop, start="2014-01-01", end="2014-03-01").collect()}
    assert got == {"paid_nonbrand": (2, 0), "direct_type_in": (0, 1), "paid_social": (1, 0), None: (1, 0)}
    mix = {r[0]: (r[1], r[2]) for r in users.repeat_channel_mix(shop, start="2014-01-01", end="2014-03-01").collect()}
    assert mix == {**got, "paid_brand": (0, 1)}


def test_landing_groups_follow_the_pages_seen(shop):
    got = {r[0]: r[1] for r in traffic.landing_funnel(shop, start="2013-01-01", end="2014-03-02").collect()}
    assert got == {"seen_homepage": 2, "seen_lander1": 1}


def test_a_paid_session_without_landing_pages_falls_in_the_error_group(shop):
    got = rows(traffic.landing_funnel(shop, source="socialbook", campaign="brand", start="2014-02-01", end="2014-03-01"))
    assert len(got) == 1
    label, sessions, first_rate, *later = got[0]
    assert (label, sessions, first_rate) == ("error", 1, 0.0)
    assert later and all(rate is None for rate in later)
