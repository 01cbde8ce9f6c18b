"""Launch effects and ordered journeys on small tables made here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickcart.plans.journeys import ordered_checkout_funnel
from clickcart.plans.launches import launch_causal_impact
from clickcart.sources import schemas
from clickcart.sources.tables import ShopTables

START = dt.datetime(2013, 1, 1)


def _launch_shop(spark, added: float) -> ShopTables:
    """700 days of growing, weekly traffic; from day 500 on a launch adds to the revenue per visit."""
    rng = random.Random(4)
    sessions, orders, n = [], [], 0
    for day in range(700):
        at = START + dt.timedelta(days=day, hours=12)
        visits = int((20 + day / 25) * (0.6 if at.weekday() > 4 else 1) * rng.uniform(0.9, 1.1))
        for _ in range(visits):
            n += 1
            sessions.append((n, at))
        revenue = visits * (3 + day / 400 + (added if day >= 500 else 0)) * rng.uniform(0.95, 1.05)
        orders.append((day, at, round(revenue, 2)))
    products = [(1, START), (2, START + dt.timedelta(days=500)), (3, START + dt.timedelta(days=690))]
    return ShopTables(
        website_sessions=spark.createDataFrame(sessions, "website_session_id long, created_at timestamp_ntz"),
        website_pageviews=None,
        shop_orders=spark.createDataFrame(orders, "order_id long, created_at timestamp_ntz, price_usd double"),
        order_items=None,
        order_item_refunds=None,
        products=spark.createDataFrame(products, "product_id int, created_at timestamp_ntz"),
    )


@pytest.mark.parametrize("added", [0.0, 1.5])
def test_a_planted_launch_effect_is_found_and_no_other(spark, added):
    rows = {r.product_id: r for r in launch_causal_impact(_launch_shop(spark, added)).collect()}
    launch = rows[2]
    assert launch.placebos > 20
    assert (launch.low > 0) == bool(added)
    assert launch.low <= launch.revenue * added / (3 + 530 / 400 + added) <= launch.high
    # Too few days lie before the first launch and after the last.
    assert rows[1].effect is None and rows[3].effect is None


def _reaches(hits, landing, steps, limit) -> int:
    """The last step of the best journey, by trying every start and always the earliest next hit."""
    best = 0
    for begun, url in hits:
        if url != landing:
            continue
        at, reached = begun, 1
        for pages in steps:
            later = [t for t, u in hits if u in pages and t >= at and (t - begun).total_seconds() <= limit]
            if not later:
                break
            at, reached = min(later), reached + 1
        best = max(best, reached)
    return best


def _shuffled_rows(node) -> int:
    """Rows that the plan below ``node`` shuffled when it ran."""
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_rows(node.children().apply(n)) for n in range(node.children().size()))


def test_ordered_funnel_shuffles_a_short_visit_once_for_each_grouping(spark):
    day = dt.datetime(2014, 5, 1)
    seen = [(dt.timedelta(minutes=40), "/home"), (dt.timedelta(minutes=45), "/products")]
    rows = [(2 * s + n, day + at, s, url) for s in range(100) for n, (at, url) in enumerate(seen)]
    pageviews = spark.createDataFrame(rows, schemas.WEBSITE_PAGEVIEWS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan keeps its exchanges
    try:
        funnel = ordered_checkout_funnel(ShopTables(None, pageviews, None, None, None, None))
        assert [r.sessions for r in funnel.collect() if r.landing_page == "/home"] == [100, 100, 0, 0, 0, 0, 0]
        assert 200 <= _shuffled_rows(funnel._jdf.queryExecution().executedPlan()) < 250
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ordered_funnel_equals_a_search_over_all_journeys(spark):
    rng = random.Random(9)
    steps, landings = [("/a",), ("/b", "/b2"), ("/c",)], ["/x", "/y"]
    urls = ["/x", "/y", "/a", "/b", "/b2", "/c", "/other", None]
    visits = {
        s: [(START + dt.timedelta(seconds=rng.randrange(0, 400, 20)), rng.choice(urls)) for _ in range(rng.randint(1, 25))]
        for s in range(150)
    }
    rows = [(n, at, s, url) for n, (s, at, url) in enumerate((s, at, url) for s, hits in visits.items() for at, url in hits)]
    pageviews = spark.createDataFrame(rows + rows[:50], schemas.WEBSITE_PAGEVIEWS)
    shop = ShopTables(None, pageviews, None, None, None, None)
    got = {(r.landing_page, r.step): r.sessions for r in ordered_checkout_funnel(shop, landings, steps, 60).collect()}
    reached = {(s, url): _reaches(hits, url, steps, 60) for s, hits in visits.items() for url in landings}
    assert got == {(url, n): sum(reached[s, url] >= n for s in visits) for url in landings for n in range(1, 5)}
