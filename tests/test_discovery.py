"""Traffic breaks, frequent product sets and shared audiences against searches of all possibilities."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np

from clickcart.plans.audiences import audience_overlap, refresh_audiences
from clickcart.plans.baskets import frequent_product_sets
from clickcart.plans.breaks import best_stretches, traffic_breaks
from clickcart.plans.sales import product_pair_affinity
from clickcart.sources import schemas
from clickcart.sources.tables import ShopTables


def _session(n: int, at: dt.datetime, user: int | None = None, source: str | None = None, campaign: str | None = None) -> dict:
    row = dict.fromkeys(f.name for f in schemas.WEBSITE_SESSIONS.fields)
    return row | {
        "website_session_id": n,
        "created_at": at,
        "user_id": user,
        "is_repeat_session": 0,
        "utm_source": source,
        "utm_campaign": campaign,
        "device_type": "mobile",
    }


def _cost(y: np.ndarray, cuts: tuple[int, ...], penalty: float) -> float:
    total = 0.0
    for begin, end in zip(cuts, [*cuts[1:], len(y)], strict=True):
        x = np.arange(end - begin)
        total += penalty + float(((y[begin:end] - np.polyval(np.polyfit(x, y[begin:end], 1), x)) ** 2).sum())
    return total


def test_stretches_cost_the_least_of_all_cuts():
    rng = np.random.default_rng(4)
    for _ in range(30):
        y = np.cumsum(rng.normal(0, 0.4, rng.integers(3, 13)))
        ways = [
            (0, *cuts)
            for n in range(len(y) // 3)
            for cuts in combinations(range(3, len(y) - 2), n)
            if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, len(y)), strict=True))
        ]
        assert tuple(best_stretches(y, 0.2, 3)) == min(ways, key=lambda cuts: _cost(y, cuts, 0.2))
    assert best_stretches(np.zeros(2), 0.2, 3) == []
    assert best_stretches(np.ones(12), 0.2, 3) == [0]


def test_a_planted_break_is_found_and_no_other(spark):
    counts = {"lost": [50] * 8 + [10] * 7, " Steady ": [20] * 15, None: [5, 5, 5, 5]}
    rows = [
        _session(10_000 * s + 100 * m + n, dt.datetime(2013 + m // 12, m % 12 + 1, 5), source=source)
        for s, (source, months) in enumerate(counts.items())
        for m, sessions in enumerate(months)
        for n in range(sessions)
    ]
    sessions = spark.createDataFrame(rows + rows[:70], schemas.WEBSITE_SESSIONS)
    found = {(r.source, r.first_month): r for r in traffic_breaks(ShopTables(sessions, None, None, None, None, None)).collect()}
    assert set(found) == {("lost", dt.date(2013, 2, 1)), ("lost", dt.date(2013, 9, 1)), ("steady", dt.date(2013, 2, 1))}
    fall = found["lost", dt.date(2013, 9, 1)]
    assert (fall.jump, fall.monthly_growth, fall.last_month) == (round(11 / 51 - 1, 4), 0, dt.date(2014, 2, 1))
    assert found["steady", dt.date(2013, 2, 1)].jump is None


def test_frequent_sets_equal_counting_all_subsets(spark):
    rng = random.Random(2)
    baskets = {n: set(rng.choices("abcdefg", [7, 6, 5, 4, 3, 2, 1], k=rng.randint(1, 8))) for n in range(200)}
    rows = [(n, p) for n, basket in baskets.items() for p in basket]
    items = spark.createDataFrame([*rows, *rows[:40], (None, "a"), (3, None), (999, None)], "basket long, product string")
    got = {tuple(r.products): r for r in frequent_product_sets(items, one_in=20).collect()}
    holding = {s: sum(set(s) <= b for b in baskets.values()) for n in range(1, 8) for s in combinations("abcdefg", n)}
    want = {s: n for s, n in holding.items() if len(s) > 2 and n * 20 >= 200}
    assert want and {s: r.baskets for s, r in got.items()} == want
    for products, row in got.items():
        expected = np.prod([holding[p,] / 200 for p in products])
        assert np.isclose(row.support, row.baskets / 200) and np.isclose(row.lift, row.support / expected)


def test_sets_are_searched_once(spark):
    items = spark.createDataFrame([(n, p) for n in range(20) for p in "abcd"], "basket long, product string")
    found = frequent_product_sets(items)
    # What is left to run starts from the stored sets, not from the search or the baskets.
    assert "FPGrowth" not in found._jdf.queryExecution().toRdd().toDebugString()
    assert found.count() == 5


def test_no_baskets_hold_no_sets(spark):
    assert frequent_product_sets(spark.createDataFrame([], "basket long, product string")).collect() == []


def test_pairs_of_a_large_catalog(spark):
    rng = random.Random(5)
    orders = {n: set(rng.sample(range(1000), 3)) for n in range(300)}
    items = spark.createDataFrame([(n, p) for n, o in orders.items() for p in o], "order_id long, product_id int")
    got = product_pair_affinity(ShopTables(None, None, None, items, None, None)).collect()
    assert {(r.product_a, r.product_b) for r in got} == {(a, b) for o in orders.values() for a in o for b in o if a != b}
    assert all(r.orders_with_both == sum({r.product_a, r.product_b} <= o for o in orders.values()) for r in got[:50])


def test_refreshed_audiences_equal_exact_overlaps(spark, scratch_dir):
    rng = random.Random(8)
    rows = [
        _session(n, dt.datetime(2014, 1, 1) + dt.timedelta(hours=rng.randrange(240)), rng.choice([None, *range(60)]), "x", rng.choice(["brand", "nonbrand", "other"]))
        for n in range(400)
    ]
    late = [r for r in rows if r["website_session_id"] % 5 == 0 and r["created_at"].day in (3, 9)]
    early = [r for r in rows if r not in late]
    everything, first, new = (spark.createDataFrame(r, schemas.WEBSITE_SESSIONS) for r in (rows, early, late))
    refresh_audiences(first, first, scratch_dir + "/audiences")
    stored = refresh_audiences(everything, new, scratch_dir + "/audiences")
    renewed = {r.day.day for r in spark.read.parquet(scratch_dir + "/audiences/v000002").select("day").distinct().collect()}
    assert renewed == {3, 9}
    for days in (range(1, 11), range(3, 5)):
        spans = stored.where(f"day(day) BETWEEN {days[0]} AND {days[-1]}").selectExpr("*", "1 AS span")
        (row,) = audience_overlap(spans, ["span"]).collect()
        users = {
            c: {r["user_id"] for r in rows if r["utm_campaign"] == c and r["created_at"].day in days} - {None} for c in ("brand", "nonbrand")
        }
        assert (row.channel_a, row.channel_b) == ("paid_brand", "paid_nonbrand")
        assert (row.users_a, row.users_b, row.users_both) == (len(users["brand"]), len(users["nonbrand"]), len(users["brand"] & users["nonbrand"]))
