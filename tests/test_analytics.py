"""Statistical views checked against brute-force answers computed outside Spark.

Significance tests and quantiles are recomputed from DuckDB counts in plain Python; PageRank
by a NumPy power iteration over moves found by sorting pageviews; Markov removal effects by
iterating a hand-derived transition matrix on made-up visitor paths.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from clickcart.plans import attribution, experiments, graph
from clickcart.sources import schemas
from clickcart.sources.tables import ShopTables

TABLES = ["website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds"]


def _duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _z_test(n1, c1, n2, c2) -> tuple:
    r1, r2 = c1 / n1, c2 / n2
    p = (c1 + c2) / (n1 + n2)
    z = (r2 - r1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    return r1, r2, r2 - r1, z, math.erfc(abs(z) / math.sqrt(2))


LANDING_ARMS = """
WITH start AS (SELECT min(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'),
paid AS (SELECT DISTINCT website_session_id FROM website_sessions
         WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
land AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS arm FROM website_pageviews
         WHERE pageview_url IN ('/home', '/lander-1') AND website_pageview_id >= (SELECT id FROM start)
           AND created_at < '2012-07-28' AND website_session_id IN (SELECT * FROM paid) GROUP BY 1)
SELECT arm, website_session_id FROM land
"""

BILLING_ARMS = """
SELECT DISTINCT pageview_url AS arm, website_session_id FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2') AND created_at > '2012-09-10' AND created_at < '2012-11-10'
"""


def _arm_counts(con, arms_sql: str) -> dict:
    rows = con.execute(
        f"WITH a AS ({arms_sql}), o AS (SELECT DISTINCT website_session_id FROM shop_orders) "
        "SELECT arm, COUNT(*), COUNT(o.website_session_id) FROM a LEFT JOIN o USING (website_session_id) GROUP BY 1"
    ).fetchall()
    return {arm: (n, c) for arm, n, c in rows}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "test,arms_sql,control,variant",
    [("landing", LANDING_ARMS, "/home", "/lander-1"), ("billing", BILLING_ARMS, "/billing", "/billing-2")],
)
def test_significance_matches_a_hand_computed_z_test(spark, data_root, folder_name, test, arms_sql, control, variant):
    folder = os.path.join(data_root, folder_name)
    counts = _arm_counts(_duck(folder), arms_sql)
    want = _z_test(*counts[control], *counts[variant])
    t = ShopTables.read(spark, folder)
    run = experiments.landing_test_significance if test == "landing" else experiments.billing_test_significance
    got = run(t).collect()
    assert len(got) == 1
    assert all(math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12) for g, w in zip(tuple(got[0]), want))


def test_bootstrap_interval_is_reproducible_and_holds_the_observed_lift(spark, sf_mid):
    t = ShopTables.read(spark, sf_mid)
    first = experiments.bootstrap_test_interval(t, "billing", replicates=100, seed=3).collect()
    again = experiments.bootstrap_test_interval(t, "billing", replicates=100, seed=3).collect()
    assert first == again and len(first) == 1
    row = first[0]
    counts = _arm_counts(_duck(sf_mid), BILLING_ARMS)
    assert math.isclose(row.lift, _z_test(*counts["/billing"], *counts["/billing-2"])[2], rel_tol=1e-9)
    assert row.replicates == 100 and row.ci_low < row.lift < row.ci_high


def test_page_rank_matches_power_iteration(spark, sf_small):
    moves = _duck(sf_small).execute(
        """
        WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
        nxt AS (SELECT pageview_url AS a,
                       lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS b
                FROM pv)
        SELECT a, b, COUNT(*) FROM nxt WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
        """
    ).fetchall()
    nodes = sorted({a for a, _, _ in moves} | {b for _, b, _ in moves})
    idx = {u: i for i, u in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in moves:
        w[idx[a], idx[b]] += n
    out = w.sum(axis=1)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        spread = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / len(nodes) + 0.85 * (spread + r[out == 0].sum() / len(nodes))
        if np.max(np.abs(new - r)) < 1e-15:
            break
        r = new
    got = {row.pageview_url: row.page_rank for row in graph.page_graph_rank(ShopTables.read(spark, sf_small)).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    assert all(math.isclose(got[u], r[idx[u]], rel_tol=1e-6) for u in nodes)


# Made-up visitors for the Markov test: (user, [(channel source, ordered), ...]) in visit order.
# 'paid' is a gsearch nonbrand visit, 'social' a socialbook visit, 'direct' a typed-in visit.
PATHS = [
    (1, [("paid", False), ("direct", True)]),
    (2, [("paid", False)]),
    (3, [("social", False), ("paid", True)]),
    (4, [("direct", True)]),
    (5, [("social", False)]),
    (6, [("paid", False), ("social", False), ("paid", False)]),
    (7, [("direct", False), ("direct", True)]),
]
VISIT = {
    "paid": ("gsearch", "nonbrand", "https://www.gsearch.example"),
    "social": ("socialbook", "prospecting", "https://www.socialbook.example"),
    "direct": (None, None, None),
}
LABEL = {"paid": "paid_nonbrand", "social": "paid_social", "direct": "direct_type_in"}


def _markov_tables(spark) -> ShopTables:
    sessions, orders, sid, oid = [], [], 0, 0
    start = dt.datetime(2014, 1, 1)
    for user, path in PATHS:
        for kind, ordered in path:
            sid += 1
            src, cmp, ref = VISIT[kind]
            at = start + dt.timedelta(hours=sid)
            sessions.append((sid, at, user, 0 if sid == 1 else 1, src, cmp, None, "desktop", ref))
            if ordered:
                oid += 1
                orders.append((oid, at, sid, user, 1, 1, Decimal("49.99"), Decimal("19.49")))
    sessions.append(sessions[0])  # a delivered copy
    sessions.append((sid + 1, start, None, 0, "gsearch", "nonbrand", None, "mobile", None))  # cookie refused
    empty = {
        name: spark.createDataFrame([], schema)
        for name, schema in [
            ("website_pageviews", schemas.WEBSITE_PAGEVIEWS),
            ("order_items", schemas.ORDER_ITEMS),
            ("order_item_refunds", schemas.ORDER_ITEM_REFUNDS),
            ("products", schemas.PRODUCTS),
        ]
    }
    return ShopTables(
        website_sessions=spark.createDataFrame(sessions, schemas.WEBSITE_SESSIONS),
        shop_orders=spark.createDataFrame(orders, schemas.SHOP_ORDERS),
        **empty,
    )


def _conversion_probability(paths, removed=None) -> float:
    states = ["start", "conv", "null", *sorted(LABEL.values())]
    at = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for _, path in paths:
        chain = ["start", *[LABEL[k] for k, _ in path], "conv" if any(o for _, o in path) else "null"]
        for a, b in zip(chain, chain[1:]):
            counts[at[a], at[b]] += 1
    if removed is not None:
        counts[:, at["null"]] += counts[:, at[removed]]
        counts[:, at[removed]] = 0
        counts[at[removed], :] = 0
    for s in ("conv", "null"):
        counts[at[s], at[s]] = 1
    rows = counts.sum(axis=1, keepdims=True)
    p = np.divide(counts, rows, out=np.zeros_like(counts), where=rows > 0)
    mass = np.zeros(len(states))
    mass[at["start"]] = 1.0
    for _ in range(500):
        mass = mass @ p
    return float(mass[at["conv"]])


def test_markov_removal_effects_match_an_iterated_chain(spark):
    got = {r.channel: r for r in attribution.markov_channel_attribution(_markov_tables(spark)).collect()}
    assert set(got) == set(LABEL.values())
    base = _conversion_probability(PATHS)
    effects = {c: 1 - _conversion_probability(PATHS, c) / base for c in LABEL.values()}
    conversions = sum(any(o for _, o in path) for _, path in PATHS)
    for c, effect in effects.items():
        assert math.isclose(got[c].removal_effect, effect, rel_tol=1e-9, abs_tol=1e-12)
        share = conversions * effect / sum(effects.values())
        assert math.isclose(got[c].attributed_conversions, share, rel_tol=1e-9, abs_tol=1e-12)
