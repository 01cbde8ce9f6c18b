"""Properties of the reusable operators: the block-wise ordered steps equal a brute-force
answer whatever the block width, and reports have the row order they promise."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcart.operators.ordered import BLOCK, following_rows, in_blocks, max_before, min_after, next_row, spread
from clickcart.operators.retention import first_return

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, o long, v int")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]))
def test_next_row_matches_brute_force(spark, rows, width):
    got = {(r.k, r.o): (r.next_o, r.next_v) for r in next_row(_df(spark, rows), "k", "o", ["v"], width).collect()}
    for k, o, _ in rows:
        later = sorted((o2, v2) for k2, o2, v2 in rows if k2 == k and o2 > o)
        assert got[(k, o)] == (later[0] if later else (None, None))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]))
def test_min_after_and_max_before_match_brute_force(spark, rows, width):
    df = _df(spark, rows)
    after = {(r.k, r.o): r.m for r in min_after(df, "k", "o", F.col("v"), "m", width).collect()}
    before = {(r.k, r.o): r.m for r in max_before(df, "k", "o", F.col("v"), "m", width).collect()}
    for k, o, _ in rows:
        later = [v for k2, o2, v in rows if k2 == k and o2 > o and v is not None]
        upto = [v for k2, o2, v in rows if k2 == k and o2 <= o and v is not None]
        assert after[(k, o)] == (min(later) if later else None)
        assert before[(k, o)] == (max(upto) if upto else None)


def test_next_row_splits_one_large_group_over_blocks(spark):
    rng = random.Random(3)
    ids = sorted(rng.sample(range(100_000), 3000))
    df = spark.createDataFrame([(1, i, i % 7) for i in ids], "k int, o long, v int")
    got = {r.o: r.next_o for r in next_row(df, "k", "o", ["v"], width=97).collect()}
    assert all(got[a] == b for a, b in zip(ids, ids[1:]))
    assert got[ids[-1]] is None


def test_a_small_group_is_one_block_however_far_apart_its_ids_are(spark):
    rows = [(k, 10**9 * i + k, i) for k in range(3) for i in range(20)]
    assert in_blocks(_df(spark, rows), "k", "o").select("k", BLOCK).distinct().count() == 3


def test_tasks_grow_in_number_and_not_in_size(spark):
    for n in (2000, 20_000):
        tasks = spread(spark.range(n), n, "id", per_task=100).groupBy(F.spark_partition_id()).count()
        assert tasks.agg(F.max("count")).first()[0] < 200


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_following_rows_skip_copies_and_cross_blocks(spark, width):
    rows = [(k, 7 * i, i) for k in range(2) for i in range(9)]
    found = following_rows(_df(spark, rows + rows[::2]), "k", "o", ["v"], ["a_", "b_"], width, distinct=True)
    got = sorted(tuple(r) for r in found.select("k", "v", "a_v", "b_v", "first_v").collect())
    assert got == [(k, i, i + 1 if i < 8 else None, i + 2 if i < 7 else None, 0) for k in range(2) for i in range(9)]


@pytest.mark.parametrize(
    "name, keys",
    [
        ("sales_monthly", lambda r: (r.year, r.month)),
        ("volume_quarterly", lambda r: (r.year, r.quarter)),
        ("repeat_visit_histogram", lambda r: r.repeat_sessions),
    ],
)
def test_sorted_reports_come_sorted(spark, sf_mid, name, keys):
    from clickcart import jobs

    got = [keys(r) for r in getattr(jobs, name)(spark, sf_mid).collect()]
    assert got == sorted(got)


@pytest.mark.parametrize(
    "name, key, descending",
    [("cohort_channel_mix", "repeat_sessions", True), ("cart_cross_sell_impact", "period", True)],
)
def test_descending_reports_come_sorted(spark, sf_mid, name, key, descending):
    from clickcart import jobs

    got = [r[key] for r in getattr(jobs, name)(spark, sf_mid).collect()]
    assert got == sorted(got, reverse=descending)


def test_first_return_keeps_to_known_users_and_counts_copies_once(spark):
    """Made-up visits: a copy, a visit without a user, without a time or without a flag."""
    rows = [
        (1, "2014-01-05 10:00", 7, 0),
        (1, "2014-01-05 10:00", 7, 0),
        (2, "2014-03-01 10:00", 7, 1),
        (3, "2014-02-01 10:00", 7, 1),
        (4, "2014-01-06 10:00", None, 0),
        (5, "2014-01-07 10:00", None, 1),
        (6, None, 8, 0),
        (7, "2014-01-09 10:00", 8, 1),
        (8, "2014-01-10 10:00", 9, 0),
        (9, "2014-01-11 10:00", 9, None),
        (10, "2013-12-01 10:00", 10, 0),
        (11, "2014-01-12 10:00", 10, 1),
    ]
    sessions = spark.createDataFrame(rows, "website_session_id long, at string, user_id long, is_repeat_session int")
    sessions = sessions.withColumn("created_at", F.col("at").cast("timestamp_ntz"))

    def found(window):
        return sorted((r.website_session_id, r.days_to_return) for r in first_return(sessions, window).collect())

    assert found(("2014-01-01", "2014-02-01")) == [(1, 27)]
    assert found(None) == [(1, 27), (6, None), (10, 42)]
