"""User reports: repeat visits, time to return, channel mix of new and repeat visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import exact_ratio, in_time
from clickcart.functions.shop import visit_channel
from clickcart.operators.retention import cohort_sessions, first_return, user_repeat_counts
from clickcart.operators.sessions import SID, session_orders
from clickcart.sources.tables import ShopTables, dedupe


def repeat_visit_histogram(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-01") -> DataFrame:
    """Users first seen in [start, end], counted by their repeat visits there, ascending."""
    counts = user_repeat_counts(t.sessions, (start, end))
    return counts.groupBy("repeat_sessions").agg(F.count(F.lit(1)).alias("users")).orderBy("repeat_sessions")


def time_to_return(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-02") -> DataFrame:
    """Mean (4 places), least and most calendar days from a first visit in [start, end] to the
    user's next visit, over users who returned. One row; all NULL if nobody returned.
    """
    r = first_return(t.sessions, (start, end))
    return r.agg(
        exact_ratio(F.sum("days_to_return"), F.count("days_to_return"), 4).alias("avg_days_first_to_second_session"),
        F.min("days_to_return").cast("int").alias("min_days_first_to_second_session"),
        F.max("days_to_return").cast("int").alias("max_days_first_to_second_session"),
    )


def _channel_mix(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("channel_group", visit_channel()).groupBy("channel_group").agg(
        F.count_if(F.col("is_repeat_session") == 0).alias("new_sessions"),
        F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
    )


def cohort_channel_mix(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-05") -> DataFrame:
    """New and repeat sessions per visit channel for users acquired in [start, end].

    Only the cohort's in-window sessions count. Sorted by repeat sessions descending.
    """
    return _channel_mix(cohort_sessions(t.sessions, (start, end))).orderBy(F.col("repeat_sessions").desc())


def repeat_channel_mix(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-05") -> DataFrame:
    """New and repeat sessions per visit channel over every session in [start, end]."""
    s = dedupe(in_time(t.sessions, start, end, "both"), SID)
    return _channel_mix(s)


def new_vs_repeat_value(t: ShopTables, start: str = "2014-01-01", end: str = "2014-11-08") -> DataFrame:
    """Sessions, conversion rate (4 places) and revenue per session (2 places) for new and for
    repeat visits in [start, end]; revenue is NULL for a group without orders.
    """
    s = in_time(t.sessions, start, end, "both")
    so = session_orders(s, t.orders, ["is_repeat_session"])
    g = so.groupBy("is_repeat_session").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("_orders"), F.sum("revenue").alias("_revenue")
    )
    return g.select(
        "is_repeat_session",
        "sessions",
        exact_ratio(F.col("_orders"), F.col("sessions"), 4).alias("conversion_rate"),
        exact_ratio(F.col("_revenue"), F.col("sessions"), 2).alias("revenue_per_session"),
    )
