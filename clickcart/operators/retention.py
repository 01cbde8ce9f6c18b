"""User-level operators: repeat counts, the first return after a first visit, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import TimeLike, between, in_time
from clickcart.operators.ordered import min_after
from clickcart.sources.schemas import DAY
from clickcart.sources.tables import dedupe

SID = "website_session_id"


def _window(sessions: DataFrame, window: tuple[TimeLike, TimeLike] | None) -> DataFrame:
    if window is None:
        return sessions
    return in_time(sessions, window[0], window[1], "both")


def user_repeat_counts(sessions: DataFrame, window: tuple[TimeLike, TimeLike] | None) -> DataFrame:
    """Per user whose first visit (``is_repeat_session`` 0) is in the window: all and repeat
    sessions in the window. Users without a first visit there are left out.
    """
    s = _window(sessions, window).where(F.col("user_id").isNotNull())
    per_session = s.groupBy("user_id", SID).agg(F.max("is_repeat_session").alias("is_repeat_session"))
    per_user = per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
        F.count_if(F.col("is_repeat_session") == 0).alias("_first_visits"),
    )
    return per_user.where(F.col("_first_visits") > 0).drop("_first_visits")


def first_return(sessions: DataFrame, window: tuple[TimeLike, TimeLike] | None = None) -> DataFrame:
    """For each first visit in the window, the time of the user's earliest later repeat visit.

    A later visit is a session of the same user flagged repeat with a higher session id, at any
    time (the window bounds only the first visit). First visits without a return are dropped;
    a user with two first visits gives two rows. ``days_to_return`` counts calendar dates.
    """
    is_first = F.col("is_repeat_session") == 0
    if window is not None:
        is_first = is_first & between("created_at", *window)
    # Only these first visits and the repeat visits matter, so the rest is not shuffled.
    known = sessions.where(F.col("user_id").isNotNull() & (is_first | (F.col("is_repeat_session") == 1)))
    s = dedupe(known, SID).select(SID, "user_id", "created_at", "is_repeat_session")
    ranked = min_after(
        s,
        "user_id",
        SID,
        F.when(F.col("is_repeat_session") == 1, F.col("created_at")),
        "second_session_at",
    )
    firsts = ranked.where(is_first & F.col("second_session_at").isNotNull())
    return firsts.select(
        SID,
        "user_id",
        F.col("created_at").alias("first_session_at"),
        "second_session_at",
        F.datediff(F.to_date("second_session_at"), F.to_date("created_at")).cast("int").alias("days_to_return"),
    )


def cohort_sessions(sessions: DataFrame, window: tuple[TimeLike, TimeLike]) -> DataFrame:
    """Every in-window session, once, of the users with a first visit in the window."""
    s = _window(sessions, window)
    cohort = s.where((F.col("is_repeat_session") == 0) & F.col("user_id").isNotNull()).select("user_id")
    return dedupe(s.join(cohort, "user_id", "left_semi"), SID).select(*[c for c in sessions.columns if c != DAY])
