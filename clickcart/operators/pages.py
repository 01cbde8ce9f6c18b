"""Pageview operators: landing pages, page flags, funnels, anchor hits and clickthrough.

Every operator reduces pageviews to one row per session with partial aggregation before the
shuffle. A crawler session that owns a large share of all pageviews is therefore folded into
one row per map task before it crosses the network, instead of landing whole in one task.
Copies of a pageview do not change flags, minimums or distinct counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import TimeLike, exact_ratio, flag_any, in_time, url_in

SID = "website_session_id"
PVID = "website_pageview_id"


def first_pageviews(
    pageviews: DataFrame,
    pages: Iterable[str] | None = None,
    from_id: int | Column | None = None,
    before: TimeLike | None = None,
) -> DataFrame:
    """The lowest qualifying pageview of each session: ``first_pageview_id``, ``landing_page``,
    ``landed_at`` and ``pageviews`` (distinct qualifying pageviews).

    Qualifying pageviews match one of ``pages`` exactly (any url by default), have an id of at
    least ``from_id`` and a time strictly before ``before``. Order is by id, never by time.
    ``from_id`` may be a literal or a one-row column from ``page_first_seen``.
    """
    pv = pageviews
    if pages is not None:
        pv = pv.where(url_in(list(pages)))
    if before is not None:
        pv = in_time(pv, end=before, closed="neither")
    if from_id is not None:
        if isinstance(from_id, Column):
            pv = pv.where(F.col(PVID) >= from_id)
        else:
            pv = pv.where(F.col(PVID) >= F.lit(from_id))
    return pv.groupBy(SID).agg(
        F.min(PVID).alias("first_pageview_id"),
        F.min_by("pageview_url", PVID).alias("landing_page"),
        F.min_by("created_at", PVID).alias("landed_at"),
        F.count_distinct(PVID).alias("pageviews"),
    )


def page_flags(pageviews: DataFrame, flags: Mapping[str, str | Iterable[str]]) -> DataFrame:
    """One row per session with pageviews and a 0/1 column per flag name.

    A flag is 1 when any pageview of the session, in any order and at any time, has one of the
    flag's urls exactly.
    """
    return pageviews.groupBy(SID).agg(*[flag_any(url_in(urls)).alias(name) for name, urls in flags.items()])


def funnel_rates(
    flagged: DataFrame,
    by: str,
    steps: list[tuple[str, str]],
    scale: int,
    sessions_col: str | None = "sessions",
) -> DataFrame:
    """Step-to-step rates per group of ``by``.

    ``steps`` lists ``(output name, flag column)``. The first rate divides its flag count by the
    group's sessions, every later rate divides by the previous step's count. Steps need not
    follow one another, so rates may exceed 1; a zero denominator gives NULL. ``flagged`` has
    one row per session.
    """
    counts = [F.count(F.lit(1)).alias("_n")] + [F.sum(flag).alias(f"_c{i}") for i, (_, flag) in enumerate(steps)]
    g = flagged.groupBy(by).agg(*counts)
    rates = []
    prev = F.col("_n")
    for i, (name, _) in enumerate(steps):
        cur = F.col(f"_c{i}")
        rates.append(exact_ratio(cur, prev, scale).alias(name))
        prev = cur
    cols = [F.col(by)]
    if sessions_col:
        cols.append(F.col("_n").alias(sessions_col))
    return g.select(*cols, *rates)


def page_hits(pageviews: DataFrame, urls: str | Iterable[str], start=None, end=None, closed="both") -> DataFrame:
    """Anchor pageviews of an analysis: exact url match inside an optional time window."""
    return in_time(pageviews, start, end, closed).where(url_in(urls))


def later_pageview_flag(
    hits: DataFrame,
    pageviews: DataFrame,
    by: list[str],
    require_url: bool = False,
    count_hits: bool = False,
) -> DataFrame:
    """Whether each ``(session, *by)`` group of hits was followed by a later pageview.

    ``clicked`` is 1 when the session has any pageview with a higher id than the group's lowest
    hit, at any time (also outside the report's window). With ``require_url`` only pageviews
    with a non-NULL url count. Rather than joining every hit to every later pageview, it compares
    with the session's highest pageview id, so the cost is linear in pageviews, and it reads only
    pageviews with higher ids than the lowest hit of all. ``count_hits`` adds ``hits``, the distinct
    hits of the group.
    """
    counted = [F.count_distinct(PVID).alias("hits")] if count_hits else []
    grouped = hits.groupBy(SID, *by).agg(F.min(PVID).alias("_first_hit"), *counted)
    # Spark groups the hits once for both uses. With their counts it would have to do so twice.
    lowest = hits.agg(F.min(PVID)) if count_hits else grouped.agg(F.min("_first_hit"))
    pv = pageviews.where(F.col("pageview_url").isNotNull()) if require_url else pageviews
    pv = pv.where(F.col(PVID) > lowest.scalar())
    last = pv.groupBy(SID).agg(F.max(PVID).alias("_last_id"))
    return grouped.join(last, SID, "left").select(
        SID,
        *by,
        *(["hits"] if count_hits else []),
        F.when(F.col("_last_id") > F.col("_first_hit"), 1).otherwise(0).alias("clicked"),
    )
