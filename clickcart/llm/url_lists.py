"""Judge captured urls by dated host lists, in Spark SQL functions only.

A list changes over time. Its dated entries become intervals in which a host was listed, and
each capture is held against the intervals that cover the day on which it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The host of a url in lower case, without port, user or final dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """When each host was listed: ``host``, ``from_day`` (first day) and ``to_day`` (the day
    from which it no longer was, or null), of ``entries`` (``host``, ``day``, ``listed``).

    An entry holds from its day to the host's next entry. If a day has entries for and against a
    host, the host is listed. Entries without host or day are ignored.
    """
    daily = (
        entries.select(F.rtrim(F.lower("host"), F.lit(".")).alias("host"), F.col("day").cast("date").alias("day"), "listed")
        .where("host IS NOT NULL AND day IS NOT NULL")
        .groupBy("host", "day")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    following = F.lead("day").over(Window.partitionBy("host").orderBy("day"))
    return daily.select("host", F.col("day").alias("from_day"), following.alias("to_day"), "listed").where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each row of ``captures`` (``url``, ``fetched_at``) as the struct ``row``, with ``host``,
    ``listed_host`` (the longest entry that covered the host when it was fetched: the host
    itself or a domain above it) and ``blocked``.

    Urls without a host and captures without a time are not blocked. Each host and day is
    looked up once, however many captures share them.
    """
    rows = captures.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), F.to_date("fetched_at").alias("day"))
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, n, F.size(names)), "."))
    asked = rows.where("host IS NOT NULL AND day IS NOT NULL").select("host", "day").distinct()
    intervals = listed_intervals(entries).withColumnRenamed("host", "listed_host")
    hits = (
        asked.select("host", "day", F.explode(above).alias("listed_host"))
        .join(intervals, "listed_host")
        .where("day >= from_day AND (to_day IS NULL OR day < to_day)")
        .groupBy("host", "day")
        .agg(F.max(F.struct(F.length("listed_host").alias("size"), "listed_host"))["listed_host"].alias("listed_host"))
    )
    return rows.join(hits, ["host", "day"], "left").select("row", "host", "listed_host", F.col("listed_host").isNotNull().alias("blocked"))
