"""How many users the channels share, from stored daily summaries.

A summary (a theta sketch) stands for the set of users that a channel brought on a day. It has a
bounded size, and summaries of any days and channels can be united and intersected, so no
question about a span of days has to read sessions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.expressions import quarter, year
from clickcart.functions.shop import visit_channel
from clickcart.sources.store import current_version, read_newest, write_version

#: Users that a summary holds exactly, as a power of two; beyond them it errs by about 1%.
LOG2_USERS = 14


def refresh_audiences(sessions: DataFrame, new_sessions: DataFrame, root: str) -> DataFrame:
    """Bring the summaries at ``root`` up to date and return them: ``day``, ``channel``, ``users``.

    ``sessions`` holds all rows, the new ones included. Only days of new rows are summed up
    anew; the first refresh does all days. Sessions without a user or a channel don't count.
    """
    day = F.to_date("created_at")
    if current_version(sessions.sparkSession, root) is not None:
        touched = new_sessions.select(day.alias("_day")).distinct()
        sessions = sessions.join(touched, day == F.col("_day"), "left_semi")
    known = sessions.select(day.alias("day"), visit_channel().alias("channel"), "user_id").where("channel IS NOT NULL AND user_id IS NOT NULL")
    write_version(known.groupBy("day", "channel").agg(F.theta_sketch_agg("user_id", LOG2_USERS).alias("users")), root)
    return read_audiences(sessions.sparkSession, root)


def read_audiences(spark: SparkSession, root: str) -> DataFrame:
    """The summaries at ``root``, each day as the last finished refresh wrote it."""
    return read_newest(spark, root, ["day"])


def audience_overlap(audiences: DataFrame, by: list[str]) -> DataFrame:
    """For each span of days (equal values of the columns ``by``) and pair of channels in it:
    estimates of the users of each channel and of those that came by both."""
    united = audiences.groupBy(*by, "channel").agg(F.theta_union_agg("users", LOG2_USERS).alias("users"))
    spans = united.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("channel", "users"))).alias("all"))  # a row per channel
    pairs = spans.select("*", F.posexplode("all").alias("at", "a")).select(*by, "a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("b"))

    def size(users: str | Column) -> Column:
        return F.theta_sketch_estimate(users).cast("double")

    return pairs.select(
        *by,
        F.col("a.channel").alias("channel_a"),
        F.col("b.channel").alias("channel_b"),
        size("a.users").alias("users_a"),
        size("b.users").alias("users_b"),
        size(F.theta_intersection("a.users", "b.users")).alias("users_both"),
    )


def channel_audience_overlap(audiences: DataFrame) -> DataFrame:
    """Users that each pair of channels shares per quarter."""
    return audience_overlap(audiences.withColumns({"year": year("day"), "quarter": quarter("day")}), ["year", "quarter"])
