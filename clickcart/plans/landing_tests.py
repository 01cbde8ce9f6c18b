"""Every landing-page test of the shop's history, found by how landings split between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.operators.pages import first_pageviews
from clickcart.operators.sessions import SID, orders_per_session
from clickcart.plans.experiments import normal_tail
from clickcart.sources.tables import ShopTables, dedupe

GROUP = ["utm_source", "utm_campaign"]


def find_landing_tests(t: ShopTables, least_percent: int = 20, least_weeks: int = 2) -> DataFrame:
    """One row per source and campaign, pair of landing pages and unbroken run of weeks in which
    each page took at least ``least_percent`` of the group's landings.

    Runs shorter than ``least_weeks`` are left out. Urls lose their query string. The control is
    the page that was landed on first. ``p_value`` is that of a two-sided test for equal shares
    of sessions with an order, and NULL if no session or every session ordered.
    """
    landed = first_pageviews(t.pageviews).select(
        SID, "first_pageview_id", F.substring_index("landing_page", "?", 1).alias("page")
    ).where("page IS NOT NULL")
    week = F.to_date(F.date_trunc("week", "created_at")).alias("week")
    visits = dedupe(t.sessions, SID).select(SID, *GROUP, week)
    ordered = orders_per_session(t.orders).select(SID, F.lit(1).alias("ordered"))
    weekly = visits.join(landed, SID).join(ordered, SID, "left").groupBy(*GROUP, "week", "page").agg(
        F.count("*").alias("n"), F.count("ordered").alias("c"), F.min("first_pageview_id").alias("first")
    )
    # From here on there is one row per group, week and page.
    of_week, of_page = Window.partitionBy(*GROUP, "week"), Window.partitionBy("page")
    shares = weekly.withColumns({"all": F.sum("n").over(of_week), "first": F.min("first").over(of_page)})
    big = shares.where(F.col("n") * 100 >= F.col("all") * least_percent)
    pages = big.groupBy(*GROUP, "week").agg(F.sort_array(F.collect_list(F.struct("first", "page", "n", "c"))).alias("pages"))
    firsts = pages.select(*GROUP, "week", "pages", F.posexplode("pages").alias("at", "a"))
    pairs = firsts.select(*GROUP, "week", "a", F.explode(F.expr("slice(pages, at + 2, size(pages))")).alias("b"))

    test = [*GROUP, "control_page", "variant_page"]
    pairs = pairs.select(*GROUP, "week", F.col("a.page").alias("control_page"), F.col("b.page").alias("variant_page"), "a", "b")
    place = F.row_number().over(Window.partitionBy(*test).orderBy("week"))
    # Weeks of a run are as far apart as their places.
    runs = pairs.withColumn("run", F.date_sub("week", place * 7)).groupBy(*test, "run").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").alias("weeks"),
        F.sum("a.n").alias("control_sessions"),
        F.sum("b.n").alias("variant_sessions"),
        F.sum("a.c").alias("control_orders"),
        F.sum("b.c").alias("variant_orders"),
    )
    n1, n2, c1, c2 = (F.col(c).cast("double") for c in ("control_sessions", "variant_sessions", "control_orders", "variant_orders"))
    p = (c1 + c2) / (n1 + n2)
    z = F.try_divide(c2 / n2 - c1 / n1, F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)))
    return runs.where(F.col("weeks") >= least_weeks).select(
        *test, "first_week", "last_week", "control_sessions", "variant_sessions", "control_orders", "variant_orders", normal_tail(z).alias("p_value")
    )
