"""How visitors move on over time: through the checkout in order, and back to the shop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import url_in, wall_clock_micros
from clickcart.operators.ordered import min_after
from clickcart.operators.sessions import SID
from clickcart.sources.tables import ShopTables, dedupe

#: The pages of each step after the landing page.
CHECKOUT_STEPS = (
    (shop.PRODUCTS,),
    tuple(shop.PRODUCT_PAGES),
    (shop.CART,),
    (shop.SHIPPING,),
    (shop.BILLING, shop.BILLING_2),
    (shop.THANK_YOU,),
)


def ordered_checkout_funnel(
    t: ShopTables,
    landings: Sequence[str] = (shop.HOME, shop.LANDER_1, shop.LANDER_2, shop.LANDER_3),
    steps: Sequence[Sequence[str]] = CHECKOUT_STEPS,
    limit_seconds: int = 1800,
) -> DataFrame:
    """Sessions that reach each step of the checkout in order, per landing page.

    A session reaches a step if one can pick a pageview for each step up to it, none created before
    the one picked for the step before, and the last at most ``limit_seconds`` after the first.
    Other pages may lie between. One row per landing page and step, step 1 being the landing.

    A session's times are grouped in slots twice as long as the limit, so that a journey lies within
    one slot or ends at the beginning of the next, and a session of any length falls into groups of
    bounded time. Within a group, a page counts once for each second that has it, which bounds its
    size.
    """
    landing = F.lit(None).cast("int")
    for n, url in enumerate(landings):
        landing = F.when(url_in(url), F.lit(n)).otherwise(landing)
    step = F.lit(None).cast("int")
    for n, urls in enumerate(steps, 2):
        step = F.when(url_in(list(urls)), F.lit(n)).otherwise(step)
    hits = t.pageviews.where(url_in([*landings, *[u for urls in steps for u in urls]]))
    hits = hits.select(SID, wall_clock_micros("created_at").alias("at"), landing.alias("landing"), step.alias("step"))
    limit = limit_seconds * 1_000_000
    length = 2 * limit
    slot = F.floor(F.col("at") / length)
    # A journey from the slot before may still reach steps that come less than the limit after its end.
    carried = F.col("step").isNotNull() & (F.col("at") - slot * length < limit)
    visits = (
        hits.withColumn("slot", F.explode(F.when(carried, F.array(slot - 1, slot)).otherwise(F.array(slot))))
        .groupBy(SID, "slot")
        .agg(F.collect_set(F.struct("at", F.coalesce("step", F.lit(1)).alias("step"), "landing")).alias("hits"))
    )
    # One row for each landing page that a group has; without one no journey starts there.
    begun = visits.select(SID, "hits", F.explode(F.array_compact(F.array_distinct("hits.landing"))).alias("landing"))

    # Walking through the hits by time, the state holds for each step the latest start from which it
    # was reached: a later start leaves the most time for what follows. Equal times count as in
    # order, so hits of one time are taken by step.
    last = len(steps) + 1

    def take(starts: Column, h: Column) -> Column:
        own = F.when(h["landing"] == F.col("landing"), F.lit(1)).when(h["step"] > 1, h["step"])
        start = F.when(own == 1, h["at"]).otherwise(F.get(starts["latest"], own - 2))
        reached = F.coalesce(h["at"] - start <= limit, F.lit(False))
        latest = F.transform(starts["latest"], lambda s, n: F.when(reached & (n == own - 1), F.greatest(s, start)).otherwise(s))
        return F.struct(latest.alias("latest"), F.when(reached, F.greatest(starts["step"], own)).otherwise(starts["step"]).alias("step"))

    none = F.struct(F.array_repeat(F.lit(None).cast("long"), last).alias("latest"), F.lit(0).alias("step"))
    reached = F.aggregate(F.array_sort("hits"), none, take, lambda s: s["step"])
    per_session = begun.select(SID, "landing", reached.alias("reached")).groupBy(SID, "landing").agg(F.max("reached").alias("reached"))
    counts = per_session.groupBy("landing").agg(*[F.count_if(F.col("reached") >= n).alias(f"_{n}") for n in range(1, last + 1)])
    spark = hits.sparkSession
    pages = spark.createDataFrame(list(enumerate(landings)), "landing int, landing_page string")
    n_sessions = [F.coalesce(f"_{n}", F.lit(0)) for n in range(1, last + 1)]
    rows = [
        F.struct(F.lit(n).alias("step"), count.alias("sessions"), (F.try_divide(count.cast("double"), before.cast("double")) if before is not None else F.lit(None).cast("double")).alias("step_rate"))
        for n, (count, before) in enumerate(zip(n_sessions, [None, *n_sessions[:-1]], strict=True), 1)
    ]
    return pages.join(counts, "landing", "left").select("landing_page", F.inline(F.array(*rows)))


def return_survival_curve(t: ShopTables) -> DataFrame:
    """The share of first-time visitors who have returned after each number of days, per source.

    A visitor who has not returned is counted among those who may still return up to the last day
    in the data, and not beyond it (the Kaplan-Meier estimate). A return is the earliest repeat
    visit with a higher id; a return dated before the first visit counts as day 0. One row per
    source and day on which somebody returned.
    """
    s = dedupe(t.sessions, SID).select(SID, "user_id", "created_at", "is_repeat_session", "utm_source")
    last_day = F.to_date(s.agg(F.max("created_at")).scalar())
    known = s.where("user_id IS NOT NULL")
    again = F.when(F.col("is_repeat_session") == 1, F.col("created_at"))
    nxt = min_after(known, "user_id", SID, again, "returned_at").select(SID, "returned_at")
    cases = known.where(F.col("is_repeat_session") == 0).join(nxt, SID, "left")
    day = F.greatest(F.datediff(F.coalesce(F.to_date("returned_at"), last_day), F.to_date("created_at")), F.lit(0))
    days = cases.groupBy("utm_source", day.alias("day")).agg(F.count("*").alias("ended"), F.count("returned_at").alias("returns"))
    # From here on there is one row per source and calendar day.
    later = Window.partitionBy("utm_source").orderBy(F.col("day").desc())
    at_risk = days.withColumn("at_risk", F.sum("ended").over(later)).where("returns > 0")
    upto = Window.partitionBy("utm_source").orderBy("day")
    share = 1 - F.product(1 - F.col("returns") / F.col("at_risk")).over(upto)
    return at_risk.select("utm_source", "day", "at_risk", "returns", share.alias("returned_share"))
