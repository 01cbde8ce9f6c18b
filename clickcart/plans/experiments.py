"""Page tests: two-proportion significance and a bootstrap interval of the conversion lift.

The arms of a landing-page test are the sessions landing on each page (as in
``landing_page_test``); the arms of a billing-page test are the sessions that saw each billing
page in the test window (as in ``billing_page_test``). A session converts when it placed at
least one order, at any time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.functions import shop
from clickcart.functions.expressions import log_factorial
from clickcart.operators.pages import first_pageviews, page_hits
from clickcart.operators.sessions import SID, orders_per_session
from clickcart.plans.traffic import page_first_seen
from clickcart.sources.tables import ShopTables


def landing_test_arms(
    t: ShopTables,
    control: str = shop.HOME,
    variant: str = shop.LANDER_1,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    before: str = "2012-07-28",
) -> DataFrame:
    """One row per test session: ``arm`` (its landing page) and ``converted`` (0/1)."""
    start = page_first_seen(t, variant).scalar()
    landings = first_pageviews(t.pageviews, [control, variant], start, before).select(
        SID, F.col("landing_page").alias("arm")
    )
    paid = t.sessions.where((F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)).select(SID)
    return _with_conversion(t, landings.join(paid, SID, "left_semi"))


def billing_test_arms(
    t: ShopTables,
    control: str = shop.BILLING,
    variant: str = shop.BILLING_2,
    start: str = "2012-09-10",
    end: str = "2012-11-10",
) -> DataFrame:
    """One row per (session, billing page seen in the open window): ``arm`` and ``converted``."""
    hits = page_hits(t.pageviews, [control, variant], start, end, "neither")
    arms = hits.select(SID, F.col("pageview_url").alias("arm")).distinct()
    return _with_conversion(t, arms)


def _with_conversion(t: ShopTables, arms: DataFrame) -> DataFrame:
    ordered = orders_per_session(t.orders).select(SID, F.lit(1).alias("converted"))
    return arms.join(ordered, SID, "left").select(SID, "arm", F.coalesce("converted", F.lit(0)).alias("converted"))


def normal_tail(z: Column) -> Column:
    """Two-sided standard normal tail probability of ``|z|``, erfc(|z| / sqrt 2).

    Spark has no error function, so this one-row step uses a vectorized pandas function.
    """

    @F.pandas_udf("double")
    def two_sided(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")

    return two_sided(z)


def two_proportion_test(arms: DataFrame, control: str, variant: str) -> DataFrame:
    """Pooled two-proportion z-test of ``converted`` between the two arms; one row."""
    g = arms.agg(
        F.count_if(F.col("arm") == control).alias("n1"),
        F.sum(F.when(F.col("arm") == control, F.col("converted"))).alias("c1"),
        F.count_if(F.col("arm") == variant).alias("n2"),
        F.sum(F.when(F.col("arm") == variant, F.col("converted"))).alias("c2"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    c1, c2 = F.coalesce(F.col("c1"), F.lit(0)).cast("double"), F.coalesce(F.col("c2"), F.lit(0)).cast("double")
    r1 = F.try_divide(c1, n1)
    r2 = F.try_divide(c2, n2)
    p = F.try_divide(c1 + c2, n1 + n2)
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(se > 0, (r2 - r1) / se)
    stats = g.select(r1.alias("rate_control"), r2.alias("rate_variant"), (r2 - r1).alias("lift"), z.alias("z"))
    return stats.withColumn("p_value", normal_tail(F.col("z")))


def landing_test_significance(t: ShopTables, control: str = shop.HOME, variant: str = shop.LANDER_1) -> DataFrame:
    """Significance of the conversion difference between two landing pages in their test."""
    return two_proportion_test(landing_test_arms(t, control, variant), control, variant)


def billing_test_significance(t: ShopTables, control: str = shop.BILLING, variant: str = shop.BILLING_2) -> DataFrame:
    """Significance of the order-rate difference between two billing pages in their test."""
    return two_proportion_test(billing_test_arms(t, control, variant), control, variant)


def _poisson_one(u: Column, terms: int = 12) -> Column:
    """A Poisson(1) draw from a uniform ``u`` by inverting the cumulative distribution."""
    cdf, term, expr = 0.0, math.exp(-1.0), F.lit(terms)
    cuts = []
    for k in range(terms):
        cdf += term
        cuts.append((k, cdf))
        term /= k + 1
    for k, c in reversed(cuts):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_lift_interval(
    arms: DataFrame,
    control: str,
    variant: str,
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Poisson-bootstrap interval of the conversion lift (variant rate minus control rate).

    Each session gets an independent Poisson(1) weight per replicate, drawn from a hash of
    (seed, session, arm, replicate), so the resampling is reproducible and needs no shuffle of
    the sessions: every replicate is a weighted partial aggregate. One row: the observed lift,
    the interval ends and the number of replicates.
    """
    h = F.xxhash64(F.lit(seed), F.col(SID), F.col("arm"), F.col("_rep"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)).alias("_u")
    replicated = arms.withColumn("_rep", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    weighted = replicated.withColumn("_w", _poisson_one(u))
    per_rep = weighted.groupBy("_rep").agg(
        F.sum(F.when(F.col("arm") == control, F.col("_w"))).alias("n1"),
        F.sum(F.when(F.col("arm") == control, F.col("_w") * F.col("converted"))).alias("c1"),
        F.sum(F.when(F.col("arm") == variant, F.col("_w"))).alias("n2"),
        F.sum(F.when(F.col("arm") == variant, F.col("_w") * F.col("converted"))).alias("c2"),
    )
    lifts = per_rep.select(
        (F.try_divide(F.col("c2").cast("double"), F.col("n2")) - F.try_divide(F.col("c1").cast("double"), F.col("n1"))).alias(
            "_lift"
        )
    )
    alpha = (1.0 - level) / 2.0
    observed = two_proportion_test(arms, control, variant).select("lift").scalar()
    return lifts.agg(
        F.percentile("_lift", alpha).alias("ci_low"),
        F.percentile("_lift", 1.0 - alpha).alias("ci_high"),
        F.count("_lift").alias("replicates"),
    ).select(observed.alias("lift"), "ci_low", "ci_high", "replicates", F.lit(level).alias("level"))


def bootstrap_test_interval(t: ShopTables, test: str = "landing", replicates: int = 200, seed: int = 7) -> DataFrame:
    """Bootstrap confidence interval of the conversion lift of the landing or billing page test."""
    pages: Sequence[str]
    if test == "landing":
        pages = (shop.HOME, shop.LANDER_1)
        arms = landing_test_arms(t, *pages)
    elif test == "billing":
        pages = (shop.BILLING, shop.BILLING_2)
        arms = billing_test_arms(t, *pages)
    else:
        raise ValueError(f"unknown test {test!r}; use 'landing' or 'billing'")
    return bootstrap_lift_interval(arms, pages[0], pages[1], replicates, seed=seed).select(
        F.lit(test).alias("test"), "*"
    )


def page_test_early_stop(t: ShopTables, alpha: float = 0.05) -> DataFrame:
    """Daily reading of the landing and the billing page test that tells when to stop.

    Visitors are split evenly, so without a difference every order is a fair coin toss between
    the pages. ``p_value`` is one over the highest evidence so far: the chance of the observed
    tosses when all shares are equally likely, over that of fair ones. However often one looks,
    it falls to ``alpha`` or below in at most that share of tests without a difference. One row
    per test and day. A session belongs to the page and day of its lowest pageview in the test.
    """
    start = page_first_seen(t, shop.LANDER_1).scalar()
    landing = first_pageviews(t.pageviews, [shop.HOME, shop.LANDER_1], start, "2012-07-28")
    paid = t.sessions.where((F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")).select(SID)
    billing = first_pageviews(page_hits(t.pageviews, [shop.BILLING, shop.BILLING_2], "2012-09-10", "2012-11-10", "neither"))

    def seen(test: str, first: DataFrame, variant: str) -> DataFrame:
        arm = F.when(F.col("landing_page") == variant, "variant").otherwise("control")
        return first.select(SID, F.lit(test).alias("test"), arm.alias("arm"), F.to_date("landed_at").alias("day"))

    sessions = seen("landing", landing.join(paid, SID, "left_semi"), shop.LANDER_1).unionAll(seen("billing", billing, shop.BILLING_2))
    ordered = t.orders.groupBy(SID).agg(F.to_date(F.min("created_at")).alias("ordered"))
    events = sessions.join(ordered, SID, "left").select(
        "test",
        F.inline(
            F.array(
                F.struct("day", F.concat("arm", F.lit("_sessions")).alias("what")),
                # A session without an order adds a row that counts in no column.
                F.struct(F.greatest("day", "ordered").alias("day"), F.when(F.col("ordered").isNotNull(), F.concat("arm", F.lit("_orders"))).alias("what")),
            )
        ),
    )
    names = [f"{arm}_{what}" for what in ("sessions", "orders") for arm in ("control", "variant")]
    # From here on there is one row per test and day.
    daily = events.groupBy("test", "day").agg(*[F.count_if(F.col("what") == n).alias(n) for n in names])
    last = F.max(F.when(F.col("control_sessions") + F.col("variant_sessions") > 0, F.col("day")))
    calendar = daily.groupBy("test").agg(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    upto = Window.partitionBy("test").orderBy("day")
    totals = calendar.join(daily, ["test", "day"], "left").select(
        "test", "day", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in names]
    )
    a, b = F.col("control_orders"), F.col("variant_orders")
    evidence = (a + b) * math.log(2) + log_factorial(a) + log_factorial(b) - log_factorial(a + b + 1)
    p_value = F.least(F.lit(1.0), F.exp(-F.max("evidence").over(upto)))
    return totals.withColumn("evidence", evidence).select("test", "day", *names, p_value.alias("p_value")).withColumn("stop", F.col("p_value") <= alpha)
