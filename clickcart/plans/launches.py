"""What a product launch added to revenue beyond trend, season and traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.sources.tables import ShopTables, dedupe


def _surplus(days: pd.DataFrame, after_days: int) -> tuple[float, float]:
    """Revenue from day 0 on, and what a regression on the days before it expects."""
    t = days["offset"].to_numpy(float)
    weekday = np.eye(7)[days["weekday"].to_numpy(int)]
    traffic = days["sessions"].to_numpy(float)
    # Traffic is what the launch doesn't change; its yield has a trend and a weekly season.
    x = np.column_stack([weekday, traffic, traffic * t / 100])
    y, past, after = days["revenue"].to_numpy(float), t < 0, (t >= 0) & (t < after_days)
    weights = np.linalg.lstsq(x[past], y[past], rcond=None)[0]
    return float(y[after].sum()), float((x[after] @ weights).sum())


def launch_causal_impact(
    t: ShopTables, least_history: int = 120, after_days: int = 60, placebo_step: int = 7, level: float = 0.9
) -> DataFrame:
    """Revenue that each product launch added in its first ``after_days`` days.

    Daily revenue of all days before a launch is explained by traffic, weekday and trend; what
    comes in above that explanation afterwards is the launch's effect. The same is done for made-up
    launches every ``placebo_step`` days in the earlier history, which had no effect: their spread,
    relative to the expected revenue, gives the interval ``low`` to ``high`` that holds the effect
    with probability ``level``. A launch with fewer than ``least_history`` days before it, or too
    few after it, has NULL.

    Columns: ``product_id``, ``launched`` (date), ``revenue``, ``expected_revenue``, ``effect``,
    ``low``, ``high`` and ``placebos``, the number of made-up launches.
    """
    sessions = dedupe(t.sessions, "website_session_id").groupBy(F.to_date("created_at").alias("day")).agg(F.count("*").alias("sessions"))
    orders = dedupe(t.orders, "order_id").groupBy(F.to_date("created_at").alias("day")).agg(F.sum("price_usd").cast("double").alias("revenue"))
    span = sessions.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    daily = span.join(sessions, "day", "left").join(orders, "day", "left").fillna(0, ["sessions", "revenue"])

    # All that follows is bounded by the calendar: one row per day, and some 50 trials a product.
    launches = t.products.select("product_id", F.to_date("created_at").alias("launched"))
    trials = launches.select("*", F.explode(F.sequence(F.lit(0), F.lit(50))).alias("trial"))
    shift = F.when(F.col("trial") > 0, after_days + (F.col("trial") - 1) * placebo_step).otherwise(0)
    trials = trials.withColumn("at", F.date_sub("launched", shift.cast("int")))
    offset = F.datediff("day", "at")
    near = trials.join(F.broadcast(daily), offset < after_days)
    near = near.select("product_id", "launched", "trial", offset.alias("offset"), F.weekday("day").alias("weekday"), "sessions", "revenue")

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        first = days.iloc[0]
        whole = days["offset"].min() <= -least_history and days["offset"].max() == after_days - 1
        revenue, expected = _surplus(days, after_days) if whole else (None, None)
        return pd.DataFrame([[first["product_id"], first["trial"], revenue, expected]], columns=["product_id", "trial", "revenue", "expected"])

    fitted = near.groupBy("product_id", "trial").applyInPandas(fit, "product_id int, trial int, revenue double, expected double")
    real, share = F.col("trial") == 0, F.try_divide(F.col("revenue") - F.col("expected"), "expected")
    found = fitted.groupBy("product_id").agg(
        *[F.max(F.when(real, F.col(c))).alias(c) for c in ("revenue", "expected")],
        F.percentile(F.when(~real, share), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))).alias("chance"),
        F.count(F.when(~real, F.col("expected"))).alias("placebos"),
    )
    effect = F.col("revenue") - F.col("expected")
    return launches.join(found, "product_id", "left").select(
        "product_id",
        "launched",
        "revenue",
        F.col("expected").alias("expected_revenue"),
        effect.alias("effect"),
        (effect - F.col("chance")[1] * F.col("expected")).alias("low"),
        (effect - F.col("chance")[0] * F.col("expected")).alias("high"),
        F.coalesce("placebos", F.lit(0)).alias("placebos"),
    )
