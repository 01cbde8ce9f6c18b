"""Marketing attribution: first touch, last non-direct touch, linear over 30 days, and a
Markov-chain removal effect.

Sessions carry their visit channel ('other' when no rule matches). Every step runs as joins
and aggregates keyed by user and session; the ordered "latest earlier session" step uses the
block-wise operator, so a user with a very long history is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcart.functions.expressions import month, year
from clickcart.functions.shop import visit_channel
from clickcart.operators.ordered import max_before, next_row
from clickcart.operators.sessions import SID
from clickcart.sources.tables import ShopTables, dedupe

MONEY = "decimal(22,2)"
DIRECT = "direct_type_in"
WINDOW_SECONDS = 30 * 24 * 3600


def _sessions(t: ShopTables) -> DataFrame:
    return dedupe(t.sessions, SID).select(SID, "user_id", "created_at", visit_channel("other").alias("channel"))


def _orders(t: ShopTables) -> DataFrame:
    return dedupe(t.orders, "order_id").select("order_id", SID, F.col("created_at").alias("ordered_at"), "price_usd")


def _credit(orders: DataFrame) -> DataFrame:
    return orders.groupBy(year("ordered_at").alias("year"), month("ordered_at").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY).alias("revenue")
    )


def first_touch_attribution(t: ShopTables) -> DataFrame:
    """Monthly orders and revenue credited to the channel of the buyer's first session."""
    s = _sessions(t)
    first = s.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min_by("channel", SID).alias("channel"))
    o = _orders(t).join(s.where(F.col("user_id").isNotNull()).select(SID, "user_id"), SID, "inner")
    return _credit(o.join(first, "user_id", "inner"))


def last_touch_attribution(t: ShopTables) -> DataFrame:
    """Monthly orders and revenue credited to the latest non-direct session of the buyer up to
    the ordering session; the ordering session itself when there is none.
    """
    s = _sessions(t)
    non_direct = F.when(F.col("channel") != DIRECT, F.struct(F.col(SID).alias("sid"), F.col("channel").alias("ch")))
    known = max_before(s.where(F.col("user_id").isNotNull()), "user_id", SID, non_direct, "_touch")
    anonymous = s.where(F.col("user_id").isNull()).withColumn("_touch", non_direct)
    credited = known.unionByName(anonymous).select(
        SID, F.coalesce(F.col("_touch.ch"), F.col("channel")).alias("channel")
    )
    return _credit(_orders(t).join(credited, SID, "inner"))


def linear_attribution(t: ShopTables, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each order's count and revenue split evenly over the buyer's sessions in the 30 days up to
    the order (sessions up to the ordering one); the ordering session always counts.

    Sessions are matched to orders by (user, day), with one order row per day of its window, so
    the range join stays an equi-join and spreads a heavy user over many keys. The window ends
    with the latest of the sessions up to the ordering one, which may start after the order.
    """
    s = _sessions(t)
    own_session = max_before(s, "user_id", SID, F.col("created_at"), "_latest").select(
        SID, "user_id", F.col("channel").alias("_own_channel"), "_latest"
    )
    o = _orders(t).join(own_session, SID, "inner")
    start = F.col("ordered_at") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    days = o.where(F.col("user_id").isNotNull() & (F.col("_latest") >= start)).select(
        "order_id",
        "user_id",
        F.col(SID).alias("_order_sid"),
        "ordered_at",
        "price_usd",
        F.explode(F.sequence(F.to_date(start), F.to_date("_latest"))).alias("_day"),
    )
    touches = days.join(
        s.where(F.col("user_id").isNotNull()).select(
            "user_id", F.to_date("created_at").alias("_day"), F.col(SID).alias("_touch_sid"), "created_at", "channel"
        ),
        ["user_id", "_day"],
    ).where((F.col("_touch_sid") <= F.col("_order_sid")) & (F.col("created_at") >= start))
    own = o.select("order_id", F.col(SID).alias("_touch_sid"), F.col("_own_channel").alias("channel"), "price_usd")
    all_touches = touches.select("order_id", "_touch_sid", "channel", "price_usd").unionByName(own)
    distinct_touches = all_touches.groupBy("order_id", "_touch_sid").agg(
        F.first("channel").alias("channel"), F.first("price_usd").alias("price_usd")
    )
    k = distinct_touches.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    shares = distinct_touches.join(k, "order_id")
    return shares.groupBy("channel").agg(
        F.sum(1.0 / F.col("_k")).alias("attributed_orders"),
        F.sum(F.col("price_usd").cast("double") / F.col("_k")).alias("attributed_revenue"),
    )


START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def _removal_effects(pdf: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of each channel in an absorbing Markov chain of transition counts."""
    states = sorted(set(pdf["from_state"]) | set(pdf["to_state"]) | {START, CONVERSION, NULL_STATE})
    idx = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for f, to, n in zip(pdf["from_state"], pdf["to_state"], pdf["transitions"]):
        counts[idx[f], idx[to]] += n
    channels = [s for s in states if s not in (START, CONVERSION, NULL_STATE)]
    conversions = float(pdf["conversions"].iloc[0])

    def conversion_probability(removed: str | None) -> float:
        p = counts.copy()
        if removed is not None:
            r = idx[removed]
            p[:, idx[NULL_STATE]] += p[:, r]
            p[:, r] = 0.0
            p[r, :] = 0.0
        for absorbing in (CONVERSION, NULL_STATE):
            p[idx[absorbing], :] = 0.0
            p[idx[absorbing], idx[absorbing]] = 1.0
        rows = p.sum(axis=1, keepdims=True)
        rows[rows == 0] = 1.0
        p = p / rows
        transient = [i for i, s in enumerate(states) if s not in (CONVERSION, NULL_STATE) and s != removed]
        q = p[np.ix_(transient, transient)]
        b = p[np.ix_(transient, [idx[CONVERSION]])]
        absorb = np.linalg.solve(np.eye(len(transient)) - q, b)
        return float(absorb[transient.index(idx[START]), 0])

    base = conversion_probability(None)
    effects = {c: (1.0 - conversion_probability(c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    return pd.DataFrame(
        {
            "channel": channels,
            "removal_effect": [effects[c] for c in channels],
            "attributed_conversions": [conversions * effects[c] / total if total > 0 else 0.0 for c in channels],
        }
    )


def markov_channel_attribution(t: ShopTables) -> DataFrame:
    """Conversions credited to channels by their removal effect in a first-order Markov chain.

    A user's path is the channels of their sessions in id order, from a start state to
    conversion if any of the path's sessions ordered, else to a null state. Spark counts the
    transitions; only the channel-by-channel matrix, whose size depends on the number of
    channels and not on the data, is solved in one task.
    """
    s = _sessions(t).where(F.col("user_id").isNotNull())
    ordered = dedupe(t.orders, "order_id").select(SID).distinct()
    s = s.join(ordered.withColumn("_ordered", F.lit(1)), SID, "left")
    steps = next_row(s, "user_id", SID, ["channel"])
    converted = s.groupBy("user_id").agg(
        F.max(F.coalesce("_ordered", F.lit(0))).alias("_converted"), F.min_by("channel", SID).alias("_first")
    )
    inner = steps.where(F.col(f"next_{SID}").isNotNull()).select(
        F.col("channel").alias("from_state"), F.col("next_channel").alias("to_state")
    )
    ends = steps.where(F.col(f"next_{SID}").isNull()).join(converted, "user_id").select(
        F.col("channel").alias("from_state"),
        F.when(F.col("_converted") == 1, F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)).alias("to_state"),
    )
    starts = converted.select(F.lit(START).alias("from_state"), F.col("_first").alias("to_state"))
    transitions = inner.unionByName(ends).unionByName(starts).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    total = converted.agg(F.sum("_converted")).scalar()
    matrix = transitions.withColumns({"conversions": total, "_one": F.lit(1)})
    schema = T.StructType(
        [
            T.StructField("channel", T.StringType()),
            T.StructField("removal_effect", T.DoubleType()),
            T.StructField("attributed_conversions", T.DoubleType()),
        ]
    )
    return matrix.groupBy("_one").applyInPandas(_removal_effects, schema)
