"""The dashboard's monthly cube of sessions, orders and revenue with all subtotals, kept up to
date by computing only the months that new rows touch."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.expressions import money_zero, month, year
from clickcart.operators.sessions import SID, session_orders
from clickcart.sources.store import current_version, read_newest, write_version

DIMENSIONS = ["device_type", "utm_source", "utm_campaign", "is_repeat_session"]
MONTH = ["year", "month"]


def kpi_cube(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of the session and each choice of dimensions: sessions, their orders and revenue.

    ``grouped_by`` names the dimensions of a row, which tells a subtotal from a missing value.
    Sessions are added up per full combination first, so that only those few rows are multiplied.
    """
    visits = session_orders(sessions, orders, ["created_at", *DIMENSIONS])
    finest = visits.groupBy(year().alias("year"), month().alias("month"), *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    choices = [[*MONTH, *chosen] for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    cells = finest.groupingSets(choices, *MONTH, *DIMENSIONS).agg(
        names.alias("grouped_by"),
        F.sum("sessions").alias("sessions"),
        F.sum("orders").alias("orders"),
        money_zero(F.sum("revenue")).alias("revenue"),
    )
    return cells.select(*MONTH, "grouped_by", *DIMENSIONS, "sessions", "orders", "revenue")


def refresh_cube(sessions: DataFrame, orders: DataFrame, new_sessions: DataFrame, new_orders: DataFrame, root: str) -> DataFrame:
    """Bring the cube at ``root`` up to date and return it.

    ``sessions`` and ``orders`` hold all rows, the new ones included. A new order touches the
    month of its session. The first refresh computes every month.
    """
    if current_version(sessions.sparkSession, root) is not None:
        ordered = sessions.join(new_orders.select(SID).distinct(), SID, "left_semi")
        touched = new_sessions.select("created_at").union(ordered.select("created_at"))
        months = touched.select(F.trunc(F.to_date("created_at"), "month").alias("_month")).distinct()
        sessions = sessions.join(months, F.trunc(F.to_date("created_at"), "month") == F.col("_month"), "left_semi")
    write_version(kpi_cube(sessions, orders), root)
    return read_cube(sessions.sparkSession, root)


def read_cube(spark: SparkSession, root: str) -> DataFrame:
    """The cube at ``root``: each month as the last finished refresh that touched it wrote it."""
    return read_newest(spark, root, MONTH)
