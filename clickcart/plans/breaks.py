"""Months in which a source's traffic left its trend."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.functions.expressions import month_start
from clickcart.sources.tables import ShopTables, dedupe


def _residuals(y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through each beginning of ``y``."""
    n, x, y = np.arange(1, len(y) + 1), np.arange(len(y)), y - y[0]
    sx, sy, sxx, sxy, syy = (np.cumsum(v) for v in (x, y, x * x, x * y, y * y))
    xx, xy, yy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros(len(y)), where=xx > 0), 0)


def best_stretches(y: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where to cut ``y`` into stretches of at least ``shortest`` values, each with a line of its
    own, so that squared residuals and a ``penalty`` for each stretch add up to the least.

    Returns the starts of the stretches, none if ``y`` is too short. Of equal ways, the one with
    fewer stretches and then with earlier cuts counts.
    """
    # The best way to cut all values before a place: its cost, number of stretches and starts.
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for begin in range(len(y) - shortest + 1):
        if begin not in best:
            continue
        cost, count, starts = best[begin]
        for size, residual in enumerate(_residuals(y[begin:]), 1):
            if size >= shortest:
                way = (round(cost + residual + penalty, 10), count + 1, (*starts, begin))
                best[begin + size] = min(way, best.get(begin + size, way))
    return list(best[len(y)][2]) if len(y) in best else []


def traffic_breaks(t: ShopTables, penalty: float = 0.2, shortest: int = 3) -> DataFrame:
    """Stretches of steady growth in each source's monthly sessions.

    ``monthly_growth`` is the growth of a stretch, and ``jump`` how far traffic stood above (or
    below) the trend of the stretch before when it began, NULL for the first. A higher
    ``penalty`` finds fewer breaks. The first and last month of a source are incomplete and don't
    count. Sources differ by more than case and outer spaces; without one, visits are 'unpaid'.
    """
    source = F.coalesce(F.nullif(F.lower(F.trim("utm_source")), F.lit("")), F.lit("unpaid")).alias("source")
    monthly = dedupe(t.sessions, "website_session_id").groupBy(source, month_start().alias("month")).agg(F.count("*").alias("sessions"))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:  # one row for each month of a source
        counts = rows.set_index(pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M"))["sessions"]
        months = pd.period_range(counts.index.min(), counts.index.max(), freq="M")[1:-1]
        y = np.log1p(counts.reindex(months, fill_value=0).to_numpy(float))
        starts, out, before = best_stretches(y, penalty, shortest), [], None
        for begin, end in zip(starts, [*starts, len(y)][1:], strict=True):
            slope, level = np.polyfit(np.arange(end - begin), y[begin:end], 1)
            jump = None if before is None else float(np.expm1(level - before[1] - before[0] * (begin - before[2])))
            out.append((rows["source"].iloc[0], months[begin].start_time.date(), months[end - 1].start_time.date(), float(np.expm1(slope)), jump))
            before = slope, level, begin
        return pd.DataFrame(out, columns=["source", "first_month", "last_month", "monthly_growth", "jump"])

    found = monthly.groupBy("source").applyInPandas(
        stretches, "source string, first_month date, last_month date, monthly_growth double, jump double"
    )
    return found.withColumns({c: F.round(F.nanvl(c, F.lit(None)), 4) for c in ("monthly_growth", "jump")})
