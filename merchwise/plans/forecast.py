"""Next-week demand forecast per brand style, chosen by backtest.

A week without a style week counts as 0 units.  Everything is window sums over
each style's own weekly series, so the work is spread by style.
"""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwise.params import as_date
from merchwise.plans.weekly import style_weeks
from merchwise.sources.tables import Tables

WINDOWS = (1, 2, 3, 4, 6, 8, 13)
# Weight of the naive forecast in each blended candidate.
WEIGHTS = (0.0, 0.25, 0.5, 0.75)


def _day(c: str = "end_dt"):
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def candidate_forecasts(series: DataFrame, windows=WINDOWS) -> DataFrame:
    """Per style week: moving averages, last year's next week and the next week's actual units."""
    w = Window.partitionBy("brd_cd", "style_cd").orderBy(_day())

    def units(first: int, last: int):
        return F.coalesce(F.sum("units").over(w.rangeBetween(first, last)), F.lit(0)).cast("double")

    return series.select(
        "brd_cd",
        "style_cd",
        "end_dt",
        *[(units(-7 * (k - 1), 0) / F.lit(float(k))).alias(f"ma{k}") for k in windows],
        units(7 - 364, 7 - 364).alias("last_year"),
        units(7, 7).alias("actual"),
    )


def demand_forecast(
    tables: Tables,
    as_of,
    backtest_weeks: int = 26,
    windows=WINDOWS,
    weights=WEIGHTS,
) -> DataFrame:
    """Forecast of each brand style's net units for the week after ``as_of``.

    Candidates blend the naive forecast (this week's units) with a k-week
    moving average or with the same season a year earlier.  Each is compared
    with the naive forecast in every one of the ``backtest_weeks`` before
    ``as_of``.  The forecast is for a single week, in which it should not be
    worse than the naive one, so the steadiest gain wins, not the largest: the
    candidate whose mean gain is the most standard errors above zero, and at
    least two.  Weeks after ``as_of`` are never read.  Sales without a style
    form a group of their own.
    """
    as_of = as_date(as_of)
    series = style_weeks(tables, end=as_of).select(
        "brd_cd", "style_cd", "end_dt", F.coalesce(F.col("sale_qty"), F.lit(0)).alias("units")
    )
    cands = candidate_forecasts(series, windows)
    others = [f"ma{k}" for k in windows if k > 1] + ["last_year"]
    blends = [F.lit(w) * F.col("ma1") + F.lit(1 - w) * F.col(c) for c in others for w in weights]
    naive_error = F.abs(F.col("ma1") - F.col("actual"))
    origins = [as_of - dt.timedelta(days=7 * j) for j in range(1, backtest_weeks + 1)]
    # One row per backtest week: the mean gain of each candidate over the naive forecast.
    weekly = (
        cands.filter(F.col("end_dt").isin(origins))
        .groupBy("end_dt")
        .agg(*[F.avg(naive_error - F.abs(c - F.col("actual"))).alias(f"g{i}") for i, c in enumerate(blends)])
        .collect()
    )
    chosen, best = F.col("ma1"), 2.0
    for i, blend in enumerate(blends):
        gains = [row[f"g{i}"] for row in weekly]
        if len(gains) < 2:
            break
        gain, error = statistics.mean(gains), statistics.stdev(gains) / len(gains) ** 0.5
        if gain > 0 and gain > best * error:
            chosen, best = blend, gain / error if error else float("inf")
    return cands.filter(F.col("end_dt") == F.lit(as_of)).select(
        "brd_cd", "style_cd", chosen.cast("double").alias("forecast")
    )
