"""Dates on which a region's sales move to a new level for weeks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.model import Store
from tallyspark.plans.reports import geo_sales

LEAST_WEEKS = 4
SCHEMA = "region string, first_day date, last_day date, level double, change double"


def cut_levels(sales: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where a series is best cut into periods of steady level; each cut is the first week of a period.

    The cuts minimize the squared differences from the periods' means plus a
    penalty for each cut, ln(n) times the mean squared change from one week
    to the next.  Of equal solutions the one with fewer, then earlier cuts wins.
    """
    n = len(sales)
    if n < 2 * least:
        return []
    penalty = math.log(n) * float(np.mean(np.diff(sales) ** 2))
    centred = sales - sales.mean()
    total, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    room = 1e-9 * (squares[-1] + penalty)  # rounding doesn't make two equal sums differ
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(least, n + 1):
        for start in (0, *range(least, end - least + 1)):
            if start and best[start] is None:
                continue
            spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
            cost, cuts = (best[start][0] + penalty, [*best[start][1], start]) if start else (0.0, [])
            cost += max(0.0, float(spread))
            if best[end] is None or cost < best[end][0] - room \
                    or cost <= best[end][0] + room and (len(cuts), cuts) < (len(best[end][1]), best[end][1]):
                best[end] = cost, cuts
    return best[n][1]


def sales_level_shifts(store: Store) -> DataFrame:
    """Periods of steady weekly sales per region, with the ``change`` from one to the next.

    Weeks run from Monday to Sunday; those cut off by the first or last order
    day are left out.  A region's series has one value per week of the
    calendar, so each is searched in one task.
    """
    day = store.order_detail.agg(F.min("order_date"), F.max("order_date")).first()
    if day[0] is None:
        return store.order_detail.sparkSession.createDataFrame([], SCHEMA)
    first = day[0] + dt.timedelta(days=-day[0].weekday() % 7)
    weeks = max(0, ((day[1] - first).days + 1) // 7)
    week = F.floor(F.datediff("order_date", F.lit(first)) / 7).cast("int")
    sums = geo_sales(store, "week", extra={"week": week}).groupBy("region", "week").agg(F.sum("amount").cast("double").alias("sales"))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        sales = np.zeros(weeks)
        inside = series[(series["week"] >= 0) & (series["week"] < weeks)]
        sales[inside["week"]] = inside["sales"]
        edges = [0, *cut_levels(sales), weeks] if weeks else []
        spans = list(zip(edges, edges[1:]))
        levels = [float(sales[a:b].mean()) for a, b in spans]
        return pd.DataFrame({
            "region": series["region"].iloc[0],
            "first_day": [first + dt.timedelta(weeks=a) for a, _ in spans],
            "last_day": [first + dt.timedelta(weeks=b, days=-1) for _, b in spans],
            "level": levels, "change": [None, *np.diff(levels)][:len(levels)]})
    return sums.groupBy("region").applyInPandas(periods, SCHEMA).orderBy("region", "first_day")
