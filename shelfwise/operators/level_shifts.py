"""Days on which the sales of a store or category moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_value

RUNS = "series_type string, series_id string, from_date date, to_date date, avg_day_revenue double, shift_pct double"


def best_runs(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the runs of a series begin, and its end, at the least squared differences from each run's mean plus ``penalty`` per cut.

    Runs have at least ``shortest`` values; a shorter series is one run.  Of equally good ways the one with
    fewer runs wins.  For each end all beginnings are tried at once.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0, n]
    centred = values - values.mean()
    sums, squares = np.concatenate(([0], centred.cumsum())), np.concatenate(([0], (centred**2).cumsum()))
    cost, runs, back = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -penalty
    same = 1e-12 * (1 + squares[-1])  # costs this close differ by rounding only
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        total = cost[begin] + penalty + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        best = np.flatnonzero(total <= total.min() + same)
        back[end] = k = best[runs[best].argmin()]
        cost[end], runs[end] = total[k], runs[k] + 1
    places = [n]
    while places[-1]:
        places.append(int(back[places[-1]]))
    return places[::-1]


def sales_level_shifts(silver: DataFrame, shortest: int = 28) -> DataFrame:
    """The runs of days at one level, for every store and every category, and the shift from one run to the next in percent.

    A day's value is the logarithm of the series' revenue against the whole company's, so what moves all
    sales alike is no shift.  Days without sales count.  Silver is reduced to one row per series and day first; a series
    has no more rows than the calendar has days, and the company's revenue per day is just as small.
    """
    cells = silver.groupBy("sale_date", "store_id", canonical_value("category").alias("category")).agg(F.sum("revenue").alias("r"))
    series = F.array(F.struct(F.lit("store").alias("series_type"), F.col("store_id").cast("string").alias("series_id")),
                     F.struct(F.lit("category").alias("series_type"), F.col("category").alias("series_id")))
    days = (cells.select("sale_date", "r", F.inline(series)).where("series_id <> ''")
            .groupBy("series_type", "series_id", "sale_date").agg(F.sum("r").cast("double").alias("r")))
    company = silver.groupBy("sale_date").agg(F.sum("revenue").cast("double").alias("r")).toPandas()
    company = company.set_index(pd.to_datetime(company["sale_date"]))["r"]

    def runs(own: pd.DataFrame) -> pd.DataFrame:
        own_days = own.set_index(pd.to_datetime(own["sale_date"]))["r"]
        calendar = pd.date_range(own_days.index.min(), own_days.index.max())
        revenue = own_days.reindex(calendar, fill_value=0.0).to_numpy()
        values = np.log1p(revenue) - np.log1p(company.reindex(calendar, fill_value=0.0).to_numpy())
        noise = (np.diff(values) ** 2).mean() / 2 if len(values) > 1 else 0.0
        places = best_runs(values, shortest, 2 * np.log(len(values)) * noise)
        spans = list(zip(places, places[1:]))
        levels = np.array([values[a:b].mean() for a, b in spans])
        return pd.DataFrame({
            "series_type": own["series_type"].iloc[0], "series_id": own["series_id"].iloc[0],
            "from_date": [calendar[a].date() for a, _ in spans], "to_date": [calendar[b - 1].date() for _, b in spans],
            "avg_day_revenue": [revenue[a:b].mean() for a, b in spans], "shift_pct": [None, *(100 * np.expm1(np.diff(levels)))],
        })

    return days.groupBy("series_type", "series_id").applyInPandas(runs, RUNS)
