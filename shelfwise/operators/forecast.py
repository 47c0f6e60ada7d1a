"""Monthly revenue forecast per region from its seasonal history.

Each region's revenue is first reduced to one row per month (a distributed
aggregate), so the model for a region sees at most one row per month of
history however many sales it has.  The last month is usually partial; its
revenue is scaled up to a full month by the share of the month's days with
sales in the whole feed.  The model is log-linear with month-of-year effects,

    ln(revenue) = a + b * t + c[month],

fitted per region by least squares (regions are independent groups, fitted in
parallel with ``applyInPandas``), and forecast for the months after the
last observed one.  Trend and month effects are shrunk towards zero, the more so
the shorter a region's history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_value
from shelfwise.session import checkpoint_root

FORECAST_SCHEMA = (
    "region string, year int, month int, forecast_revenue double, trend_pct_per_month double, "
    "n_months_history int"
)


def monthly_region_history(silver: DataFrame) -> DataFrame:
    """Revenue per canonical region and month, scaled to full months."""
    per_month = silver.groupBy(canonical_value("region").alias("region"), "year", "month").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.bit_or(F.expr("shiftleft(1, day(sale_date) - 1)")).alias("days"))
    # One bit per day of the month: the days on which any region sold.
    days_with_sales = F.bit_count(F.bit_or("days").over(Window.partitionBy("year", "month")))
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return per_month.select("region", "year", "month", (F.col("revenue") * days_in_month / days_with_sales).alias("revenue"))


def _fit_and_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["year", "month"])
        t = (pdf["year"] * 12 + pdf["month"] - 1).to_numpy(dtype=float)
        y = pdf["revenue"].to_numpy(dtype=float)
        keep = y > 0
        t_fit, y_fit, m_fit = t[keep], np.log(y[keep]), pdf["month"].to_numpy()[keep]
        last = int(pdf["last_month"].iloc[0])
        future = np.arange(last + 1, last + 1 + horizon, dtype=float)
        f_month = (future % 12 + 1).astype(int)
        # One model for every length of history: a level, a trend and month effects, the last two
        # shrunk towards zero.  Month effects need more than a year to tell them from the trend, so
        # their shrinkage falls steeply, but smoothly, with the months at hand.
        design = lambda at, months: np.column_stack([np.ones_like(at), at - last, *[(months == m).astype(float) for m in range(1, 13)]])
        slope = 0.0
        if len(t_fit):
            x = design(t_fit, m_fit)
            shrink = np.diag([0.0, 1.0, *[(12 / len(t_fit)) ** 6] * 12])
            coef = np.linalg.solve(x.T @ x + shrink, x.T @ y_fit)
            pred, slope = np.exp(design(future, f_month) @ coef), coef[1]
        else:
            pred = np.full(horizon, float(np.mean(y)) if len(y) else np.nan)
        return pd.DataFrame({
            "region": pdf["region"].iloc[0],
            "year": (future // 12).astype(int),
            "month": f_month,
            "forecast_revenue": pred,
            "trend_pct_per_month": (np.exp(slope) - 1) * 100,
            "n_months_history": len(pdf),
        })

    return fit


def _with_last_month(history: DataFrame) -> DataFrame:
    """Add the last month of any region, so that forecasts begin after it for all of them."""
    return history.withColumn("last_month", history.agg(F.max(F.col("year") * 12 + F.col("month") - 1)).scalar())


def revenue_forecast(silver: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast revenue of the ``horizon`` months after the last observed month, per region."""
    history = _with_last_month(monthly_region_history(silver))
    return history.groupBy("region").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)


def forecast_backtest(silver: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast error per region on the last ``horizon`` complete months of history.

    Complete months are those with sales on every calendar day of the feed.
    The model is fitted on the months before the held-out ones, exactly as
    :func:`revenue_forecast` fits the full history, and its forecasts are set
    against the actual (full-month) revenue of each held-out month.
    """
    checkpoint_root(silver.sparkSession)
    # One row per region and month, stored once for the training and held-out parts.
    history = monthly_region_history(silver).withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1
    ).checkpoint(eager=True)
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    coverage = silver.groupBy("year", "month").agg(F.count_distinct("sale_date").alias("_days"))
    complete = coverage.where(F.col("_days") == days_in_month).select(
        (F.col("year") * 12 + F.col("month") - 1).alias("_m")
    )
    last_complete = complete.agg(F.max("_m")).scalar()
    first_held = last_complete - F.lit(horizon - 1)
    train = history.where(F.col("_m") < first_held).drop("_m")
    held = history.where((F.col("_m") >= first_held) & (F.col("_m") <= last_complete)).select(
        "region", "year", "month", F.col("revenue").alias("actual_revenue")
    )
    forecast = _with_last_month(train).groupBy("region").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)
    joined = held.join(forecast.select("region", "year", "month", "forecast_revenue"),
                       ["region", "year", "month"], "left")
    error = F.abs(F.col("forecast_revenue") - F.col("actual_revenue")) / F.abs(F.col("actual_revenue")) * 100
    return joined.select(
        "region", "year", "month", "actual_revenue", "forecast_revenue",
        F.when(F.col("actual_revenue") != 0, error).alias("abs_pct_error"),
    )
