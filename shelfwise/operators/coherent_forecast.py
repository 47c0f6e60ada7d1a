"""Monthly revenue forecasts for the company, regions, categories and their pairs that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_value
from shelfwise.session import checkpoint_root

_FORECASTS = "run string, level string, region string, category string, period int, forecast double, per_month double"


def seasonal_forecast(revenue: np.ndarray, horizon: int, season_weight: float = 2.0, damping: float = 0.25) -> np.ndarray:
    """The months after ``revenue``: the last year's mean, moved by month effects and a damped trend.

    A month's effect is its share of its own year, averaged over the years together with
    ``season_weight`` years without any effect.  The trend is the last year against the one before.
    """
    n, last = len(revenue), revenue[-12:].mean()
    before = revenue[-24:-12].mean() if n >= 24 else last
    trend = np.clip(last / before, 0.5, 2) ** damping if before > 0 and last > 0 else 1.0
    years = [revenue[end - 12 : end] for end in range(n, 11, -12)]
    shares = [np.roll(y / y.mean(), (end - 12) % 12) for y, end in zip(years, range(n, 11, -12)) if y.mean() > 0]
    effects = (np.sum(shares, axis=0) + season_weight) / (len(shares) + season_weight) if shares else np.ones(12)
    ahead = np.arange(horizon)
    return last * trend ** ((ahead + 6.5) / 12) * effects[(n + ahead) % 12]


def coherent_revenue_forecast(silver: DataFrame, horizon: int = 6, fewest_months: int = 18) -> DataFrame:
    """Forecasts of the last ``horizon`` complete months, from the months before them, and of the next ones, from all.

    Total, regions and categories have enough sales to be forecast by themselves.  Each pair takes its share of the last
    year, moved like its region and then fitted to its category, and all levels are sums of pairs, so they
    agree.  Silver is reduced to a row per pair and month; a series has one row per month.
    """
    spark = silver.sparkSession
    checkpoint_root(spark)
    empty = "level string, region string, category string, year int, month int, forecast_revenue double, actual_revenue decimal(28,4)"
    span = silver.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.last_day(F.max("sale_date")).alias("end")).head()
    if span["first"] is None:
        return spark.createDataFrame([], empty)
    first = span["first"].year * 12 + span["first"].month - 1
    last = span["last"].year * 12 + span["last"].month - 1 - (span["last"] < span["end"])
    if last - first + 1 < fewest_months:
        return spark.createDataFrame([], empty)

    period = (F.col("year") * 12 + F.col("month") - 1).alias("period")
    cells = silver.groupBy(canonical_value("region").alias("region"), canonical_value("category").alias("category"), period).agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue")).where(F.col("period") <= last).checkpoint()
    runs = {"past": last - horizon, "next": last}  # the last month that each forecast knows
    known = F.array(*[F.struct(F.lit(r).alias("run"), F.lit(end).alias("end")) for r, end in runs.items()])
    history = cells.select("region", "category", "period", F.col("revenue").cast("double").alias("revenue"), F.inline(known)).where("period <= end")

    def levels(*names: str) -> Column:
        of = lambda name: F.struct(F.lit(name).alias("level"), *[(F.col(c) if c in name else F.lit(None).cast("string")).alias(c) for c in ("region", "category")])
        return F.inline(F.array(*map(of, names)))

    def forecast(own: pd.DataFrame) -> pd.DataFrame:
        key, end = own.iloc[0], runs[own["run"].iloc[0]]
        revenue = np.bincount(own["period"] - first, own["revenue"], end - first + 1)
        return pd.DataFrame({"run": key["run"], "level": key["level"], "region": key["region"], "category": key["category"],
                             "period": np.arange(end + 1, end + 1 + horizon), "forecast": seasonal_forecast(revenue, horizon), "per_month": revenue[-12:].mean()})

    # Null names are groups of their own; the list of levels keeps "all regions" apart from "region unknown".
    small = history.select("run", "period", "revenue", levels("total", "region", "category"))
    series = small.groupBy("run", "level", "region", "category", "period").agg(F.sum("revenue").alias("revenue"))
    found = series.groupBy("run", "level", "region", "category").applyInPandas(forecast, _FORECASTS).checkpoint()
    of = lambda level: found.where(F.col("level") == level)
    # Regions are scaled to the total, and so are categories.
    scale = lambda level: of(level).groupBy("run", "period").agg(F.sum("forecast").alias("sum")).join(
        of("total").select("run", "period", "forecast"), ["run", "period"]).select("run", "period", F.try_divide("forecast", "sum").alias("scale"))
    same = lambda a, b, column: F.col(f"{a}.run").eqNullSafe(F.col(f"{b}.run")) & F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))
    shares = history.groupBy("run", "region", "category").agg(F.sum(F.when(F.col("period") > F.col("end") - 12, F.col("revenue"))).alias("year")).where("year > 0")
    moved = shares.alias("s").join(of("region").alias("f"), same("s", "f", "region")).join(scale("region").alias("k"), F.expr("k.run = f.run and k.period = f.period")).select(
        "s.run", "s.region", "s.category", "f.period", (F.col("year") / 12 * F.try_divide(F.col("forecast"), F.col("per_month")) * F.col("scale")).alias("value")).checkpoint()
    sums = moved.groupBy("run", "category", "period").agg(F.sum("value").alias("sum"))
    fit = of("category").alias("f").join(sums.alias("m"), same("f", "m", "category") & F.expr("f.period = m.period")).join(
        scale("category").alias("k"), F.expr("k.run = f.run and k.period = f.period")).select(
        "f.run", "f.category", "f.period", F.coalesce(F.try_divide(F.col("forecast") * F.col("scale"), F.col("sum")), F.lit(0.0)).alias("factor"))
    pairs = moved.alias("m").join(fit.alias("f"), same("m", "f", "category") & F.expr("f.period = m.period")).select(
        "m.region", "m.category", "m.period", (F.col("value") * F.col("factor")).alias("forecast"), F.lit(None).cast("decimal(28,4)").alias("actual"))

    zero, no_value = F.lit(0.0).alias("forecast"), F.lit(None).cast("decimal(28,4)").alias("actual")
    covered = cells.select("region", "category").distinct().select(
        "region", "category", F.explode(F.sequence(F.lit(last - horizon + 1), F.lit(last + horizon))).alias("period"), zero, no_value)
    actual = cells.where(F.col("period") > last - horizon).select("region", "category", "period", zero, F.col("revenue").alias("actual"))
    rows = covered.union(pairs).union(actual).select("period", "forecast", "actual", levels("total", "region", "category", "region_category")).groupBy(
        "level", "region", "category", "period").agg(F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual"))
    return rows.select(
        "level", "region", "category", F.floor(F.col("period") / 12).cast("int").alias("year"), (F.col("period") % 12 + 1).cast("int").alias("month"),
        F.col("forecast").alias("forecast_revenue"),
        F.when(F.col("period") <= last, F.coalesce("actual", F.lit(0))).cast("decimal(28,4)").alias("actual_revenue"))
