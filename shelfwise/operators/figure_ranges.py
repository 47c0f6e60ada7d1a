"""How sure the assistant's key figures are: ranges from redrawn sales records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Records are gathered in this many random groups, each redrawn as one.  Errors of records are
#: unrelated, so groups vary like their records, with a relative error of the spread of sqrt(2 / GROUPS).
GROUPS = 1 << 16
#: Redrawn values per figure: the 2.5 % limits then lie between the 1.5 % and 3.5 % points, with near certainty.
REDRAWS = 2000

_SUMS = ("first_revenue", "last_revenue", "promo_units", "promo_rows", "other_units", "other_rows", "shelf_value", "n")
FIGURES = ("growth_pct", "uplift_pct", "avg_sim_revenue")


def figures_of(sums: np.ndarray, factor: float) -> np.ndarray:
    """The key figures, as rows, from the columns of ``_SUMS``; not a number where a figure has no value."""
    first, last, promo_units, promo_rows, other_units, other_rows, shelf_value, n = sums.T.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        regular = other_units / other_rows
        found = np.array([(last - first) / first * 100, (promo_units / promo_rows - regular) / regular * 100, shelf_value / n * factor])
    return np.where(np.isfinite(found), found, np.nan)


def key_figure_ranges(silver: DataFrame, hike_pct: int = 10, demand_drop_pct: int = 5) -> DataFrame:
    """Sales growth, promotion uplift and projected price-hike revenue, each with the range of 95 % of its redrawn values.

    Records are redrawn by random weights (a Poisson bootstrap): all rows of a record count as often as
    it was drawn.  Silver is reduced to exact sums per group of records; the groups'
    sums, at most ``GROUPS`` rows whatever the size of Silver, are then weighted anew for each redraw, in parallel.
    Weights depend only on the group and the redraw, so the order of the rows doesn't matter.
    """
    spark, on = silver.sparkSession, F.col("is_promo")
    period = F.col("year") * 100 + F.col("month")
    in_month = lambda end: F.sum(F.when(period == silver.agg(end(period)).scalar(), F.col("revenue")))
    rows = silver.groupBy(F.pmod(F.xxhash64("record_id"), F.lit(GROUPS)).alias("group")).agg(
        in_month(F.min).alias("first_revenue"), in_month(F.max).alias("last_revenue"),
        F.sum(F.when(on, F.col("units_sold"))).alias("promo_units"), F.count_if(on).alias("promo_rows"),
        F.sum(F.when(~on, F.col("units_sold"))).alias("other_units"), F.count_if(~on).alias("other_rows"),
        F.sum(F.col("price") * F.col("units_sold")).alias("shelf_value"), F.count("*").alias("n"),
    ).select("group", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _SUMS])
    sums = rows.toPandas().sort_values("group")
    places, sums = sums["group"].to_numpy(), sums[list(_SUMS)].to_numpy()
    factor = (1 + hike_pct / 100) * (1 - demand_drop_pct / 100)

    def redraw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = (np.random.Generator(np.random.Philox(int(k))).poisson(1.0, GROUPS)[places] for k in batch["id"])
            drawn = np.array([w @ sums for w in weights]).reshape(-1, len(_SUMS))
            yield pd.DataFrame(figures_of(drawn, factor).T, columns=list(FIGURES))

    values = figures_of(sums.sum(axis=0, keepdims=True), factor)[:, 0]
    redrawn = spark.range(REDRAWS).mapInPandas(redraw, ", ".join(f"{f} double" for f in FIGURES)).toPandas()
    out = []
    for name, value in zip(FIGURES, values):
        drawn = redrawn[name].dropna()
        limits = np.quantile(drawn, [0.025, 0.975], method="inverted_cdf").tolist() if len(drawn) else [None, None]
        out.append((name, *((None, None, None) if np.isnan(value) else (float(value), *limits))))
    return spark.createDataFrame(out, "figure string, value double, low double, high double")
