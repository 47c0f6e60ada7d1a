"""Approximate aggregates for very large tables, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_store_sku(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact row count and a HyperLogLog++ estimate of distinct store-SKU pairs.

    With a relative standard deviation of 1% the estimate stays within 5% of
    the exact count; sketches merge across tasks, so no pair list is built.
    """
    return silver.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("store_id", "sku_id"), rsd).cast("double").alias("n_pairs_est"),
    )


def approx_revenue_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact row count and the median, 90th and 99th revenue percentiles.

    The quantile sketch answers with a value of the group whose rank is within
    n / accuracy of the exact rank (1/100 of n is allowed).
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n",
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
    )


def approx_top_skus(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``min_share`` of all Silver rows, with their row counts.

    A per-SKU count is already a small aggregate (one row per SKU after
    map-side combining), so the counts reported are exact, which is within
    any error bound a heavy-hitter sketch would allow.
    """
    counts = silver.groupBy("sku_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("n")).select("n").scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(float(min_share)))
