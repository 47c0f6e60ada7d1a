"""Silver breakdowns by region, category, promotion and holiday.

Groups use Silver's trimmed values compared exactly and case-sensitively; a
null value is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import above_mean, exact_mean, pct_change, ratio
from shelfwise.session import checkpoint_root

#: Rows of group means that every executor may hold; about 100 MB at most with names of ordinary length.
BROADCAST_GROUPS = 500_000


def _totals(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def category_revenue_share(silver: DataFrame) -> DataFrame:
    """Each (region, category)'s revenue and its share of the region's revenue.

    The window runs over the aggregated pairs, not over Silver rows.
    """
    pairs = silver.groupBy("region", "category").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue")
    )
    region_total = F.sum("total_revenue").over(Window.partitionBy("region"))
    return pairs.withColumn("share", ratio(F.col("total_revenue"), region_total))


def region_category_rollup(silver: DataFrame) -> DataFrame:
    """Totals per (region, category), per region and overall, told apart by ``level``."""
    rolled = silver.rollup("region", "category").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "region_category")
        .when(F.col("_gid") == 1, "region")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "category", "total_revenue",
                         "total_units", "n_rows")


def seasonality_by_category(silver: DataFrame) -> DataFrame:
    """Mean row revenue per (category, month number), all years pooled."""
    return silver.groupBy("category", "month").agg(
        exact_mean("revenue").alias("avg_monthly_revenue"), F.count(F.lit(1)).alias("n_rows")
    )


def promo_uplift_by_category(silver: DataFrame) -> DataFrame:
    """Mean units on and off promotion and the uplift, per category."""
    on, off = F.col("is_promo"), ~F.col("is_promo")
    means = silver.groupBy("category").agg(
        ratio(F.sum(F.when(on, F.col("units_sold"))), F.count_if(on)).alias("promo_avg_units"),
        ratio(F.sum(F.when(off, F.col("units_sold"))), F.count_if(off)).alias("non_promo_avg_units"),
    )
    return means.withColumn(
        "uplift_pct", pct_change(F.col("promo_avg_units"), F.col("non_promo_avg_units"))
    )


def group_revenue_anomalies(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Silver rows above ``factor`` times the mean revenue of their (region, category).

    Group means are stored first.  They are broadcast if there are at most
    ``BROADCAST_GROUPS`` of them, so that Silver isn't shuffled by a few dozen keys;
    otherwise Spark joins by shuffle, with adaptive skew splitting.
    """
    checkpoint_root(silver.sparkSession)
    means = silver.groupBy("region", "category").agg(
        exact_mean("revenue").alias("group_mean"), F.sum("revenue").cast("decimal(28,4)").alias("_sum"), F.count("revenue").alias("_n")).checkpoint()
    if means.count() <= BROADCAST_GROUPS:
        means = F.broadcast(means)
    m = means.select(F.col("region").alias("_r"), F.col("category").alias("_c"), "group_mean", "_sum", "_n")
    joined = silver.join(
        m, F.col("region").eqNullSafe(F.col("_r")) & F.col("category").eqNullSafe(F.col("_c"))
    )
    return joined.where(above_mean(F.col("revenue"), factor, F.col("_sum"), F.col("_n"))).drop("_r", "_c", "_sum", "_n")


def promo_holiday_breakdown(silver: DataFrame) -> DataFrame:
    """Rows, mean units and mean revenue per (is_promo, holiday_flag)."""
    return silver.groupBy("is_promo", "holiday_flag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("units_sold").alias("avg_units_sold"),
        exact_mean("revenue").alias("avg_revenue"),
    )


# DuckDB references over ``silver``.
CATEGORY_REVENUE_SHARE_SQL = """
WITH p AS (SELECT region, category, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue
           FROM silver GROUP BY region, category)
SELECT region, category, total_revenue,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(sum(total_revenue) OVER (PARTITION BY region) AS DOUBLE), 0)
           AS share
FROM p
"""

REGION_CATEGORY_ROLLUP_SQL = """
SELECT CASE grouping(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region' ELSE 'total' END
           AS level,
       region, category, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS n_rows
FROM silver GROUP BY ROLLUP (region, category)
"""

SEASONALITY_BY_CATEGORY_SQL = """
SELECT category, month, avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue, count(*) AS n_rows
FROM silver GROUP BY category, month
"""

PROMO_UPLIFT_BY_CATEGORY_SQL = """
WITH m AS (
  SELECT category, avg(CASE WHEN is_promo THEN units_sold END) AS promo_avg_units,
         avg(CASE WHEN NOT is_promo THEN units_sold END) AS non_promo_avg_units
  FROM silver GROUP BY category)
SELECT *, (promo_avg_units - non_promo_avg_units) / NULLIF(non_promo_avg_units, 0) * 100 AS uplift_pct FROM m
"""

GROUP_REVENUE_ANOMALIES_SQL = """
WITH g AS (SELECT region, category, avg(CAST(revenue AS DOUBLE)) AS group_mean, sum(revenue) AS s, CAST(count(*) AS DECIMAL(15,0)) AS n
           FROM silver GROUP BY region, category)
SELECT s.*, g.group_mean
FROM silver s JOIN g ON s.region IS NOT DISTINCT FROM g.region AND s.category IS NOT DISTINCT FROM g.category
WHERE s.revenue * g.n > 2 * g.s
"""

PROMO_HOLIDAY_BREAKDOWN_SQL = """
SELECT is_promo, holiday_flag, count(*) AS n_rows, avg(units_sold) AS avg_units_sold,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM silver GROUP BY is_promo, holiday_flag
"""
