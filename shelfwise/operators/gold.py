"""Silver to Gold: monthly, promotion and region-category aggregates.

Every Gold table is a grouped aggregate with map-side partial aggregation, so
only a few rows per group and task cross the shuffle however skewed the keys.
Money is summed as exact decimals; means are exact sums divided by counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import exact_mean, ratio
from shelfwise.session import checkpoint_root


def daily_totals(silver: DataFrame) -> DataFrame:
    """Revenue and units per sale day: the grain every calendar rollup starts from."""
    return silver.groupBy("year", "month", "sale_date").agg(
        F.sum("revenue").alias("day_revenue"),
        F.sum("units_sold").alias("day_units"),
        F.count(F.lit(1)).alias("day_rows"),
    )


def gold_monthly(silver: DataFrame) -> DataFrame:
    """Total revenue, units and selling days per calendar month, in month order.

    Days are aggregated first, so the distinct-day count is a plain count of
    daily rows and the month step only sees one row per day.
    """
    return (
        daily_totals(silver)
        .groupBy("year", "month")
        .agg(
            F.sum("day_revenue").cast("decimal(28,4)").alias("total_revenue"),
            F.sum("day_units").cast("long").alias("total_units"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .orderBy("year", "month")
    )


def gold_promo(silver: DataFrame) -> DataFrame:
    """Mean units and revenue of rows on and off promotion, with row counts."""
    return silver.groupBy("is_promo").agg(
        exact_mean("units_sold").alias("avg_units_sold"),
        exact_mean("revenue").alias("avg_revenue"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def gold_region_category(silver: DataFrame) -> DataFrame:
    """Revenue, units and rows per (region, category), values compared exactly."""
    return silver.groupBy("region", "category").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def gold_tables(silver: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The monthly, promotion and region-category tables from a single scan of Silver.

    Silver is reduced to days by promotion, region and category, which is stored and then rolled up.
    """
    checkpoint_root(silver.sparkSession)
    cells = silver.groupBy("year", "month", "sale_date", "is_promo", "region", "category").agg(
        F.sum("revenue").alias("r"), F.sum("units_sold").alias("u"), F.count(F.lit(1)).alias("n")).checkpoint()
    revenue, units, rows = F.sum("r"), F.sum("u"), F.sum("n")
    totals = revenue.cast("decimal(28,4)").alias("total_revenue"), units.alias("total_units")
    return (
        cells.groupBy("year", "month").agg(*totals, F.count_distinct("sale_date").alias("n_days")).orderBy("year", "month"),
        cells.groupBy("is_promo").agg(ratio(units, rows).alias("avg_units_sold"), ratio(revenue, rows).alias("avg_revenue"), rows.alias("n_rows")),
        cells.groupBy("region", "category").agg(*totals, rows.alias("n_rows")),
    )


# DuckDB references; each runs over a ``silver`` relation.
GOLD_MONTHLY_SQL = """
SELECT year, month, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units,
       count(DISTINCT sale_date) AS n_days
FROM silver GROUP BY year, month ORDER BY year, month
"""

GOLD_PROMO_SQL = """
SELECT is_promo, avg(units_sold) AS avg_units_sold, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
       count(*) AS n_rows
FROM silver GROUP BY is_promo
"""

GOLD_REGION_CATEGORY_SQL = """
SELECT region, category, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS n_rows
FROM silver GROUP BY region, category
"""
