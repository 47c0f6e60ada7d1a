"""Trends over Silver and monthly Gold: seasonality, growth, anomalies, uplift.

Single-row results are global aggregates rather than driver-side arithmetic,
and a threshold derived from an aggregate is attached as a scalar subquery,
so each operator is one lazy plan and nothing is collected on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import above_mean, exact_mean, pct_change


def seasonality(silver: DataFrame) -> DataFrame:
    """Mean revenue of individual rows per month number, all years pooled, in month order."""
    return (
        silver.groupBy("month")
        .agg(exact_mean("revenue").alias("avg_monthly_revenue"))
        .orderBy("month")
    )


def mean_revenue(silver: DataFrame) -> DataFrame:
    """One row: the mean revenue of all Silver rows (null when there are none)."""
    return silver.agg(exact_mean("revenue").alias("avg_rev"))


def revenue_anomalies(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Silver rows with revenue strictly above ``factor`` times the global mean.

    The mean includes the anomalies.  Its sum and count are scalar subqueries, so the
    filter runs in the same job, and the comparison is exact.
    """
    total = silver.agg(F.sum("revenue").cast("decimal(28,4)")).scalar()
    return silver.where(above_mean(F.col("revenue"), factor, total, silver.agg(F.count("revenue")).scalar()))


def _period_key():
    # A numeric key sorts like (year, month) and is null only for a null period.
    return F.col("year") * 100 + F.col("month")


def sales_growth(monthly: DataFrame) -> DataFrame:
    """One row: first and last month of monthly Gold and the growth between them.

    growth_pct = (last - first) / first * 100; direction is 'positive' above 0
    and 'negative' otherwise.  Only the two end months count, however partial.
    """
    key = _period_key()
    ends = monthly.agg(
        F.min_by(F.struct("year", "month", "total_revenue"), key).alias("f"),
        F.max_by(F.struct("year", "month", "total_revenue"), key).alias("l"),
    )
    growth = pct_change(F.col("l.total_revenue"), F.col("f.total_revenue"))
    return ends.select(
        F.col("f.year").alias("first_year"),
        F.col("f.month").alias("first_month"),
        F.col("f.total_revenue").alias("first_revenue"),
        F.col("l.year").alias("last_year"),
        F.col("l.month").alias("last_month"),
        F.col("l.total_revenue").alias("last_revenue"),
        growth.alias("growth_pct"),
    ).withColumn(
        "direction",
        F.when(F.col("growth_pct") > 0, "positive").when(F.col("growth_pct").isNotNull(), "negative"),
    )


def promo_uplift(promo: DataFrame) -> DataFrame:
    """One row: mean units on and off promotion and the relative uplift in percent."""
    p = F.max(F.when(F.col("is_promo"), F.col("avg_units_sold")))
    n = F.max(F.when(~F.col("is_promo"), F.col("avg_units_sold")))
    return promo.agg(p.alias("promo_avg_units"), n.alias("non_promo_avg_units")).withColumn(
        "uplift_pct", pct_change(F.col("promo_avg_units"), F.col("non_promo_avg_units"))
    )


def first_period(monthly: DataFrame) -> DataFrame:
    """The earliest month's row (a top-1, not a full sort)."""
    return monthly.orderBy("year", "month").limit(1)


def last_period(monthly: DataFrame) -> DataFrame:
    """The latest month's row (a top-1, not a full sort)."""
    return monthly.orderBy(F.desc("year"), F.desc("month")).limit(1)


def yoy_monthly_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return monthly.select(
        "year", "month", "total_revenue", F.first("total_revenue").over(year_before).alias("prev_year_revenue")
    ).withColumn("yoy_growth_pct", pct_change(F.col("total_revenue"), F.col("prev_year_revenue")))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the calendar month just before it.

    The window isn't partitioned: it sees one row per month of history.
    """
    month_before = Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1)
    return monthly.select(
        "year", "month", "total_revenue", F.first("total_revenue").over(month_before).alias("prev_revenue")
    ).withColumn("mom_growth_pct", pct_change(F.col("total_revenue"), F.col("prev_revenue")))


def store_daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per (store_id, sale_date)."""
    return silver.groupBy("store_id", "sale_date").agg(F.sum("revenue").alias("day_revenue"))


def rolling_store_revenue(silver: DataFrame, days: int = 28) -> DataFrame:
    """Daily revenue per store and its trailing ``days``-day sum.

    Rows are aggregated to store-days first, so each store's window holds at
    most one row per calendar day however many sales a busy store has.
    """
    daily = store_daily_revenue(silver).withColumn("_d", F.unix_date("sale_date"))
    w = Window.partitionBy("store_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_id",
        "sale_date",
        F.col("day_revenue").cast("decimal(28,4)").alias("day_revenue"),
        F.sum("day_revenue").over(w).cast("decimal(28,4)").alias(f"rolling_{days}d_revenue"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days_with_sales"),
    )


def store_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, units, rows and distinct SKUs per store and month.

    SKUs are deduplicated per store-month first (a map-side combined
    aggregate), so a store holding a large share of rows sends only its
    distinct SKUs per task through the shuffle.
    """
    per_sku = silver.groupBy("store_id", "year", "month", "sku_id").agg(
        F.sum("revenue").alias("r"), F.sum("units_sold").alias("u"), F.count(F.lit(1)).alias("n")
    )
    return per_sku.groupBy("store_id", "year", "month").agg(
        F.sum("r").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("u").cast("long").alias("total_units"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_skus"),
    )


def monthly_revenue_by_region_category(silver: DataFrame) -> DataFrame:
    """Revenue, units and rows per (year, month, region, category)."""
    return silver.groupBy("year", "month", "region", "category").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# DuckDB references over ``silver`` or ``monthly`` (Gold monthly) relations.
SEASONALITY_SQL = """
SELECT month, avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue FROM silver GROUP BY month ORDER BY month
"""

MEAN_REVENUE_SQL = "SELECT avg(CAST(revenue AS DOUBLE)) AS avg_rev FROM silver"

REVENUE_ANOMALIES_SQL = """
SELECT * FROM silver
WHERE revenue * (SELECT CAST(count(*) AS DECIMAL(15,0)) FROM silver) > 2 * (SELECT sum(revenue) FROM silver)
"""

SALES_GROWTH_SQL = """
WITH e AS (
  SELECT arg_min(year, year * 100 + month) AS first_year, arg_min(month, year * 100 + month) AS first_month,
         arg_min(total_revenue, year * 100 + month) AS first_revenue,
         arg_max(year, year * 100 + month) AS last_year, arg_max(month, year * 100 + month) AS last_month,
         arg_max(total_revenue, year * 100 + month) AS last_revenue
  FROM monthly)
SELECT *, CAST(last_revenue - first_revenue AS DOUBLE) / NULLIF(CAST(first_revenue AS DOUBLE), 0) * 100
          AS growth_pct,
       CASE WHEN CAST(last_revenue - first_revenue AS DOUBLE) / NULLIF(CAST(first_revenue AS DOUBLE), 0) > 0
            THEN 'positive'
            WHEN first_revenue <> 0 THEN 'negative' END AS direction
FROM e
"""

PROMO_UPLIFT_SQL = """
WITH p AS (
  SELECT max(CASE WHEN is_promo THEN avg_units_sold END) AS promo_avg_units,
         max(CASE WHEN NOT is_promo THEN avg_units_sold END) AS non_promo_avg_units
  FROM promo)
SELECT *, (promo_avg_units - non_promo_avg_units) / NULLIF(non_promo_avg_units, 0) * 100 AS uplift_pct FROM p
"""

FIRST_PERIOD_SQL = "SELECT * FROM monthly ORDER BY year, month LIMIT 1"
LAST_PERIOD_SQL = "SELECT * FROM monthly ORDER BY year DESC, month DESC LIMIT 1"

YOY_MONTHLY_GROWTH_SQL = """
SELECT c.year, c.month, c.total_revenue, p.total_revenue AS prev_year_revenue,
       CAST(c.total_revenue - p.total_revenue AS DOUBLE) / NULLIF(CAST(p.total_revenue AS DOUBLE), 0) * 100
           AS yoy_growth_pct
FROM monthly c LEFT JOIN monthly p ON p.year = c.year - 1 AND p.month = c.month
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
SELECT c.year, c.month, c.total_revenue, p.total_revenue AS prev_revenue,
       CAST(c.total_revenue - p.total_revenue AS DOUBLE) / NULLIF(CAST(p.total_revenue AS DOUBLE), 0) * 100
           AS mom_growth_pct
FROM monthly c LEFT JOIN monthly p ON p.year * 12 + p.month = c.year * 12 + c.month - 1
"""

ROLLING_STORE_REVENUE_28D_SQL = """
WITH d AS (SELECT store_id, sale_date, sum(revenue) AS day_revenue FROM silver GROUP BY store_id, sale_date)
SELECT store_id, sale_date, CAST(day_revenue AS DECIMAL(28,4)) AS day_revenue,
       CAST(sum(day_revenue) OVER w AS DECIMAL(28,4)) AS rolling_28d_revenue,
       CAST(count(*) OVER w AS INTEGER) AS n_days_with_sales
FROM d
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
"""

STORE_MONTHLY_REVENUE_SQL = """
SELECT store_id, year, month, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus
FROM silver GROUP BY store_id, year, month
"""

MONTHLY_REVENUE_BY_REGION_CATEGORY_SQL = """
SELECT year, month, region, category, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS n_rows
FROM silver GROUP BY year, month, region, category
"""
