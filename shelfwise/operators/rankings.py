"""Top-k reports and rankings.

Per-group top-k runs a window over pre-aggregated rows; Spark limits each
group's window before the shuffle when the filter is on the row number.  A
ranking over a whole table uses :func:`global_row_number`, which numbers rows
of a range-partitioned sort partition by partition instead of pulling every
row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import pct_change, ratio
from shelfwise.session import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in a total order.

    The rows are range-partitioned by a global sort and stored; each sorted
    partition is numbered locally and shifted by the row counts of the
    partitions before it.  Only one row per partition (a bounded table, at most the number of
    shuffle partitions) is combined in a single task.  ``order`` must break
    all ties so that the numbering is deterministic.
    """
    checkpoint_root(df.sparkSession)
    # Stored once in the shared checkpoint folder: both the numbering and the
    # partition sizes read the same sorted partitions, and recomputing a lost
    # partition cannot change which partition a row is in.
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def top_skus_by_region(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue SKUs of each region, ties by smaller sku_id."""
    per_sku = silver.groupBy("region", "sku_id").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"),
    )
    w = Window.partitionBy("region").orderBy(F.desc("total_revenue"), F.asc("sku_id"))
    return (
        per_sku.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "rank", "sku_id", "total_revenue", "total_units")
    )


def top_stores_by_revenue(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-revenue stores of each year with their share of the year."""
    per_store = silver.groupBy("year", "store_id").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue")
    )
    # From the same aggregate, whose shuffle Spark then uses twice.
    year_total = per_store.groupBy("year").agg(F.sum("total_revenue").alias("_year_total"))
    w = Window.partitionBy("year").orderBy(F.desc("total_revenue"), F.asc("store_id"))
    top = per_store.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(year_total, "year").select(
        "year", "rank", "store_id", "total_revenue",
        ratio(F.col("total_revenue"), F.col("_year_total")).alias("share_of_year"),
    )


def store_yoy_growth(silver: DataFrame, year: int = 2023) -> DataFrame:
    """Stores ranked by revenue growth from ``year - 1`` to ``year``.

    The date range filter reaches the Parquet scan.  Stores without revenue in
    the earlier year have null growth and rank last; ties go to the smaller
    store_id.
    """
    in_range = silver.where(
        (F.col("sale_date") >= F.lit(f"{year - 1}-01-01").cast("date"))
        & (F.col("sale_date") < F.lit(f"{year + 1}-01-01").cast("date"))
    )
    cur = F.sum(F.when(F.col("year") == year, F.col("revenue")))
    prev = F.sum(F.when(F.col("year") == year - 1, F.col("revenue")))
    zero = F.lit(0).cast("decimal(28,4)")
    per_store = in_range.groupBy("store_id").agg(
        F.coalesce(cur.cast("decimal(28,4)"), zero).alias("revenue_y"),
        F.coalesce(prev.cast("decimal(28,4)"), zero).alias("revenue_prev"),
    ).withColumn("growth_pct", pct_change(F.col("revenue_y"), F.col("revenue_prev")))
    ranked = global_row_number(
        per_store, [F.desc_nulls_last("growth_pct"), F.asc("store_id")], "rank"
    )
    return ranked.select("store_id", "revenue_y", "revenue_prev", "growth_pct", "rank")


# DuckDB references over ``silver``.
TOP_SKUS_BY_REGION_SQL = """
WITH s AS (SELECT region, sku_id, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
                  CAST(sum(units_sold) AS BIGINT) AS total_units FROM silver GROUP BY region, sku_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, sku_id) AS INTEGER)
                  AS rank FROM s)
SELECT region, rank, sku_id, total_revenue, total_units FROM r WHERE rank <= 10
"""

TOP_STORES_BY_REVENUE_SQL = """
WITH s AS (SELECT year, store_id, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue
           FROM silver GROUP BY year, store_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, store_id) AS INTEGER)
                  AS rank,
                  CAST(total_revenue AS DOUBLE) / NULLIF(CAST(sum(total_revenue) OVER (PARTITION BY year) AS DOUBLE), 0)
                  AS share_of_year
           FROM s)
SELECT year, rank, store_id, total_revenue, share_of_year FROM r WHERE rank <= 20
"""

STORE_YOY_GROWTH_SQL = """
WITH s AS (
  SELECT store_id,
         CAST(coalesce(sum(CASE WHEN year = 2023 THEN revenue END), 0) AS DECIMAL(28,4)) AS revenue_y,
         CAST(coalesce(sum(CASE WHEN year = 2022 THEN revenue END), 0) AS DECIMAL(28,4)) AS revenue_prev
  FROM silver WHERE year IN (2022, 2023) GROUP BY store_id)
SELECT store_id, revenue_y, revenue_prev,
       CAST(revenue_y - revenue_prev AS DOUBLE) / NULLIF(CAST(revenue_prev AS DOUBLE), 0) * 100 AS growth_pct,
       CAST(row_number() OVER (ORDER BY CAST(revenue_y - revenue_prev AS DOUBLE)
                                       / NULLIF(CAST(revenue_prev AS DOUBLE), 0) DESC NULLS LAST, store_id)
            AS INTEGER) AS rank
FROM s
"""
