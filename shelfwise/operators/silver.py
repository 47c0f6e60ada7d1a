"""Bronze to Silver: cleaning rules and added columns.

Silver keeps a Bronze row when sale_date, units_sold, price and revenue are
present and units_sold, price and revenue are not negative (zero units are
kept).  Dimension values lose edge white space but keep their case and inner
spacing.  Added columns: ``year`` and ``month`` of the sale, ``is_promo``
(true exactly when promo_flag is 1, never null) and ``revenue_per_unit``
(null at zero units).  Repeated rows are kept: no row key is assumed.

All of it is one projection and one filter, so Silver costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_edges
from shelfwise.schema import DIMENSIONS, SILVER_COLUMNS

# Rejection reasons in the order they are tested; the first that applies wins.
REJECTION_REASONS: tuple[str, ...] = (
    "null_sale_date",
    "null_units_sold",
    "null_price",
    "null_revenue",
    "negative_units_sold",
    "negative_price",
    "negative_revenue",
)


def rejection_reason() -> Column:
    """The first failing cleaning rule of a Bronze row, or null when it is kept."""
    tests = (
        F.col("sale_date").isNull(),
        F.col("units_sold").isNull(),
        F.col("price").isNull(),
        F.col("revenue").isNull(),
        F.col("units_sold") < 0,
        F.col("price") < 0,
        F.col("revenue") < 0,
    )
    expr = None
    for reason, test in zip(REJECTION_REASONS, tests):
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def is_kept() -> Column:
    """True for Bronze rows that pass the cleaning rules."""
    return (
        F.col("sale_date").isNotNull()
        & (F.col("units_sold") >= 0)
        & (F.col("price") >= 0)
        & (F.col("revenue") >= 0)
    )


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Keep valid rows and trim the edges of the dimension values."""
    return bronze.where(is_kept()).withColumns({d: trim_edges(d) for d in DIMENSIONS})


def add_calendar(df: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` of ``sale_date``."""
    return df.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def add_promo_flag(df: DataFrame) -> DataFrame:
    """Add ``is_promo``: promo_flag = 1; null or any other value is false."""
    return df.withColumn("is_promo", F.coalesce(F.col("promo_flag") == 1, F.lit(False)))


def add_revenue_per_unit(df: DataFrame) -> DataFrame:
    """Add ``revenue_per_unit`` = revenue / units_sold as a double, null at zero units."""
    return df.withColumn(
        "revenue_per_unit",
        F.when(F.col("units_sold") != 0,
               F.col("revenue").cast("double") / F.col("units_sold").cast("double")),
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean Bronze rows and add the Silver columns, in Silver's column order.

    Bronze without ``record_id`` or ``loaded_at`` (rows parsed from drop files)
    gets them as nulls.
    """
    df = bronze
    for name, dtype in (("record_id", "bigint"), ("loaded_at", "timestamp_ntz")):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    silver = (
        df.transform(clean_sales)
        .transform(add_calendar)
        .transform(add_promo_flag)
        .transform(add_revenue_per_unit)
    )
    return silver.select(*SILVER_COLUMNS)


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that Silver drops, each with its first failing rule as ``reason``."""
    return bronze.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def rejected_by_reason(rejected: DataFrame) -> DataFrame:
    """Rows and exact revenue total of the rejected rows per reason."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue_total"),
    )


# DuckDB reference for Silver over the ``pos_sales`` view (or another Bronze relation).
SILVER_TEMPLATE_SQL = """
SELECT record_id, sale_date, store_id, sku_id,
       trim(region, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS region,
       trim(category, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS category,
       trim(store_size, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS store_size,
       units_sold, price, revenue, promo_flag, holiday_flag, loaded_at,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       coalesce(promo_flag = 1, false) AS is_promo,
       CASE WHEN units_sold <> 0 THEN CAST(revenue AS DOUBLE) / CAST(units_sold AS DOUBLE) END
           AS revenue_per_unit
FROM {source}
WHERE sale_date IS NOT NULL AND units_sold >= 0 AND price >= 0 AND revenue >= 0
"""
SILVER_SQL = SILVER_TEMPLATE_SQL.format(source="pos_sales")

# DuckDB reference: rejected rows by first failing rule.
REJECTED_BY_REASON_SQL = """
WITH r AS (
  SELECT revenue,
         CASE WHEN sale_date IS NULL THEN 'null_sale_date'
              WHEN units_sold IS NULL THEN 'null_units_sold'
              WHEN price IS NULL THEN 'null_price'
              WHEN revenue IS NULL THEN 'null_revenue'
              WHEN units_sold < 0 THEN 'negative_units_sold'
              WHEN price < 0 THEN 'negative_price'
              WHEN revenue < 0 THEN 'negative_revenue' END AS reason
  FROM pos_sales)
SELECT reason, count(*) AS n_rows, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue_total
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
