"""Exploratory profile of Bronze, the sales feed as delivered.

Volume, date coverage, missing values, distributions, histograms and
breakdowns by the raw (untrimmed, case-sensitive) dimension values.  Each
measure is an aggregate with partial aggregation; several profiles share a
scan where they can (all null counts in one pass, all breakdowns of the full
report in one grouping-sets pass).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.numbers import exact_mean, ratio
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.session import spread


def profile_volume(bronze: DataFrame) -> DataFrame:
    """Rows, distinct records, stores, SKUs and store-SKU-days (the grain).

    Records and the grain have almost as many values as rows, so their keys are
    dealt out before they are counted: collecting them where they are read would
    only fill the memory of those tasks.
    """
    def n_distinct(name: str, *keys: str) -> DataFrame:
        return spread(bronze.select(*keys).dropna(), *keys).agg(F.count_distinct(*keys).alias(name))

    few = bronze.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("sku_id").alias("n_skus"),
    )
    return few.crossJoin(n_distinct("n_records", "record_id")).crossJoin(
        n_distinct("n_grain", "sale_date", "store_id", "sku_id")).select("n_rows", "n_records", "n_stores", "n_skus", "n_grain")


def profile_dates(bronze: DataFrame) -> DataFrame:
    """First and last sale date, days spanned, days with sales, days missing, null dates."""
    d = bronze.agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("sale_date").alias("_days"),
        F.count_if(F.col("sale_date").isNull()).alias("n_null_dates"),
    )
    spanned = (F.datediff("last_date", "first_date") + 1).cast("long")
    days = F.when(F.col("first_date").isNotNull(), F.col("_days"))
    return d.select(
        "first_date", "last_date", spanned.alias("days_spanned"), days.alias("days_with_sales"),
        (spanned - days).alias("days_missing"), "n_null_dates",
    )


def profile_missing(bronze: DataFrame) -> DataFrame:
    """Null count and share of every column, from one scan."""
    cols = bronze.columns
    counts = bronze.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("_n", f"stack({len(cols)}, {pairs}) AS (column_name, n_null)")
    return long.select("column_name", "n_null", ratio(F.col("n_null"), F.col("_n")).alias("null_share"))


def _measures_long(bronze: DataFrame, measures: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    return bronze.selectExpr(f"stack({len(measures)}, {pairs}) AS (_key, _v)")


def profile_distribution(bronze: DataFrame,
                         measures: Sequence[str] = ("revenue", "units_sold", "price")) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per measure.

    Moments come from one aggregate; the quartiles are exact
    (linear interpolation at (n - 1) x q) and found by distributed rank
    selection rather than by sorting or collecting the column.
    """
    spark = bronze.sparkSession
    moments = bronze.agg(
        *[
            x
            for m in measures
            for x in (
                F.count(m).alias(f"{m}__n"),
                exact_mean(m).alias(f"{m}__mean"),
                F.stddev_samp(F.col(m).cast("double")).alias(f"{m}__sd"),
                F.min(F.col(m).cast("double")).alias(f"{m}__min"),
                F.max(F.col(m).cast("double")).alias(f"{m}__max"),
            )
        ]
    ).first()
    quartiles = exact_quantiles(_measures_long(bronze, measures), (0.25, 0.5, 0.75))
    rows = []
    for m in measures:
        q = quartiles.get(m, {})
        rows.append((m, moments[f"{m}__n"], moments[f"{m}__mean"], moments[f"{m}__sd"],
                     moments[f"{m}__min"], q.get(0.25), q.get(0.5), q.get(0.75), moments[f"{m}__max"]))
    schema = T.StructType(
        [T.StructField("measure", T.StringType()), T.StructField("n", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("mean", "stddev", "min", "q1", "median", "q3", "max")]
    )
    return spark.createDataFrame(rows, schema)


def profile_histogram(bronze: DataFrame, column: str = "revenue", width: float = 100.0) -> DataFrame:
    """Rows per fixed-width bin ``floor(value / width)``; null values form one row."""
    if column not in ("revenue", "units_sold"):
        raise ValueError("column must be 'revenue' or 'units_sold'")
    if not width > 0:
        raise ValueError("width must be positive")
    b = F.floor(F.col(column).cast("double") / F.lit(float(width))).cast("long")
    return bronze.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "bin", (F.col("bin").cast("double") * F.lit(float(width))).alias("bin_start"), "n_rows"
    )


def breakdown(bronze: DataFrame, by: str) -> DataFrame:
    """Rows, units, exact revenue and mean revenue per raw value of ``by``."""
    return bronze.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        exact_mean("revenue").alias("avg_revenue"),
    )


def flag_impact(bronze: DataFrame, flag: str) -> DataFrame:
    """Rows, mean units and mean revenue per raw value of a 0/1 flag."""
    return bronze.groupBy(flag).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("units_sold").alias("avg_units_sold"),
        exact_mean("revenue").alias("avg_revenue"),
    )


def _melt(df: DataFrame, section: str | Column, item: Column, metrics: Sequence[str]) -> DataFrame:
    """Long rows ``(section, item, metric, value)`` from wide metric columns."""
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    section_col = F.lit(section) if isinstance(section, str) else section
    return df.select(
        section_col.alias("section"), item.cast("string").alias("item"), *metrics
    ).selectExpr("section", "item", f"stack({len(metrics)}, {pairs}) AS (metric, value)")


def profile_bronze(bronze: DataFrame, histogram_width: float = 100.0) -> DataFrame:
    """The whole exploratory report as ``(section, item, metric, value)`` rows.

    Sections: volume, dates (as days since 1970-01-01), missing, distribution,
    revenue histogram and the breakdowns by region, category, store size,
    promotion flag and holiday flag.  The five breakdowns come from one
    grouping-sets aggregate, so they cost a single scan.
    """
    volume = profile_volume(bronze)
    dates = profile_dates(bronze).select(
        F.unix_date("first_date").alias("first_date_days"),
        F.unix_date("last_date").alias("last_date_days"),
        "days_spanned", "days_with_sales", "days_missing", "n_null_dates",
    )
    parts = [
        _melt(volume, "volume", F.lit("all"), volume.columns),
        _melt(dates, "dates", F.lit("all"), dates.columns),
        _melt(profile_missing(bronze), "missing", F.col("column_name"), ["n_null", "null_share"]),
        _melt(profile_distribution(bronze), "distribution", F.col("measure"),
              ["n", "mean", "stddev", "min", "q1", "median", "q3", "max"]),
        _melt(profile_histogram(bronze, "revenue", histogram_width), "revenue_histogram",
              F.col("bin"), ["bin_start", "n_rows"]),
    ]
    dims = ("region", "category", "store_size", "promo_flag", "holiday_flag")
    metrics = ["n_rows", "total_units", "total_revenue", "avg_units_sold", "avg_revenue"]
    grouped = bronze.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        exact_mean("units_sold").alias("avg_units_sold"),
        exact_mean("revenue").alias("avg_revenue"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per grouping column, most significant first, set
    # when not grouped.  Sections are labelled by expression rather than by
    # filtering per section, so the grouping-sets aggregate runs once.
    everything = (1 << len(dims)) - 1
    section = F.lit(None).cast("string")
    item = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        mine = F.col("_gid") == everything ^ (1 << (len(dims) - 1 - i))
        section = F.when(mine, F.lit(f"by_{d}")).otherwise(section)
        item = F.when(mine, F.col(d).cast("string")).otherwise(item)
    parts.append(_melt(grouped, section, item, metrics))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB references over the ``pos_sales`` view (Bronze).
PROFILE_VOLUME_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT record_id) AS n_records, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT sku_id) AS n_skus,
       count(DISTINCT (sale_date, store_id, sku_id)) FILTER (WHERE sale_date IS NOT NULL) AS n_grain
FROM pos_sales
"""

PROFILE_DATES_SQL = """
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(max(sale_date) - min(sale_date) + 1 AS BIGINT) AS days_spanned,
       CASE WHEN min(sale_date) IS NOT NULL THEN count(DISTINCT sale_date) END AS days_with_sales,
       CAST(max(sale_date) - min(sale_date) + 1 AS BIGINT)
         - CASE WHEN min(sale_date) IS NOT NULL THEN count(DISTINCT sale_date) END AS days_missing,
       count(*) FILTER (WHERE sale_date IS NULL) AS n_null_dates
FROM pos_sales
"""

PROFILE_MISSING_SQL = """
WITH n AS (SELECT count(*) AS total FROM pos_sales),
     c AS (UNPIVOT (SELECT count(*) - count(record_id) AS record_id, count(*) - count(sale_date) AS sale_date,
                           count(*) - count(store_id) AS store_id, count(*) - count(sku_id) AS sku_id,
                           count(*) - count(region) AS region, count(*) - count(category) AS category,
                           count(*) - count(store_size) AS store_size, count(*) - count(units_sold) AS units_sold,
                           count(*) - count(price) AS price, count(*) - count(revenue) AS revenue,
                           count(*) - count(promo_flag) AS promo_flag, count(*) - count(holiday_flag) AS holiday_flag,
                           count(*) - count(source_file) AS source_file, count(*) - count(loaded_at) AS loaded_at
                    FROM pos_sales)
           ON COLUMNS(*) INTO NAME column_name VALUE n_null)
SELECT column_name, n_null, CAST(n_null AS DOUBLE) / NULLIF(total, 0) AS null_share FROM c, n
"""

PROFILE_DISTRIBUTION_SQL = """
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max
FROM (SELECT 'revenue' AS measure, CAST(revenue AS DOUBLE) AS v FROM pos_sales
      UNION ALL SELECT 'units_sold', CAST(units_sold AS DOUBLE) FROM pos_sales
      UNION ALL SELECT 'price', CAST(price AS DOUBLE) FROM pos_sales)
GROUP BY measure
"""

PROFILE_HISTOGRAM_SQL = """
SELECT CAST(floor(CAST(revenue AS DOUBLE) / 100.0) AS BIGINT) AS bin,
       CAST(floor(CAST(revenue AS DOUBLE) / 100.0) AS DOUBLE) * 100.0 AS bin_start, count(*) AS n_rows
FROM pos_sales GROUP BY 1, 2
"""


def breakdown_sql(column: str) -> str:
    """DuckDB reference of :func:`breakdown` over ``pos_sales``."""
    return f"""
SELECT {column}, count(*) AS n_rows, CAST(sum(units_sold) AS BIGINT) AS total_units,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue, avg(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM pos_sales GROUP BY {column}
"""


def flag_impact_sql(flag: str) -> str:
    """DuckDB reference of :func:`flag_impact` over ``pos_sales``."""
    return f"""
SELECT {flag}, count(*) AS n_rows, avg(units_sold) AS avg_units_sold, avg(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM pos_sales GROUP BY {flag}
"""
