"""Data-quality checks on the sales feed: repeats, lateness, revenue that does
not add up, date gaps, spelling variants, conflicting store attributes, price
periods and Gold-to-Silver reconciliation.

Per-key work (a record, a store, a store-SKU) is always preceded by an
aggregate that collapses rows to the key's grain, so a busy store or a
popular SKU never sends its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import ratio
from shelfwise.functions.text import canonical_value
from shelfwise.schema import BUSINESS_COLUMNS, POS_SALES_COLUMNS


def repeated_records(feed: DataFrame) -> DataFrame:
    """The rows whose ``record_id`` occurs more than once."""
    often = feed.groupBy("record_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("record_id")
    return feed.join(often, "record_id", "left_semi")


def duplicate_sales_report(feed: DataFrame) -> DataFrame:
    """Records delivered more than once, classified.

    kind is 'corrected' when the business columns differ between deliveries,
    'exact_copies' when every column (load time and file included) is the
    same, else 'redelivered'.  Repeated ids are found from that column alone,
    and only their rows are compared.
    """
    feed = repeated_records(feed)
    business = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    other = F.struct(*[F.col(c) for c in POS_SALES_COLUMNS if c not in BUSINESS_COLUMNS + ("record_id",)])
    variants = feed.groupBy("record_id", business.alias("_b"), other.alias("_o")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    per_record = variants.groupBy("record_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("_b").alias("n_versions"),
        F.count(F.lit(1)).alias("_n_full"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    kind = (
        F.when(F.col("n_versions") > 1, "corrected")
        .when(F.col("_n_full") == 1, "exact_copies")
        .otherwise("redelivered")
    )
    return per_record.where(F.col("n_rows") > 1).select(
        "record_id", F.col("n_rows").cast("long").alias("n_rows"), "n_versions", "first_loaded",
        "last_loaded", kind.alias("kind"),
    )


def late_arrivals(feed: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per sale month: rows, rows loaded more than ``lag_days`` after the sale, share and worst lag."""
    dated = feed.where(F.col("sale_date").isNotNull()).withColumn(
        "_late_days", F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    )
    late = F.col("_late_days") > lag_days
    per_month = dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max("_late_days").cast("int").alias("max_days_late"),
    )
    return per_month.select(
        "year", "month", "n_rows", "n_late", ratio(F.col("n_late"), F.col("n_rows")).alias("late_share"),
        "max_days_late",
    )


def revenue_mismatch(feed: DataFrame) -> DataFrame:
    """Rows whose revenue cannot follow from price and units.

    Off promotion revenue must equal price x units exactly; on promotion its
    magnitude may not exceed that of price x units.
    """
    expected = (F.col("price") * F.col("units_sold")).cast("decimal(28,4)")
    rows = feed.where(
        F.col("units_sold").isNotNull() & F.col("price").isNotNull()
        & F.col("revenue").isNotNull() & F.col("promo_flag").isNotNull()
    ).withColumn("expected_revenue", expected)
    bad = ((F.col("promo_flag") == 0) & (F.col("revenue") != F.col("expected_revenue"))) | (
        (F.col("promo_flag") == 1) & (F.abs("revenue") > F.abs("expected_revenue"))
    )
    return rows.where(bad).select(
        "record_id", "sale_date", "store_id", "sku_id", "promo_flag", "price", "units_sold", "revenue",
        "expected_revenue", ratio(F.col("revenue"), F.col("expected_revenue")).alias("ratio"),
    )


def store_date_gaps(feed: DataFrame) -> DataFrame:
    """Per store: first and last sale day, days with sales, days missing and the longest gap.

    Rows are reduced to distinct store-days before the per-store window, so
    a store's window holds at most one row per calendar day.
    """
    days = feed.where(F.col("sale_date").isNotNull()).select("store_id", "sale_date").distinct()
    w = Window.partitionBy("store_id").orderBy("sale_date")
    gaps = days.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(w)) - 1)
    per_store = gaps.groupBy("store_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_with_sales"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
    return per_store.select(
        "store_id", "first_date", "last_date", "days_with_sales",
        ((F.datediff("last_date", "first_date") + 1).cast("long") - F.col("days_with_sales"))
        .alias("days_missing"),
        "longest_gap",
    )


def _dimension_values(feed: DataFrame, columns=("region", "category", "store_size")) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return feed.selectExpr("store_id", f"stack({len(columns)}, {pairs}) AS (column_name, raw_value)")


def dimension_spellings(feed: DataFrame) -> DataFrame:
    """Every raw spelling of region, category and store size, its canonical form and row count."""
    spelled = _dimension_values(feed).where(F.col("raw_value").isNotNull())
    counts = spelled.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "column_name", "raw_value", canonical_value("raw_value").alias("canonical_value"), "n_rows"
    )


def store_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Stores reported with more than one canonical region or store size.

    Values are deduplicated per (store, attribute) by an aggregate first; only
    the distinct canonical values of a conflicting store are gathered.
    """
    vals = _dimension_values(feed, ("region", "store_size")).select(
        "store_id", F.col("column_name").alias("attribute"), canonical_value("raw_value").alias("v")
    ).where(F.col("v").isNotNull())
    distinct = vals.groupBy("store_id", "attribute", "v").agg(F.count(F.lit(1)).alias("_n"))
    per_store = distinct.groupBy("store_id", "attribute").agg(
        F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("v")).alias("canonical_values")
    )
    return per_store.where(F.col("n_values") > 1)


def day_prices(silver: DataFrame) -> DataFrame:
    """The most frequent price of each store, SKU and day, the higher one on a tie."""
    per_price = silver.groupBy("store_id", "sku_id", "sale_date", "price").agg(F.count(F.lit(1)).alias("_n"))
    best = per_price.groupBy("store_id", "sku_id", "sale_date").agg(F.max(F.struct("_n", "price")).alias("_best"))
    return best.select("store_id", "sku_id", "sale_date", F.col("_best.price").alias("price"))


def sku_price_history(silver: DataFrame) -> DataFrame:
    """Runs of consecutive selling days at one price per (store, SKU).

    The day price is the most frequent price of the day's rows, the higher one
    on a tie.  Rows are first reduced to one row per store-SKU-day, then
    consecutive days with equal price are grouped by a running count of price
    changes (gaps and islands).
    """
    per_day = day_prices(silver)
    w = Window.partitionBy("store_id", "sku_id").orderBy("sale_date")
    changed = F.coalesce(F.lag("price").over(w) != F.col("price"), F.lit(True)).cast("int")
    runs = per_day.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("store_id", "sku_id", "_run").agg(
        F.first("price").alias("price"),
        F.min("sale_date").alias("valid_from"),
        F.max("sale_date").alias("valid_to"),
        F.count(F.lit(1)).alias("n_days"),
    ).drop("_run")


def reconcile_gold_totals(silver: DataFrame, monthly: DataFrame, promo: DataFrame,
                          region_category: DataFrame) -> DataFrame:
    """Checks that Gold sums agree with Silver: revenue, units and row counts.

    Each input is reduced to one row of totals and turned into
    ``(check_name, expected, observed)`` rows; a final group by check name
    pairs them.  Every input is scanned once.
    """
    dec = "decimal(38,4)"

    def long(df: DataFrame, side: str, pairs: list[tuple[str, str]]) -> DataFrame:
        stacked = ", ".join(f"'{name}', CAST({expr} AS DECIMAL(38,4))" for name, expr in pairs)
        rows = df.selectExpr(f"stack({len(pairs)}, {stacked}) AS (check_name, value)")
        other = "observed" if side == "expected" else "expected"
        return rows.select("check_name", F.col("value").alias(side), F.lit(None).cast(dec).alias(other))

    s = silver.agg(F.sum("revenue").alias("rev"), F.sum("units_sold").alias("units"),
                   F.count(F.lit(1)).alias("n"))
    m = monthly.agg(F.sum("total_revenue").alias("rev"), F.sum("total_units").alias("units"))
    p = promo.agg(F.sum("n_rows").alias("n"))
    rc = region_category.agg(F.sum("total_revenue").alias("rev"), F.sum("n_rows").alias("n"))
    parts = [
        long(s, "expected", [("monthly_revenue", "rev"), ("region_category_revenue", "rev"),
                             ("monthly_units", "units"), ("promo_rows", "n"), ("region_category_rows", "n")]),
        long(m, "observed", [("monthly_revenue", "rev"), ("monthly_units", "units")]),
        long(p, "observed", [("promo_rows", "n")]),
        long(rc, "observed", [("region_category_revenue", "rev"), ("region_category_rows", "n")]),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    zero = F.lit(0).cast(dec)
    paired = rows.groupBy("check_name").agg(
        F.coalesce(F.max("expected"), zero).alias("expected"),
        F.coalesce(F.max("observed"), zero).alias("observed"),
    )
    return paired.withColumn("passed", F.col("expected") == F.col("observed"))


# DuckDB references over the ``pos_sales`` view or ``silver``.
DUPLICATE_SALES_REPORT_SQL = """
WITH r AS (
  SELECT record_id, count(*) AS n_rows,
         count(DISTINCT (sale_date, store_id, sku_id, region, category, store_size, units_sold, price, revenue,
                         promo_flag, holiday_flag)) AS n_versions,
         count(DISTINCT (sale_date, store_id, sku_id, region, category, store_size, units_sold, price, revenue,
                         promo_flag, holiday_flag, source_file, loaded_at)) AS n_full,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM pos_sales GROUP BY record_id HAVING count(*) > 1)
SELECT record_id, n_rows, n_versions, first_loaded, last_loaded,
       CASE WHEN n_versions > 1 THEN 'corrected' WHEN n_full = 1 THEN 'exact_copies' ELSE 'redelivered' END AS kind
FROM r
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT sale_date, CAST(CAST(loaded_at AS DATE) - sale_date AS INTEGER) AS late_days
           FROM pos_sales WHERE sale_date IS NOT NULL)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE late_days > 2) AS n_late,
       CAST(count(*) FILTER (WHERE late_days > 2) AS DOUBLE) / count(*) AS late_share,
       max(late_days) AS max_days_late
FROM d GROUP BY 1, 2
"""

REVENUE_MISMATCH_SQL = """
WITH r AS (SELECT *, CAST(price * units_sold AS DECIMAL(28,4)) AS expected_revenue FROM pos_sales
           WHERE units_sold IS NOT NULL AND price IS NOT NULL AND revenue IS NOT NULL AND promo_flag IS NOT NULL)
SELECT record_id, sale_date, store_id, sku_id, promo_flag, price, units_sold, revenue, expected_revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(expected_revenue AS DOUBLE), 0) AS ratio
FROM r WHERE (promo_flag = 0 AND revenue <> expected_revenue) OR (promo_flag = 1 AND abs(revenue) > abs(expected_revenue))
"""

STORE_DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT store_id, sale_date FROM pos_sales WHERE sale_date IS NOT NULL),
     g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap FROM d)
SELECT store_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS days_with_sales,
       CAST(max(sale_date) - min(sale_date) + 1 - count(*) AS BIGINT) AS days_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY store_id
"""

CANONICAL_SQL = "lower(trim(regexp_replace({c}, '[ \\t\\r\\n' || chr(160) || ']+', ' ', 'g')))"

DIMENSION_SPELLINGS_SQL = f"""
WITH v AS (
  SELECT 'region' AS column_name, region AS raw_value FROM pos_sales
  UNION ALL SELECT 'category', category FROM pos_sales
  UNION ALL SELECT 'store_size', store_size FROM pos_sales)
SELECT column_name, raw_value, {CANONICAL_SQL.format(c='raw_value')} AS canonical_value, count(*) AS n_rows
FROM v WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
"""

STORE_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT store_id, 'region' AS attribute, {CANONICAL_SQL.format(c='region')} AS v FROM pos_sales
  UNION ALL SELECT store_id, 'store_size', {CANONICAL_SQL.format(c='store_size')} FROM pos_sales),
     d AS (SELECT DISTINCT store_id, attribute, v FROM v WHERE v IS NOT NULL)
SELECT store_id, attribute, count(*) AS n_values, list_sort(list(v)) AS canonical_values
FROM d GROUP BY store_id, attribute HAVING count(*) > 1
"""

SKU_PRICE_HISTORY_SQL = """
WITH p AS (SELECT store_id, sku_id, sale_date, price, count(*) AS n FROM silver GROUP BY ALL),
     d AS (SELECT store_id, sku_id, sale_date, arg_max(price, (n, price)) AS price FROM p GROUP BY ALL),
     c AS (SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS chg
           FROM d WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY sale_date)),
     r AS (SELECT *, sum(chg) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c)
SELECT store_id, sku_id, any_value(price) AS price, min(sale_date) AS valid_from, max(sale_date) AS valid_to,
       count(*) AS n_days
FROM r GROUP BY store_id, sku_id, run
"""
