"""What promotions and price rises really did, with products and stores held equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import pct_change
from shelfwise.functions.text import canonical_value
from shelfwise.operators.quality import CANONICAL_SQL, day_prices


def matched_promo_uplift(silver: DataFrame) -> DataFrame:
    """Promotion uplift in units per SKU, and for all SKUs in a row with a null SKU.

    Each promotion row is compared with the mean of its own store and SKU off
    promotion, so it doesn't matter which stores and products promotions favour.
    Store-SKU pairs without rows of both kinds don't count.  Rows are reduced to one
    per pair before anything else.
    """
    promo = F.col("is_promo")
    pairs = silver.groupBy("store_id", "sku_id").agg(
        F.count_if(promo).alias("n"), F.sum(F.when(promo, F.col("units_sold"))).alias("units"),
        F.avg(F.when(~promo, F.col("units_sold"))).alias("regular"),
    ).where("n > 0 and regular is not null")
    out = pairs.rollup("sku_id").agg(
        F.sum("n").alias("n_promo_rows"), (F.sum("units") / F.sum("n")).alias("promo_avg_units"),
        (F.sum(F.col("n") * F.col("regular")) / F.sum("n")).alias("matched_avg_units"),
    ).where("n_promo_rows > 0")
    return out.withColumn("uplift_pct", pct_change(F.col("promo_avg_units"), F.col("matched_avg_units")))


def net_promo_effect(silver: DataFrame) -> DataFrame:
    """Units that promotions bring per category, less what the store's other products of that category lose meanwhile.

    Both are measured against calm days of the same store, SKU and category: days without a
    promotion of the SKU or of another one in its category.  Rows without a calm day to compare with are left out.
    Silver is reduced to a row per store, SKU, day and kind first, so a window holds no more than the SKUs a
    store sells in one category on one day.
    """
    promo = F.col("is_promo")
    days = silver.withColumn("category", canonical_value("category")).where("category <> ''").groupBy(
        "store_id", "sku_id", "category", "sale_date", "is_promo").agg(F.count("*").alias("n"), F.sum("units_sold").alias("u"))
    shelf = Window.partitionBy("store_id", "category", "sale_date")
    on_promo = F.when(promo, F.col("sku_id"))
    other = (F.min(on_promo).over(shelf) != F.col("sku_id")) | (F.max(on_promo).over(shelf) != F.col("sku_id"))
    kind = F.when(promo, "promo").when(other, "other").otherwise("calm")
    of = lambda k, c: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col(c))), F.lit(0))
    pairs = days.withColumn("kind", kind).groupBy("store_id", "sku_id", "category").agg(
        *[of(k, c).alias(f"{k}_{c}") for k in ("promo", "other", "calm") for c in ("n", "u")]).where("calm_n > 0 and promo_n + other_n > 0")
    expected = lambda k: F.sum(F.col(f"{k}_n") * F.col("calm_u") / F.col("calm_n")).alias(f"{k}_expected")
    out = pairs.groupBy("category").agg(
        F.sum("promo_n").alias("n_promo_rows"), F.sum("promo_u").alias("promo_units"), expected("promo"),
        F.sum("other_n").alias("n_other_rows"), F.sum("other_u").alias("other_units"), expected("other"))
    return out.withColumn("net_units", F.col("promo_units") - F.col("promo_expected") + F.col("other_units") - F.col("other_expected"))


def price_rise_effect(silver: DataFrame, window_days: int = 365) -> DataFrame:
    """Mean units and revenue per row before and after the price rises of each SKU.

    A rise is a day whose price in a store is above that of the previous day with
    sales.  Only rows off promotion count, and only rises with ``window_days`` of data
    on both sides.  Windows run over one row per store, SKU and day.
    """
    regular = ~F.col("is_promo")
    value = F.col("price").cast("double") * F.col("units_sold")
    days = silver.groupBy("store_id", "sku_id", "sale_date").agg(
        F.count_if(regular).alias("n"), F.sum(F.when(regular, F.col("units_sold"))).alias("u"), F.sum(F.when(regular, value)).alias("r"))
    span = silver.agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
    dated = days.join(day_prices(silver), ["store_id", "sku_id", "sale_date"]).withColumn("day", F.unix_date("sale_date"))
    own = Window.partitionBy("store_id", "sku_id").orderBy("day")
    before, after = own.rangeBetween(-window_days, -1), own.rangeBetween(0, window_days - 1)
    rises = dated.select(
        "sku_id", "sale_date", (F.col("price") > F.lag("price").over(own)).alias("rise"),
        *[F.sum(c).over(w).alias(f"{c}_{side}") for side, w in (("before", before), ("after", after)) for c in ("n", "u", "r")])
    counting = rises.where("rise and n_before > 0 and n_after > 0").join(
        F.broadcast(span), (F.date_sub("sale_date", window_days) >= F.col("first_day")) & (F.date_add("sale_date", window_days - 1) <= F.col("last_day")))
    means = counting.groupBy("sku_id").agg(F.count("*").alias("n_rises"), *[
        F.avg(F.col(f"{c}_{side}") / F.col(f"n_{side}")).alias(f"{name}_{side}")
        for c, name in (("u", "units"), ("r", "revenue")) for side in ("before", "after")])
    change = lambda name: pct_change(F.col(f"{name}_after"), F.col(f"{name}_before")).alias(f"{name}_change_pct")
    return means.select("*", change("units"), change("revenue"))


MATCHED_PROMO_UPLIFT_SQL = """
WITH pair AS (
  SELECT store_id, sku_id, avg(units_sold) FILTER (NOT is_promo) AS regular
  FROM silver GROUP BY ALL HAVING bool_or(is_promo) AND bool_or(NOT is_promo))
SELECT sku_id, count(*) AS n_promo_rows, avg(units_sold) AS promo_avg_units, avg(regular) AS matched_avg_units,
       (avg(units_sold) - avg(regular)) / NULLIF(avg(regular), 0) * 100 AS uplift_pct
FROM silver JOIN pair USING (store_id, sku_id) WHERE is_promo
GROUP BY GROUPING SETS ((sku_id), ()) HAVING count(*) > 0
"""

NET_PROMO_EFFECT_SQL = f"""
WITH s AS (SELECT *, {CANONICAL_SQL.format(c='category')} AS cat FROM silver WHERE {CANONICAL_SQL.format(c='category')} <> '')
, shown AS (SELECT DISTINCT store_id, sale_date, cat, sku_id FROM s WHERE is_promo)
, marked AS (
  SELECT s.*, CASE WHEN is_promo THEN 'promo' WHEN EXISTS (
           SELECT 1 FROM shown p WHERE p.store_id = s.store_id AND p.sale_date = s.sale_date AND p.cat = s.cat AND p.sku_id <> s.sku_id)
         THEN 'other' ELSE 'calm' END AS kind FROM s)
, calm AS (SELECT store_id, sku_id, cat, avg(units_sold) AS mean FROM marked WHERE kind = 'calm' GROUP BY ALL)
SELECT cat AS category, count(*) FILTER (kind = 'promo') AS n_promo_rows,
       CAST(coalesce(sum(units_sold) FILTER (kind = 'promo'), 0) AS BIGINT) AS promo_units, coalesce(sum(mean) FILTER (kind = 'promo'), 0) AS promo_expected,
       count(*) FILTER (kind = 'other') AS n_other_rows,
       CAST(coalesce(sum(units_sold) FILTER (kind = 'other'), 0) AS BIGINT) AS other_units, coalesce(sum(mean) FILTER (kind = 'other'), 0) AS other_expected,
       sum(units_sold - mean) AS net_units
FROM marked JOIN calm USING (store_id, sku_id, cat) WHERE kind <> 'calm' GROUP BY cat
"""

PRICE_RISE_EFFECT_SQL = """
WITH per_price AS (SELECT store_id, sku_id, sale_date, price, count(*) AS n FROM silver GROUP BY ALL)
, per_day AS (
  SELECT store_id, sku_id, sale_date, arg_max(price, n * 1e12 + CAST(price AS DOUBLE)) AS price FROM per_price GROUP BY ALL)
, rise AS (
  SELECT * FROM per_day
  QUALIFY price > lag(price) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date))
, one AS (
  SELECT r.store_id, r.sku_id, r.sale_date,
         avg(s.units_sold) FILTER (s.sale_date < r.sale_date) AS ub, avg(s.units_sold) FILTER (s.sale_date >= r.sale_date) AS ua,
         avg(CAST(s.price AS DOUBLE) * s.units_sold) FILTER (s.sale_date < r.sale_date) AS rb,
         avg(CAST(s.price AS DOUBLE) * s.units_sold) FILTER (s.sale_date >= r.sale_date) AS ra
  FROM rise r JOIN silver s ON s.store_id = r.store_id AND s.sku_id = r.sku_id AND NOT s.is_promo
   AND s.sale_date BETWEEN r.sale_date - 365 AND r.sale_date + 364
  WHERE r.sale_date - 365 >= (SELECT min(sale_date) FROM silver) AND r.sale_date + 364 <= (SELECT max(sale_date) FROM silver)
  GROUP BY ALL)
SELECT sku_id, count(*) AS n_rises, avg(ub) AS units_before, avg(ua) AS units_after, avg(rb) AS revenue_before, avg(ra) AS revenue_after,
       (avg(ua) - avg(ub)) / NULLIF(avg(ub), 0) * 100 AS units_change_pct,
       (avg(ra) - avg(rb)) / NULLIF(avg(rb), 0) * 100 AS revenue_change_pct
FROM one WHERE ub IS NOT NULL AND ua IS NOT NULL GROUP BY sku_id
"""
