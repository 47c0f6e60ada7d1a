"""Volume, assortment and revenue distribution of any period, from small summaries of each sale day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of each period and how it is put together: from how many periods of which length.
PERIODS = {7: (1, 7), 28: (7, 4), 91: (7, 13), 364: (91, 4)}

#: Sketches: 2**14 registers count distinct values within about 2 %, and a quantile's rank is within about 1 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 400


def summarize_days(feed: DataFrame) -> DataFrame:
    """One row per sale day: rows, exact revenue, and sketches of its stores, SKUs and revenues.

    Summaries of one day from several loads can be added up, so a new load needs only a summary of its own rows.
    """
    # Revenue as a whole number of ten-thousandths: quantiles are then revenues that occur.
    units = (F.col("revenue") * 10_000).cast("long")
    return feed.where("sale_date is not null").groupBy("sale_date").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("total_revenue"),
        F.hll_sketch_agg("store_id", DISTINCT_BITS).alias("stores"), F.hll_sketch_agg("sku_id", DISTINCT_BITS).alias("skus"),
        F.kll_sketch_agg_bigint(units, QUANTILE_SIZE).alias("revenues"))


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("to_date").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.hll_union_agg("stores").alias("stores"), F.hll_union_agg("skus").alias("skus"),
        F.kll_merge_agg_bigint("revenues", QUANTILE_SIZE).alias("revenues"))


def trailing_period_profile(summaries: DataFrame) -> DataFrame:
    """For every calendar day the week, month (28 days), quarter (91) and year (364) that end with it.

    Reads summaries alone.  Longer periods are put together from shorter ones, so a day's sketches are
    merged into a few dozen rows rather than into each of the 490 periods that hold the day.
    """
    ends = summaries.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    last = summaries.agg(F.max("sale_date")).scalar()
    periods = {1: _added(summaries.withColumnRenamed("sale_date", "to_date"))}
    for days, (part, times) in PERIODS.items():
        later = F.explode(F.expr(f"transform(sequence(0, {times - 1}), k -> date_add(to_date, k * {part}))"))
        periods[days] = _added(periods[part].select(later.alias("to_date"), "n_rows", "total_revenue", "stores", "skus", "revenues").where(F.col("to_date") <= last))
    found = None
    for days in PERIODS:
        rows = periods[days].select("to_date", F.lit(days).alias("window_days"), "n_rows", "total_revenue", "stores", "skus", "revenues")
        found = rows if found is None else found.union(rows)
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("to_date")).select(
        "to_date", F.explode(F.array(*map(F.lit, PERIODS))).alias("window_days"))
    zero, some = F.lit(0).cast("long"), F.kll_sketch_get_n_bigint("revenues") > 0
    quantile = lambda q: F.when(some, F.kll_sketch_get_quantile_bigint("revenues", F.lit(q)).cast("decimal(20,0)") / 10_000).cast("decimal(18,4)")
    return calendar.join(found, ["to_date", "window_days"], "left").select(
        "to_date", "window_days", F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(28,4)").alias("total_revenue"),
        F.coalesce(F.hll_sketch_estimate("stores"), zero).alias("n_stores"), F.coalesce(F.hll_sketch_estimate("skus"), zero).alias("n_skus"),
        quantile(0.5).alias("median_revenue"), quantile(0.9).alias("p90_revenue"))
