"""Records as they were known: which delivery of a record counted, and when.

A record counts with its latest delivery.  Deliveries that are equal apart from
their file are one.  If different ones share the latest load time, nothing tells
which is right, so the record is set aside until a later delivery settles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import pct_change
from shelfwise.operators.silver import is_kept
from shelfwise.schema import BUSINESS_COLUMNS


def as_delivered(feed: DataFrame, **values: Column) -> DataFrame:
    """The feed's deliveries, copies included: ``record_id, loaded_at, content, kept`` and the ``values``.

    ``content`` is a hash of all business columns and ``kept`` tells whether the row
    passes Silver's rules, so that only the columns a caller needs are shuffled.
    Rows without a record id or a load time are no record's and are left out.
    """
    content = F.xxhash64(*BUSINESS_COLUMNS, *[F.col(c).isNull() for c in BUSINESS_COLUMNS])
    return feed.where("record_id is not null and loaded_at is not null").select(
        "record_id", "loaded_at", content.alias("content"), F.coalesce(is_kept(), F.lit(False)).alias("kept"),
        *[v.alias(k) for k, v in values.items()])


def different(delivered: DataFrame) -> DataFrame:
    """Each different delivery once.

    Rows are dealt out by record, so that comparing a record's deliveries afterwards needs no second shuffle.
    """
    return delivered.repartition("record_id").distinct()


def deliveries(feed: DataFrame, **values: Column) -> DataFrame:
    """Each different delivery of a record once, with the columns of ``as_delivered``."""
    return different(as_delivered(feed, **values))


def _own() -> Window:
    return Window.partitionBy("record_id").orderBy("loaded_at")


def is_alone() -> Column:
    """Whether no other delivery of the record has the same load time."""
    same = lambda other: F.coalesce(other == F.col("loaded_at"), F.lit(False))
    return ~same(F.lag("loaded_at").over(_own())) & ~same(F.lead("loaded_at").over(_own()))


def counting(found: DataFrame) -> DataFrame:
    """Of ``deliveries`` those that count now: the latest of each record, if it is kept and has no rival."""
    judged = found.select("*", is_alone().alias("_alone"), F.lead("loaded_at").over(_own()).isNull().alias("_last"))
    return judged.where("_alone and _last and kept").drop("_alone", "_last")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def revenue_as_known(feed: DataFrame) -> DataFrame:
    """Revenue of each sale month as it was known at the end of each month of loading.

    A delivery adds to its sale month when it is loaded and is taken back in the month
    that brings the record's next one.  These changes are summed per pair of months, and
    all later steps work on that small table: running totals, carried on to months
    of loading without a change.  ``gap_pct`` compares with the last month of loading.
    """
    found = deliveries(feed, sold=_month_number(F.col("sale_date")), revenue=F.col("revenue"))
    known = _month_number(F.col("loaded_at"))
    timed = found.select("sold", "revenue", "kept", known.alias("known"), is_alone().alias("alone"),
                         _month_number(F.lead("loaded_at").over(_own())).alias("next"))
    counts = F.col("kept") & F.col("alone") & (F.col("next").isNull() | (F.col("next") > F.col("known")))
    change = lambda at, n: F.struct(at.alias("known"), F.when(counts, F.col("sold")).alias("sold"), F.when(counts, n).otherwise(0).alias("n"))
    changes = (timed.select("revenue", F.explode(F.array(change(F.col("known"), 1), change(F.coalesce("next", "known"), F.when(F.col("next").isNull(), 0).otherwise(-1)))).alias("c"))
               .groupBy("c.sold", "c.known").agg(F.sum(F.col("revenue") * F.col("c.n")).alias("r"), F.sum("c.n").alias("n")))
    # One row per sale month and month of loading from here on, so a window over all of them stays small.
    loads = F.array_sort(F.collect_set("known").over(Window.partitionBy()))
    month = Window.partitionBy("sold")
    so_far = month.orderBy("known")
    totals = changes.select("sold", "known", loads.alias("loads"), F.lead("known").over(so_far).alias("until"),
                            F.sum("r").over(so_far).cast("decimal(28,4)").alias("total_revenue"), F.sum("n").over(so_far).alias("n_records"),
                            F.sum("r").over(month).cast("decimal(28,4)").alias("latest")).where("sold is not null and n_records > 0")
    lasting = F.filter("loads", lambda m: (m >= F.col("known")) & (F.col("until").isNull() | (m < F.col("until"))))
    year, number = lambda m: F.floor(F.col(m) / 12).cast("int"), lambda m: (F.col(m) % 12 + 1).cast("int")
    return totals.withColumn("at", F.explode(lasting)).select(
        year("sold").alias("year"), number("sold").alias("month"), year("at").alias("known_year"), number("at").alias("known_month"),
        "total_revenue", "n_records", pct_change(F.col("total_revenue"), F.col("latest")).alias("gap_pct"))


# DuckDB reference over ``pos_sales``: the feed read again as of the end of each month of loading.
REVENUE_AS_KNOWN_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM pos_sales)
, load_month AS (SELECT DISTINCT date_trunc('month', loaded_at) AS known FROM pos_sales)
, seen AS (
  SELECT known, v.*, count(*) OVER (PARTITION BY known, record_id, loaded_at) AS variants
  FROM load_month JOIN v ON v.loaded_at < known + INTERVAL 1 MONTH
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY known, record_id))
, total AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, known,
         CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue, count(*) AS n_records
  FROM seen WHERE variants = 1 AND sale_date IS NOT NULL AND units_sold >= 0 AND price >= 0 AND revenue >= 0 GROUP BY ALL)
, latest AS (SELECT year, month, total_revenue AS latest FROM total WHERE known = (SELECT max(known) FROM load_month))
SELECT year, month, CAST(year(known) AS INTEGER) AS known_year, CAST(month(known) AS INTEGER) AS known_month, total_revenue, n_records,
       CAST(total_revenue - latest AS DOUBLE) / NULLIF(CAST(latest AS DOUBLE), 0) * 100 AS gap_pct
FROM total LEFT JOIN latest USING (year, month)
"""
