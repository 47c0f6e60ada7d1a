"""A sales cube that stays right while corrections arrive.

Every record counts once, in its latest version, under one spelling of region and
category.  Each load adds three things to append-only tables: its deliveries,
the changes that they make to the cube, and last of all an entry in the log.  Rows
count only once their load is logged, so a stop in between leaves nothing behind
that readers see, and the load is simply merged again.  The cube is the sum of all
changes.  A load is compared with earlier ones by record id alone; whole deliveries are
looked up only for records that came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_value
from shelfwise.operators.quality import CANONICAL_SQL
from shelfwise.operators.versions import as_delivered, counting, different
from shelfwise.plans.current_state import load_batches
from shelfwise.sources.layers import LayerStore
from shelfwise.sources.tables import read_pos_sales

DELIVERIES_TABLE = "cpg_sales_cube_deliveries"
CHANGES_TABLE = "cpg_sales_cube_changes"
LOADS_TABLE = "cpg_sales_cube_loads"
CUBE_KEYS = ("year", "month", "region", "category")


def _logged(store: LayerStore, table: str) -> DataFrame:
    """Rows of all loads that were merged to the end."""
    return store.read(table).join(store.read(LOADS_TABLE).select("attempt"), "attempt", "left_semi").drop("attempt")


def _cells(delivered: DataFrame, sign: int) -> DataFrame:
    """What the counting deliveries add to the cube, or take from it."""
    return counting(different(delivered)).groupBy(*CUBE_KEYS).agg(
        (sign * F.sum("revenue")).cast("decimal(28,4)").alias("revenue"), (sign * F.sum("units_sold")).alias("units"),
        (sign * F.count("*")).alias("n"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*CUBE_KEYS).agg(F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
                                           F.sum("units").alias("total_units"), F.sum("n").alias("n_records"))


@contextmanager
def _delivered_before(earlier: DataFrame, new: DataFrame) -> Iterator[DataFrame]:
    """The earlier deliveries of the records that come again in ``new``.

    Their ids are kept meanwhile: knowing how few they are, Spark sends them to the stored
    deliveries instead of shuffling those.  What is found is kept too, since the cube needs it twice.
    """
    again = new.select("record_id").join(earlier.select("record_id"), "record_id", "left_semi").distinct().persist()
    try:
        again.count()
        before = earlier.join(again, "record_id", "left_semi").persist()
        try:
            before.count()
            yield before
        finally:
            before.unpersist()
    finally:
        again.unpersist()


def merge_load(store: LayerStore, rows: DataFrame, load_id: str) -> bool:
    """Merge one load into the stored records and the cube unless it is logged already; tell whether it was merged now."""
    first = not store.exists(LOADS_TABLE)
    if not first and not store.read(LOADS_TABLE).where(F.col("load_id") == load_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    rows = as_delivered(rows, year=F.year("sale_date"), month=F.month("sale_date"), region=canonical_value("region"),
                        category=canonical_value("category"), units_sold=F.col("units_sold"), revenue=F.col("revenue"))
    earlier = rows.limit(0) if first else _logged(store, DELIVERIES_TABLE)  # opened before the load is stored, so that its files aren't read
    stored = store.write(rows.withColumn("attempt", F.lit(attempt)), DELIVERIES_TABLE, mode="append")
    new = stored.where(F.col("attempt") == attempt).drop("attempt")
    with _delivered_before(earlier, new) as before:
        changes = _cells(before, -1).union(_cells(new.unionByName(before), 1))
        store.write(changes.withColumn("attempt", F.lit(attempt)), CHANGES_TABLE, mode="append")
    store.write(store.spark.createDataFrame([(load_id, attempt)], "load_id string, attempt string"), LOADS_TABLE, mode="append")
    return True


def corrected_gold(store: LayerStore) -> DataFrame:
    """The stored cube; groups that corrections emptied are gone."""
    return _summed(_logged(store, CHANGES_TABLE)).where("n_records > 0")


def cube_differences(store: LayerStore) -> DataFrame:
    """Rows of the cube that don't follow from the stored records, and rows that should be there; none if all is well."""
    expected = _summed(_cells(_logged(store, DELIVERIES_TABLE), 1))
    stored = corrected_gold(store)
    return expected.exceptAll(stored).withColumn("side", F.lit("missing")).union(
        stored.exceptAll(expected).withColumn("side", F.lit("unexpected")))


def refresh_corrected_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge what is new in the dataset's sales feed into its corrected cube, check the cube and return it."""
    store = LayerStore(spark).of_dataset("corrected-gold", data_dir)
    merged = [merge_load(store, rows, load_id) for load_id, rows in load_batches(read_pos_sales(spark, data_dir))]
    if any(merged) and not cube_differences(store).isEmpty():
        raise ValueError(f"the sales cube under {store.root} does not match its stored records")
    return corrected_gold(store)


# DuckDB reference over ``pos_sales``: everything in one go.
CORRECTED_GOLD_SQL = f"""
WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM pos_sales)
, latest AS (
  SELECT *, count(*) OVER (PARTITION BY record_id, loaded_at) AS variants FROM v
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY record_id))
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {CANONICAL_SQL.format(c='region')} AS region, {CANONICAL_SQL.format(c='category')} AS category,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue, CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS n_records
FROM latest WHERE variants = 1 AND sale_date IS NOT NULL AND units_sold >= 0 AND price >= 0 AND revenue >= 0
GROUP BY 1, 2, 3, 4
"""
