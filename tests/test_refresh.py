"""Table-writing jobs: reruns, appends, validation and the current-state merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.operators.silver import to_silver
from shelfwise.plans import current_state
from shelfwise.sources.layers import LayerStore
from shelfwise.sources.tables import read_pos_sales, within_range
from tests.helpers import dataset


def _store(spark, scratch_dir, name):
    return LayerStore(spark, root=os.path.join(scratch_dir, name), database=name)


def test_loads_read_only_what_could_repeat(spark, scratch_dir):
    store = _store(spark, scratch_dir, "many_loads")
    load = lambda day: spark.range(100).select(F.lit(f"sales-{day}.csv").alias("source_file"), F.col("id").alias("source_line")).coalesce(1)
    for day in range(10, 20):
        store.write(load(day), "loads", mode="append")
    found = within_range(store.read("loads"), "source_file", load(14).withColumnRenamed("source_file", "file_name"), "file_name")
    assert len(found.collect()) == 100
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100
    assert within_range(store.read("loads"), "source_file", load(14).limit(0)).count() == 0
    assert within_range(store.read("loads"), "source_line", load(30)).count() == 1000


def test_current_state_batches_equal_one_merge(spark, scratch_dir):
    feed = read_pos_sales(spark, dataset("odd"))
    whole_store = _store(spark, scratch_dir, "whole")
    assert current_state.merge_batch(whole_store, feed, "all")
    whole = current_state.current_sales(whole_store)
    store = _store(spark, scratch_dir, "batches")
    quarter = F.concat(F.year("loaded_at"), F.lit("-"), F.quarter("loaded_at"))
    quarters = sorted(r[0] for r in feed.select(quarter).distinct().collect())
    for q in quarters:
        assert current_state.merge_batch(store, feed.where(quarter == q), q)
    # A batch already merged is skipped; a small batch merged again touches a few buckets only.
    assert not current_state.merge_batch(store, feed.where(quarter == quarters[0]), quarters[0])
    few = feed.where(quarter == quarters[2]).orderBy("record_id", "loaded_at").limit(5)
    assert current_state.merge_batch(store, few, "again")
    merged = current_state.current_sales(store)
    assert merged.count() == merged.select("record_id").distinct().count()
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    state = current_state.compact_current_state(store)
    assert state.count() == feed.select("record_id").distinct().count()
    compacted = current_state.current_sales(store)
    assert compacted.exceptAll(whole).count() == 0 and whole.exceptAll(compacted).count() == 0


def test_gold_tables_from_one_scan_equal_each_table_alone(spark):
    from shelfwise.operators import gold

    silver = to_silver(read_pos_sales(spark, dataset("odd")))
    for table, alone in zip(gold.gold_tables(silver), (gold.gold_monthly, gold.gold_promo, gold.gold_region_category)):
        other = alone(silver)
        assert table.dtypes == other.dtypes
        assert table.exceptAll(other).isEmpty() and other.exceptAll(table).isEmpty()
