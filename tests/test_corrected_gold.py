"""The corrected cube after each load of a made-up feed, after a repeated load and after a stop."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shelfwise.operators.versions import counting, deliveries
from shelfwise.plans import corrected_gold
from shelfwise.schema import POS_SALES_COLUMNS, POS_SALES_SCHEMA
from shelfwise.sources.layers import LayerStore


def _row(record_id, day, region="North", revenue=10, units=1, source="a.csv"):
    values = dict(record_id=record_id, sale_date=dt.date(2024, 1, 2), store_id=1, sku_id=1, region=region, category="Snacks", store_size="small",
                  units_sold=units, price=Decimal(10), revenue=Decimal(revenue), promo_flag=0, holiday_flag=0, source_file=source,
                  loaded_at=dt.datetime(2024, 2, day))
    return tuple(values[c] for c in POS_SALES_COLUMNS)


LOADS = [
    [_row(1, 1), _row(1, 1, source="b.csv"), _row(2, 1, " NORTH "), _row(3, 1, "South")],
    [_row(3, 2, "East", 7), _row(2, 2, units=-1), _row(4, 2), _row(4, 2, revenue=11)],  # moved, now invalid, contradictory
    [_row(4, 3, revenue=12), _row(1, 1)],  # settled, and an old delivery again
]
EXPECTED = [
    {"north": (20, 2), "south": (10, 1)},
    {"north": (10, 1), "east": (7, 1)},
    {"north": (22, 2), "east": (7, 1)},
]


def _cube(store):
    return {r["region"]: (r["total_revenue"], r["n_records"]) for r in corrected_gold.corrected_gold(store).collect()}


def test_each_load_corrects_the_cube(spark, scratch_dir):
    store = LayerStore(spark, root=os.path.join(scratch_dir, "cube"), database="corrected_cube")
    for k, (rows, expected) in enumerate(zip(LOADS, EXPECTED)):
        load = spark.createDataFrame(rows, POS_SALES_SCHEMA)
        assert corrected_gold.merge_load(store, load, f"load {k}")
        assert _cube(store) == expected
        assert not corrected_gold.merge_load(store, load, f"load {k}")
        assert corrected_gold.merge_load(store, load, f"load {k} under another name")
        assert _cube(store) == expected
    assert corrected_gold.cube_differences(store).isEmpty()


@pytest.mark.parametrize("table", [corrected_gold.CHANGES_TABLE, corrected_gold.LOADS_TABLE])
def test_a_stopped_load_is_merged_again(spark, scratch_dir, monkeypatch, table):
    store = LayerStore(spark, root=os.path.join(scratch_dir, "cube"), database="stopped_cube")
    loads = [spark.createDataFrame(rows, POS_SALES_SCHEMA) for rows in LOADS]
    corrected_gold.merge_load(store, loads[0], "0")
    write = store.write

    def stop(df, name, **options):
        if name == table:
            raise InterruptedError
        return write(df, name, **options)

    with monkeypatch.context() as m:
        m.setattr(store, "write", stop)
        with pytest.raises(InterruptedError):
            corrected_gold.merge_load(store, loads[1], "1")
    assert _cube(store) == EXPECTED[0]
    assert corrected_gold.merge_load(store, loads[1], "1")
    assert _cube(store) == EXPECTED[1]


def test_a_load_is_compared_with_earlier_ones_in_one_reading(spark, scratch_dir, monkeypatch):
    """The changes to the cube come from one scan of the load and from the kept deliveries of records that came before."""
    store = LayerStore(spark, root=os.path.join(scratch_dir, "cube"), database="once_read_cube")
    sources, write = [], store.write

    def noted(df, name, **options):
        if name == corrected_gold.CHANGES_TABLE:
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            sources.append(sorted(leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())))
        return write(df, name, **options)

    monkeypatch.setattr(store, "write", noted)
    for k, rows in enumerate(LOADS):
        corrected_gold.merge_load(store, spark.createDataFrame(rows, POS_SALES_SCHEMA), str(k))
    assert sources[1:] == [["InMemoryRelation", "InMemoryRelation", "LogicalRelation"]] * 2
    assert _cube(store) == EXPECTED[-1]


def test_a_damaged_cube_is_noticed(spark, scratch_dir):
    store = LayerStore(spark, root=os.path.join(scratch_dir, "cube"), database="damaged_cube")
    corrected_gold.merge_load(store, spark.createDataFrame(LOADS[0], POS_SALES_SCHEMA), "0")
    changes = store.read(corrected_gold.CHANGES_TABLE)
    store.write(changes.where("region <> 'south'"), corrected_gold.CHANGES_TABLE)
    assert [(r["region"], r["side"]) for r in corrected_gold.cube_differences(store).collect()] == [("south", "missing")]


def test_a_records_deliveries_are_shuffled_once(spark):
    """Removing copies and finding the delivery that counts share one shuffle."""
    found = counting(deliveries(spark.createDataFrame(LOADS[0], POS_SALES_SCHEMA)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r["record_id"] for r in found.collect()) == [1, 2, 3]
