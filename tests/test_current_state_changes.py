"""Changed redeliveries against a brute-force reading of a small hand-built feed."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from shelfwise.plans.current_state import changed_deliveries, latest_deliveries
from shelfwise.schema import BUSINESS_COLUMNS, POS_SALES_COLUMNS, POS_SALES_SCHEMA


def _row(record_id, loaded_minute, units=5, region="North", price=Decimal("2.50"), source="a.csv"):
    """A made-up delivery; only the fields a case needs differ from the defaults."""
    values = {
        "record_id": record_id, "sale_date": dt.date(2024, 1, 2), "store_id": 1, "sku_id": 10,
        "region": region, "category": "Snacks", "store_size": "Large", "units_sold": units,
        "price": price, "revenue": Decimal("12.5000"), "promo_flag": 0, "holiday_flag": 0,
        "source_file": source, "loaded_at": dt.datetime(2024, 1, 3, 0, loaded_minute),
    }
    return tuple(values[c] for c in POS_SALES_COLUMNS)


FEED = [
    _row(1, 0), _row(1, 0), _row(1, 5, units=6, region=None),        # changed twice-delivered copy
    _row(2, 0),                                                        # delivered once
    _row(3, 0, source="a.csv"), _row(3, 9, source="b.csv"),           # re-sent unchanged
    _row(4, 7, units=5), _row(4, 7, units=7),                          # tie on loaded_at
    _row(5, 1, price=None), _row(5, 2),                                # null became a value
    _row(None, 0), _row(None, 3, units=9),                             # no record id
]


def _brute_force(rows):
    def order(value):
        return (0,) if value is None else (1, value)

    by_record = {}
    for r in rows:
        d = dict(zip(POS_SALES_COLUMNS, r))
        if d["record_id"] is not None:
            by_record.setdefault(d["record_id"], []).append(d)
    others = [c for c in POS_SALES_COLUMNS if c not in ("record_id", "loaded_at")]
    out = Counter()
    for rid, deliveries in by_record.items():
        cur = max(deliveries, key=lambda d: (d["loaded_at"], *[order(d[c]) for c in others]))
        for d in deliveries:
            changed = tuple(c for c in BUSINESS_COLUMNS if d[c] != cur[c])
            if changed:
                out[(rid, d["loaded_at"], cur["loaded_at"], changed)] += 1
    return out


def test_changed_deliveries_match_brute_force(spark):
    feed = spark.createDataFrame(FEED, POS_SALES_SCHEMA)
    got = {
        (r.record_id, r.loaded_at, r.current_loaded_at, tuple(r.changed_columns)): r.n_deliveries
        for r in changed_deliveries(feed).collect()
    }
    want = _brute_force(FEED)
    assert got == dict(want)
    assert set(got) == {
        (1, dt.datetime(2024, 1, 3, 0, 0), dt.datetime(2024, 1, 3, 0, 5), ("region", "units_sold")),
        (4, dt.datetime(2024, 1, 3, 0, 7), dt.datetime(2024, 1, 3, 0, 7), ("units_sold",)),
        (5, dt.datetime(2024, 1, 3, 0, 1), dt.datetime(2024, 1, 3, 0, 2), ("price",)),
    }
    assert got[(1, dt.datetime(2024, 1, 3, 0, 0), dt.datetime(2024, 1, 3, 0, 5), ("region", "units_sold"))] == 2


def test_rows_are_not_sorted_where_they_are_read(spark):
    """Finding the latest deliveries sorts the rows of a few records at a time, not those of an input split."""
    latest = latest_deliveries(spark.createDataFrame(FEED, POS_SALES_SCHEMA))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "Sort" in above and "Sort" not in below
    assert {r["record_id"]: r["units_sold"] for r in latest.collect()} == {1: 6, 2: 5, 3: 5, 4: 7, 5: 5, None: 9}
