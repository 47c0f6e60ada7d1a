"""Effects of promotions and price rises on made-up sales whose true effect is known."""

from __future__ import annotations

import datetime as dt
import os

from shelfwise.operators.effects import matched_promo_uplift, price_rise_effect
from shelfwise.streaming import feed, questions

SALES = "store_id long, sku_id long, sale_date date, category string, is_promo boolean, units_sold long, price decimal(12,2), revenue decimal(18,4)"


def _sales(spark, rows):
    return spark.createDataFrame([(st, sku, day, "c", promo, units, __import__("decimal").Decimal(price), None) for st, sku, day, promo, units, price in rows], SALES)


def test_equal_sales_on_and_off_promotion_have_no_uplift(spark):
    day = dt.date(2024, 1, 1)
    # Promotions favour the busy store, so plain means would show an uplift.
    rows = [(1, 7, day, p, 100, 1) for p in (True, True, True, False)] + [(2, 7, day, p, 10, 1) for p in (True, False, False)] + [(3, 8, day, True, 5, 1)]
    got = {r["sku_id"]: (r["n_promo_rows"], r["uplift_pct"]) for r in matched_promo_uplift(_sales(spark, rows)).collect()}
    assert got == {7: (4, 0.0), None: (4, 0.0)}


def test_units_halve_after_a_price_rise(spark):
    start = dt.date(2022, 1, 1)
    rows = [(1, 7, start + dt.timedelta(k), False, 10 if k < 400 else 5, 2 if k < 400 else 3) for k in range(800)]
    rows += [(1, 8, start + dt.timedelta(k), False, 10, 2 if k < 100 else 3) for k in range(800)]  # too early to compare a year
    (row,) = price_rise_effect(_sales(spark, rows)).collect()
    assert (row["sku_id"], row["n_rises"], row["units_change_pct"], row["revenue_change_pct"]) == (7, 1, -50.0, -25.0)


def test_late_questions_are_answered_once(spark, scratch_dir):
    """Three made-up questions, the last one asked long before the others, and a repeated one."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    inbox, sink, ck = (os.path.join(scratch_dir, x) for x in ("inbox", "answers", "ck"))
    os.makedirs(inbox)
    insights = spark.createDataFrame([("TREND_ANALYSIS", "up")], "intent string, answer string")
    for k, batch in enumerate([[(1, 20), (2, 21)], [(3, 1), (1, 20)]]):
        rows = [dict(question_id=i, asked_at=pd.Timestamp(2024, 5, d), asked_by=None, channel="cli", question="hello", reviewed_intent=None) for i, d in batch]
        kind = pa.schema([("question_id", pa.int64()), ("asked_at", pa.timestamp("us")), ("asked_by", pa.string()), ("channel", pa.string()),
                          ("question", pa.string()), ("reviewed_intent", pa.string())])
        pq.write_table(pa.Table.from_pylist(rows, kind), os.path.join(inbox, f"{k}.parquet"))
        questions.stream_question_answers(feed.read_questions_stream(spark, inbox), insights, sink, ck)
    assert sorted(r["question_id"] for r in questions.read_answers(spark, sink).collect()) == [1, 2, 3]
