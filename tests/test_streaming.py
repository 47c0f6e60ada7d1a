"""Streams over several batches, with a restart in between, end in the batch result."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest


from shelfwise.operators.gold import gold_monthly
from shelfwise.operators.insights import assistant_insights
from shelfwise.plans.reference_sql import SILVER, with_relations
from shelfwise.plans.reports import silver_of
from shelfwise.streaming import feed as fs
from shelfwise.streaming import questions as qs
from tests.helpers import assert_same_rows, dataset, duck_for, duck_rows

PARTS = 4


def _land(table_path: str, folder: str, order_col: str, parts: int = PARTS) -> list[str]:
    """Split a table into files in ``order_col`` order; return their paths (not yet landed)."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path + ".pending")
        paths.append(path)
    return paths


def _release(paths):
    for p in paths:
        os.rename(p + ".pending", p)


@pytest.fixture()
def landed_feed(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    paths = _land(os.path.join(dataset("sf0.001"), "pos_sales.parquet"), folder, "loaded_at")
    return folder, paths


def _run_twice(start, paths):
    """Half of the files, a stop, then the rest: a restart in the middle of the feed."""
    _release(paths[: PARTS // 2])
    start()
    _release(paths[PARTS // 2:])
    start()
    start()  # nothing new: must change nothing


def test_sales_to_silver_restart(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    sink, ck = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck")
    _run_twice(lambda: fs.stream_sales_to_silver(
        fs.read_feed_stream(spark, folder, max_files_per_trigger=1), sink, ck), paths)
    got = fs.read_streamed_silver(spark, sink)
    want = silver_of(spark, dataset("sf0.001"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_revenue_restart(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    table, ck = os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "ck")
    _run_twice(lambda: fs.stream_monthly_revenue(
        fs.read_feed_stream(spark, folder, max_files_per_trigger=1), table, ck), paths)
    got = fs.read_streamed_monthly(spark, table)
    want = gold_monthly(silver_of(spark, dataset("sf0.001")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_monthly_revenue_can_be_read_during_an_update(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    table, ck = os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "ck")

    def update(files):
        _release(files)
        fs.stream_monthly_revenue(fs.read_feed_stream(spark, folder), table, ck)
        return fs.read_streamed_monthly(spark, table)

    opened = update(paths[:2])
    before = update([]).collect()
    after = update(paths[2:]).collect()
    assert opened.collect() == before != after


def test_store_daily_revenue_restart(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    updates, late, ck = (os.path.join(scratch_dir, x) for x in ("updates", "late", "ck"))
    _run_twice(lambda: fs.stream_store_daily_revenue(
        fs.read_feed_stream(spark, folder, max_files_per_trigger=1), updates, late, ck), paths)
    got = fs.read_store_daily(spark, updates)
    cols, rows = duck_rows(duck_for(dataset("sf0.001")),
                           with_relations(SILVER, fs.STREAM_STORE_DAILY_REVENUE_SQL))
    assert_same_rows(got, cols, rows)
    silver = silver_of(spark, dataset("sf0.001"))
    n_late = silver.where(fs.days_late() > 7).count()
    assert spark.read.parquet(late).count() == n_late


def test_revenue_anomalies_restart(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    alerts, state, ck = (os.path.join(scratch_dir, x) for x in ("alerts", "state", "ck"))
    _run_twice(lambda: fs.stream_revenue_anomalies(
        fs.read_feed_stream(spark, folder, max_files_per_trigger=1), alerts, state, ck), paths)
    got = fs.read_alerts(spark, alerts)
    cols, rows = duck_rows(duck_for(dataset("sf0.001")),
                           with_relations(SILVER, fs.STREAM_REVENUE_ANOMALIES_SQL))
    assert_same_rows(got, cols, rows)


def test_anomaly_ties_across_batches(spark, scratch_dir):
    """Rows sharing a load time never see each other, even when split across batches."""
    from shelfwise.schema import POS_SALES_SCHEMA

    def row(rid, ts, rev):
        import datetime as dt
        from decimal import Decimal

        return (rid, dt.date(2024, 1, 1), 1, 1, "North", "Snacks", "small", 1, Decimal("1.00"),
                Decimal(rev), 0, 0, "f", dt.datetime(2024, 1, 2, 0, 0, ts))

    folder = os.path.join(scratch_dir, "ties")
    # Made-up rows: two share a load time and arrive in different batches.
    batches = [[row(1, 0, "10"), row(2, 1, "10")], [row(3, 1, "100")], [row(4, 2, "100")]]
    sink_alerts, state, ck = (os.path.join(scratch_dir, x) for x in ("a", "s", "c"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POS_SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        stream = spark.readStream.schema(POS_SALES_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
        fs.stream_revenue_anomalies(stream, sink_alerts, state, ck)
    got = {r["record_id"]: r["prior_mean"] for r in fs.read_alerts(spark, sink_alerts).collect()}
    # Row 3 shares its load time with row 2: its prior is row 1 only (mean 10).
    # Row 4's prior holds rows 1-3: mean 40, and 100 > 80.
    assert got == {3: 10.0, 4: 40.0}


def test_anomalies_are_flagged_in_a_batch_that_is_cached_already(spark, landed_feed, scratch_dir, monkeypatch):
    """Otherwise the two sides of the join would each clean the batch anew on different machines."""
    folder, paths = landed_feed
    _release(paths[:1])
    cached = lambda: {i.id(): i.numCachedPartitions() == i.numPartitions() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    before, during, flag = cached(), [], fs.flag_against_prior_mean
    monkeypatch.setattr(fs, "flag_against_prior_mean", lambda *args: during.append(cached()) or flag(*args))
    alerts, state, ck = (os.path.join(scratch_dir, x) for x in ("alerts", "state", "ck"))
    fs.stream_revenue_anomalies(fs.read_feed_stream(spark, folder), alerts, state, ck)
    assert [[full for k, full in found.items() if k not in before] for found in during] == [[True]]


def test_question_answers_once(spark, scratch_dir):
    data = dataset("odd")
    folder = os.path.join(scratch_dir, "questions")
    paths = _land(os.path.join(data, "biz_questions.parquet"), folder, "asked_at")
    insights = assistant_insights(silver_of(spark, data))
    ins_path = os.path.join(scratch_dir, "insights")
    insights.write.parquet(ins_path)
    sink, ck = os.path.join(scratch_dir, "answers"), os.path.join(scratch_dir, "ck")
    _run_twice(lambda: qs.stream_question_answers(
        fs.read_questions_stream(spark, folder, max_files_per_trigger=1), spark.read.parquet(ins_path), sink, ck),
        paths)
    got = qs.read_answers(spark, sink)
    assert got.count() == got.select("question_id").distinct().count()
    from shelfwise.operators.insights import answer_questions
    from shelfwise.sources.tables import read_questions

    want = answer_questions(read_questions(spark, data), silver_of(spark, data)).distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0



def test_store_daily_compaction(spark, landed_feed, scratch_dir):
    folder, paths = landed_feed
    updates, late, ck, snaps = (os.path.join(scratch_dir, x) for x in ("updates", "late", "ck", "snaps"))

    def run():
        fs.stream_store_daily_revenue(fs.read_feed_stream(spark, folder, max_files_per_trigger=1), updates, late, ck)

    _release(paths[:2])
    run()
    fs.compact_store_daily(spark, updates, snaps)
    _release(paths[2:])
    run()
    latest = fs.latest_snapshot(spark, snaps)
    got = fs.read_store_daily(spark, updates, latest)
    want = fs.read_store_daily(spark, updates)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    fs.compact_store_daily(spark, updates, snaps)
    again = fs.read_store_daily(spark, updates, fs.latest_snapshot(spark, snaps))
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
