"""Planning jobs, compared with DuckDB, brute force and redrawn tables."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pytest

from shelfwise.operators import as_of, baskets, coherent_forecast, figure_ranges, level_shifts
from shelfwise.operators.effects import NET_PROMO_EFFECT_SQL, net_promo_effect
from shelfwise.operators.insights import CLASSIFY_INTENT_SQL, answer_questions
from shelfwise.plans.reports import silver_of
from shelfwise.sources.tables import read_questions
from tests.helpers import dataset

CLASSIFIED = f"SELECT question_id, asked_at, intent FROM biz_questions JOIN (SELECT DISTINCT question_id, intent FROM ({CLASSIFY_INTENT_SQL})) USING (question_id)"


def test_questions_after_the_last_load_get_the_present_answer(spark):
    silver = silver_of(spark, dataset("sf0.001"))
    questions = read_questions(spark, dataset("sf0.001")).dropDuplicates(["question_id"])
    late = questions.withColumn("asked_at", as_of.F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    early = questions.withColumn("asked_at", as_of.F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"))
    now = {tuple(r) for r in answer_questions(questions, silver).select("question_id", "answer").collect()}
    assert {tuple(r) for r in as_of.answer_as_of_asked(late, silver).select("question_id", "answer").collect()} == now
    before = as_of.answer_as_of_asked(early, silver).collect()
    assert len(before) == len(now) and all(r["n_rows_known"] == 0 and r["figure"] is None for r in before)
    assert {r["answer"] for r in before} == {as_of.HELP_TEXT, "Not enough data to answer this question."}


def test_totals_count_facts_of_the_same_moment(spark):
    at = lambda second, micro=0: dt.datetime(2024, 1, 1, 0, 0, second, micro)
    facts = spark.createDataFrame([("a", at(1), 1), ("a", at(1, 5), 2), ("a", at(1, 5), 4), ("a", at(2), 8), ("b", at(1), 16)], "k string, at timestamp_ntz, v int")
    moments = spark.createDataFrame([("a", at(1, 5)), ("a", at(0)), ("a", dt.datetime(2025, 1, 1)), ("c", at(9))], "k string, at timestamp_ntz")
    found = as_of.totals_as_of(facts.withColumn("low", as_of.F.col("v")), moments, {"v": "sum", "low": "min"}, ("k",)).collect()
    assert {(r["k"], r["at"]): (r["v"], r["low"]) for r in found} == {
        ("a", at(1, 5)): (7, 1), ("a", at(0)): (None, None), ("a", dt.datetime(2025, 1, 1)): (15, 1), ("c", at(9)): (None, None)}


def test_merging_facts_between_moments_keeps_the_totals(spark):
    at = lambda hour, minute, second=0, micro=0: dt.datetime(2024, 3, 31, hour, minute, second, micro)
    times = [at(1, 5), at(1, 6), at(1, 59, 59, 999999), at(2, 0), at(2, 9, 59), at(2, 10), at(2, 10, 7), at(2, 10, 7, 1), at(2, 10, 7, 1), at(2, 11), at(2, 40), at(3, 0), None, None]
    facts = spark.createDataFrame([(k, t, None if i == 4 else 2 ** i) for i, t in enumerate(times) for k in ("a", None)], "k string, at timestamp_ntz, v long")
    moments = spark.createDataFrame([(k, t) for k in ("a", "b", None) for t in (at(0, 30), at(2, 10), at(2, 10, 7), at(2, 10, 7, 1), at(4, 0))], "k string, at timestamp_ntz")
    for keys in ((), ("k",)):
        merged = as_of.merge_between(facts, moments, {"v": "sum"}, keys)
        # One for hour 1, for minutes 9, 11 and 40 of hour 2 and its start, for each time in its minute 10, for hour 3 and for no time at all.
        assert merged.count() == 10 * (len(keys) + 1)
        found = [as_of.totals_as_of(f, moments, {"v": "sum"}, keys).collect() for f in (facts, merged)]
        assert found[0] and sorted(map(str, found[0])) == sorted(map(str, found[1]))


def test_the_sales_are_grouped_by_time_only_where_questions_are_asked(spark, monkeypatch):
    seen = []
    totals = as_of.totals_as_of
    monkeypatch.setattr(as_of, "totals_as_of", lambda facts, *rest: seen.append(facts.count()) or totals(facts, *rest))
    silver = silver_of(spark, dataset("sf0.001"))
    as_of.answer_as_of_asked(read_questions(spark, dataset("sf0.001")).limit(1), silver).collect()
    assert len(seen) == 2 and max(seen) <= silver.select(as_of.F.to_date("loaded_at"), as_of.F.hour("loaded_at"), "year", "month").distinct().count() + 60


def test_ranges_equal_those_of_redrawn_records(spark):
    """Redraws whole records one by one, as the fast way approximates."""
    silver = silver_of(spark, dataset("sf0.001"))
    got = {r["figure"]: r for r in figure_ranges.key_figure_ranges(silver).collect()}
    again = {r["figure"]: r for r in figure_ranges.key_figure_ranges(silver.repartition(7)).collect()}
    assert got == again
    rows = silver.toPandas()
    period = rows["year"] * 100 + rows["month"]
    revenue, shelf = rows["revenue"].astype(float), rows["price"].astype(float) * rows["units_sold"]
    first, last, on = period == period.min(), period == period.max(), rows["is_promo"]
    sums = np.column_stack([revenue * first, revenue * last, rows["units_sold"] * on, on, rows["units_sold"] * ~on, ~on, shelf, on | True]).astype(float)
    ids, place = np.unique(rows["record_id"], return_inverse=True)
    per_record = np.zeros((len(ids), 8))
    np.add.at(per_record, place, sums)
    rng = np.random.default_rng(5)
    drawn = np.array([rng.multinomial(len(ids), np.full(len(ids), 1 / len(ids))) @ per_record for _ in range(6000)])
    for name, values, value in zip(figure_ranges.FIGURES, figure_ranges.figures_of(drawn, 1.045), figure_ranges.figures_of(sums.sum(axis=0, keepdims=True), 1.045)):
        values = values[~np.isnan(values)]
        assert got[name]["value"] == pytest.approx(value[0])
        assert (values < got[name]["low"]).mean() <= 0.04 and (values <= got[name]["low"]).mean() >= 0.01
        assert (values > got[name]["high"]).mean() <= 0.04 and (values >= got[name]["high"]).mean() >= 0.01


def test_figures_without_a_value_have_no_range(spark):
    none = figure_ranges.key_figure_ranges(silver_of(spark, dataset("sf0.001")).limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(None, None, None)] * 3


def test_runs_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(60):
        values, penalty = rng.integers(0, 4, rng.integers(1, 12)).astype(float), float(rng.integers(0, 4))
        n = len(values)
        cost = lambda p: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(p, p[1:])) + penalty * (len(p) - 2)
        ways = [[0, *c, n] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        ways = [w for w in ways if len(w) == 2 or all(b - a >= 2 for a, b in zip(w, w[1:]))]
        got, best = level_shifts.best_runs(values, 2, penalty), min(map(cost, ways))
        assert got in ways and cost(got) == pytest.approx(best)
        assert len(got) == min(len(w) for w in ways if cost(w) < best + 1e-9)


def test_a_store_that_doubles_its_sales_shifts_once(spark):
    start = dt.date(2023, 1, 1)
    rows = [(day, store, Decimal(1000 * (2 if store == 1 and k >= 60 else 1) + 10 * ((k * store) % 7)), "Snacks " if store else None)
            for k in range(120) for store in range(6) for day in [start + dt.timedelta(k)] if (k, store) != (5, 1)]
    silver = spark.createDataFrame(rows, "sale_date date, store_id long, revenue decimal(18,4), category string")
    runs = level_shifts.sales_level_shifts(silver).where("series_id = '1'").orderBy("from_date").collect()
    assert len(runs) >= 2 and runs[0]["from_date"] == start and runs[-1]["to_date"] == start + dt.timedelta(119)
    assert start + dt.timedelta(60) in [r["from_date"] for r in runs]
    assert level_shifts.sales_level_shifts(silver.limit(0)).count() == 0
    short = level_shifts.sales_level_shifts(silver.where("sale_date < '2023-02-01'")).collect()
    assert len(short) == 7 and all(r["shift_pct"] is None for r in short)


def test_steady_sales_have_no_net_effect(spark):
    rows = [(s, k, dt.date(2024, 1, d), "x", d % 3 == k % 3, 10 * k) for s in (1, 2) for k in (1, 2, 3) for d in range(1, 20)]
    silver = spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, category string, is_promo boolean, units_sold long")
    assert [r["net_units"] for r in net_promo_effect(silver.where("sku_id < 3")).collect()] == [0.0]


def check_periods(rows, sales):
    """Every period against the sales themselves."""
    days = sorted({s[0] for s in sales})
    assert len(rows) == ((days[-1] - days[0]).days + 1) * 4
    by_day = {}
    for s in sales:
        by_day.setdefault(s[0], []).append(s)
    for r in rows:
        own = [s for k in range(r["window_days"]) for s in by_day.get(r["to_date"] - dt.timedelta(k), [])]
        revenue = np.sort(np.array([float(s[3]) for s in own if s[3] is not None]))
        assert r["n_rows"] == len(own) and r["total_revenue"] == sum(s[3] or 0 for s in own)
        for name, k in (("n_stores", 1), ("n_skus", 2)):
            true = len({s[k] for s in own})
            assert abs(r[name] - true) <= max(1, 0.05 * true)
        for name, q in (("median_revenue", 0.5), ("p90_revenue", 0.9)):
            if not len(revenue):
                assert r[name] is None
                continue
            value = float(r[name])
            assert value in revenue and (revenue < value).mean() <= q + 0.02 and (revenue <= value).mean() >= q - 0.02


def test_no_products_sold_together(spark):
    silver = silver_of(spark, dataset("sf0.001"))
    assert baskets.products_sold_together(silver.limit(0)).count() == 0
    assert baskets.products_sold_together(silver.where("sku_id = 1")).count() == 0
    assert baskets.products_sold_together(silver, min_share=1.0).count() == 0


def test_too_short_a_history_has_no_forecast(spark):
    silver = silver_of(spark, dataset("sf0.001"))
    assert coherent_forecast.coherent_revenue_forecast(silver.where("sale_date < '2022-05-31'")).count() == 0
    assert coherent_forecast.coherent_revenue_forecast(silver.where("sale_date <= '2022-06-30'")).count() > 0
    assert coherent_forecast.coherent_revenue_forecast(silver.limit(0)).count() == 0
