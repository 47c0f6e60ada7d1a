"""Forecast, store segments and the learned intent classifier."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import intent_model
from shelfwise.operators.forecast import revenue_forecast
from shelfwise.plans.reports import silver_of
from shelfwise.sources.tables import read_questions
from tests.helpers import dataset


def test_forecast_recovers_an_exact_seasonal_trend(spark):
    """Made-up history that follows ln(y) = a + b t + c[month] exactly is forecast exactly."""
    season = [0.0, -0.1, 0.05, 0.2, 0.1, 0.0, -0.2, -0.15, 0.3, 0.25, 0.1, 0.4]
    rows = []
    for t in range(36):
        year, month = 2021 + t // 12, t % 12 + 1
        revenue = math.exp(8.0 + 0.01 * t + season[month - 1])
        rows.append((year, month, f"{year}-{month:02d}-01", "North", revenue))
    silver = spark.createDataFrame(rows, "year int, month int, d string, region string, revenue double") \
        .withColumn("sale_date", F.to_date("d")).withColumn("revenue", F.col("revenue").cast("decimal(18,4)"))
    out = revenue_forecast(silver, horizon=6).orderBy("year", "month").collect()
    assert [(r.year, r.month) for r in out] == [(2024, m) for m in range(1, 7)]
    for i, r in enumerate(out):
        t = 36 + i
        days = [31, 29, 31, 30, 31, 30][i]
        expected = math.exp(8.0 + 0.01 * t + season[r.month - 1])
        # History has one selling day per month, so the model sees revenue x days in the month;
        # month lengths differ (and 2024 is a leap year), so compare per day within 5%.
        assert r.forecast_revenue / days == pytest.approx(expected, rel=0.05), r
    assert out[0].trend_pct_per_month == pytest.approx(1.005, rel=0.2)


def test_forecast_on_the_feed(spark):
    out = revenue_forecast(silver_of(spark, dataset("sf0.01")))
    rows = out.collect()
    regions = {r.region for r in rows}
    assert len(rows) == 6 * len(regions)
    assert all(r.forecast_revenue is None or not math.isnan(r.forecast_revenue) for r in rows)
    main = [r for r in rows if r.n_months_history >= 24]
    assert main and all(r.forecast_revenue > 0 for r in main)


@pytest.mark.parametrize("method", ["naive_bayes", "logistic"])
def test_classifier_beats_the_keyword_rules_on_held_out_questions(spark, method):
    labelled = intent_model.labelled_questions(read_questions(spark, dataset("sf0.1")))
    held_out = F.pmod(F.xxhash64("question_id"), F.lit(5)) == 0
    model = intent_model.train_intent_model(labelled.where(~held_out), method=method)
    test = labelled.where(held_out)
    scored = intent_model.predict_intents(model, test.drop("reviewed_intent")).join(
        test.select("question_id", "reviewed_intent"), "question_id")
    acc = scored.select(
        F.avg((F.col("predicted_intent") == F.col("reviewed_intent")).cast("double")).alias("model"),
        F.avg((F.col("rule_intent") == F.col("reviewed_intent")).cast("double")).alias("rules"),
    ).first()
    assert acc.model >= 0.85 and acc.model > acc.rules


def test_backtest_on_an_exact_seasonal_trend(spark):
    """Made-up daily history following ln(y) = a + b t + c[month] is backtested with tiny error."""
    import datetime as dt

    season = [0.0, -0.1, 0.05, 0.2, 0.1, 0.0, -0.2, -0.15, 0.3, 0.25, 0.1, 0.4]
    rows = []
    day = dt.date(2020, 1, 1)
    while day < dt.date(2024, 1, 1):
        t = (day.year - 2020) * 12 + day.month - 1
        rows.append((day, "North", math.exp(4.0 + 0.01 * t + season[day.month - 1])))
        day += dt.timedelta(days=1)
    silver = spark.createDataFrame(rows, "sale_date date, region string, revenue double") \
        .withColumn("revenue", F.col("revenue").cast("decimal(18,4)")) \
        .withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))
    from shelfwise.operators.forecast import forecast_backtest

    out = forecast_backtest(silver).orderBy("year", "month").collect()
    assert [(r.year, r.month) for r in out] == [(2023, m) for m in range(7, 13)]
    # Full months scale by days in month, which the month effects absorb exactly except in leap years.
    assert all(r.abs_pct_error < 1.0 for r in out)


def test_writing_script_labels(spark):
    """Made-up texts in several scripts."""
    from shelfwise.functions.text import writing_script

    rows = [("销售趋势如何？",), ("売上の傾向は？",), ("매출 추세",), ("Как продажи?",), ("¿Cómo van las ventas?",),
            ("2024?",), (None,)]
    got = [r.s for r in spark.createDataFrame(rows, "t string").select(writing_script("t").alias("s")).collect()]
    assert got == ["Han", "Japanese", "Hangul", "Cyrillic", "Latin", "Other", None]


def test_intent_model_review_scores_every_reviewed_question_once(spark):
    from shelfwise.operators.questions import intent_rule_review

    questions = read_questions(spark, dataset("sf0.01"))
    review = intent_model.intent_model_review(questions).collect()
    reviewed = intent_model.labelled_questions(questions).count()
    assert sum(r.n_questions for r in review) == reviewed
    confusion = intent_rule_review(questions).collect()
    assert sum(r.rule_correct for r in review) == sum(
        r.n_questions for r in confusion if r.reviewed_intent == r.rule_intent)
    for r in review:
        assert 0 <= r.rule_correct <= r.n_questions and 0 <= r.model_correct <= r.n_questions
    model_accuracy = sum(r.model_correct for r in review) / reviewed
    assert model_accuracy > 0.7


def test_intent_quality_by_language_covers_every_reviewed_question(spark):
    questions = spark.createDataFrame(
        [(k, None, None, "cli", ["sales trend up ", "Will promotions help"][k % 2] + str(k // 4), ["TREND_ANALYSIS", "PROMO_ANALYSIS"][k % 2]) for k in range(80)],
        "question_id long, asked_at timestamp_ntz, asked_by string, channel string, question string, reviewed_intent string")
    codes = [" en-US", "EN", "de_AT ", "", None]  # made up, with the variants that people type
    languages = spark.createDataFrame([(k, codes[k % 5]) for k in range(79)], "question_id long, language string")
    got = {r["language"]: r for r in intent_model.intent_quality_by_language(questions, languages).collect()}
    assert {k: r["n_questions"] for k, r in got.items()} == {"en": 32, "de": 16, None: 32}
    assert all(r["model_accuracy"] == 1.0 for r in got.values())
