"""Operators on a ten-row sales table with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.functions.intents import BASIC_RULES, FULL_RULES
from shelfwise.operators import gold, insights, trends
from shelfwise.operators.silver import rejected_rows, to_silver
from shelfwise.schema import POS_SALES_SCHEMA


def _row(rid, day, store, sku, region, cat, size, units, price, revenue, promo, holiday):
    d = dt.date.fromisoformat(day) if day else None
    return (rid, d, store, sku, region, cat, size, units,
            None if price is None else Decimal(price), None if revenue is None else Decimal(revenue),
            promo, holiday, "f.csv", dt.datetime(2024, 6, 1))


# Ten made-up sales rows: seven valid, then a null date, a negative unit count and a null revenue.
ROWS = [
    _row(1, "2023-01-01", 1, 10, "North", "Snacks", "small", 10, "2.00", "20.00", 0, 1),
    _row(2, "2023-01-20", 2, 11, "South", "Drinks", "large", 20, "5.00", "80.00", 1, 0),
    _row(3, "2023-02-10", 1, 11, "North", "Drinks", "small", 8, "5.00", "40.00", None, 0),
    _row(4, "2023-02-11", 2, 10, "South", "Snacks", "large", 0, "2.00", "0.00", 0, 0),
    _row(5, "2024-01-05", 1, 10, "North", "Snacks", "small", 30, "2.00", "60.00", 0, 0),
    _row(6, "2024-01-06", 2, 11, " South\t", "Drinks", "large", 100, "5.00", "400.00", 1, 0),
    _row(7, "2024-02-01", 1, 11, "North", "Drinks", "small", 60, "5.00", "240.00", 1, 0),
    _row(8, None, 1, 10, "North", "Snacks", "small", 5, "2.00", "10.00", 0, 0),
    _row(9, "2024-02-02", 2, 10, "South", "Snacks", "large", -3, "2.00", "-6.00", 0, 0),
    _row(10, "2024-02-03", 2, 11, "South", "Drinks", "large", 4, "5.00", None, 0, 0),
]


@pytest.fixture()
def silver(spark):
    return to_silver(spark.createDataFrame(ROWS, POS_SALES_SCHEMA))


def test_silver_rules(spark, silver):
    rows = {r["record_id"]: r for r in silver.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[3]["is_promo"] is False  # null flag is not a promotion
    assert rows[4]["revenue_per_unit"] is None  # zero units
    assert rows[6]["region"] == "South"
    reasons = {r["record_id"]: r["reason"] for r in rejected_rows(spark.createDataFrame(ROWS, POS_SALES_SCHEMA)).collect()}
    assert reasons == {8: "null_sale_date", 9: "negative_units_sold", 10: "null_revenue"}


def test_gold_and_trends(silver):
    monthly = [(r.year, r.month, r.total_revenue, r.n_days) for r in gold.gold_monthly(silver).collect()]
    assert monthly == [(2023, 1, Decimal("100.0000"), 2), (2023, 2, Decimal("40.0000"), 2),
                       (2024, 1, Decimal("460.0000"), 2), (2024, 2, Decimal("240.0000"), 1)]
    promo = {r.is_promo: r.avg_units_sold for r in gold.gold_promo(silver).collect()}
    assert promo == {True: 60.0, False: 12.0}
    uplift = trends.promo_uplift(gold.gold_promo(silver)).first()
    assert uplift.uplift_pct == pytest.approx(400.0)
    season = {r.month: r.avg_monthly_revenue for r in trends.seasonality(silver).collect()}
    assert season[1] == pytest.approx(140.0) and season[2] == pytest.approx(280 / 3)
    assert trends.mean_revenue(silver).first().avg_rev == pytest.approx(120.0)
    # 240 is exactly twice the mean, so only the 400 row is an anomaly.
    assert [r.record_id for r in trends.revenue_anomalies(silver).collect()] == [6]
    assert trends.revenue_anomalies(silver, 4.0).count() == 0
    growth = trends.sales_growth(gold.gold_monthly(silver)).first()
    assert growth.growth_pct == pytest.approx(140.0) and growth.direction == "positive"


def test_one_month_is_negative_growth(silver):
    one = silver.where("year = 2023 AND month = 1")
    growth = trends.sales_growth(gold.gold_monthly(one)).first()
    assert growth.growth_pct == 0.0 and growth.direction == "negative"


def test_empty_silver(silver):
    empty = silver.where("false")
    g = trends.sales_growth(gold.gold_monthly(empty)).first()
    assert g.growth_pct is None and g.direction is None and g.first_year is None
    assert trends.mean_revenue(empty).first().avg_rev is None
    assert trends.revenue_anomalies(empty).count() == 0
    assert insights.trend_insight(trends.sales_growth(gold.gold_monthly(empty))).first().answer == (
        "Not enough data to answer this question.")


def test_insight_wording(silver):
    growth = trends.sales_growth(gold.gold_monthly(silver))
    assert insights.trend_insight(growth).first().answer == (
        "Sales show a positive trend, growing by 140.0% over the observed period. "
        "This indicates overall business performance is improving.")
    assert insights.trend_insight_basic(growth).first().answer == (
        "Sales have grown from 100.00 to 240.00 over the period, representing a growth of 140.0%. "
        "This indicates an overall positive trend.")
    uplift = trends.promo_uplift(gold.gold_promo(silver))
    assert insights.promo_insight(uplift).first().answer.startswith(
        "Promotions increase average units sold by approximately 400.0%, demonstrating")


# Question bank: text, full-rule intent, prompt-loop intent.
BANK = [
    ("How are sales performing?", "TREND_ANALYSIS", "TREND_ANALYSIS"),
    ("Do promotions help sales?", "PROMO_ANALYSIS", "PROMO_ANALYSIS"),
    ("What happens if we increase prices?", "PRICE_HIKE", "PRICE_HIKE"),
    ("Should we raise prices by 20%?", "PRICE_HIKE", "UNKNOWN"),
    ("Does a discount lift sales?", "PROMO_ANALYSIS", "TREND_ANALYSIS"),
    ("Show growth", "TREND_ANALYSIS", "UNKNOWN"),
    ("What is a price hike?", "PRICE_HIKE", "PRICE_HIKE"),
    ("Define margin", "DEFINITION", "UNKNOWN"),
    ("PRICE INCREASE during a promo", "PRICE_HIKE", "PRICE_HIKE"),
    ("Can we increase the price?", "UNKNOWN", "UNKNOWN"),
    ("The field is undefined", "DEFINITION", "UNKNOWN"),
    ("How are we performing?", "UNKNOWN", "UNKNOWN"),
    ("Store performance", "TREND_ANALYSIS", "TREND_ANALYSIS"),
    ("What is the trend?", "TREND_ANALYSIS", "TREND_ANALYSIS"),
    ("", "UNKNOWN", "UNKNOWN"),
    (None, "UNKNOWN", "UNKNOWN"),
    ("PRİCE HIKE", "UNKNOWN", "UNKNOWN"),  # dotted capital I lower-cases to i + combining dot
    ("price\u00a0hike", "UNKNOWN", "UNKNOWN"),  # a no-break space breaks the keyword
    ("price  hike", "UNKNOWN", "UNKNOWN"),  # so does a doubled space
]


def test_question_bank(spark, silver):
    qs = spark.createDataFrame([(i, q) for i, (q, _, _) in enumerate(BANK)], "question_id bigint, question string")
    full = {r.question_id: r.intent for r in insights.classify_questions(qs, FULL_RULES).collect()}
    basic = {r.question_id: r.intent for r in insights.classify_questions(qs, BASIC_RULES).collect()}
    assert full == {i: f for i, (_, f, _) in enumerate(BANK)}
    assert basic == {i: b for i, (_, _, b) in enumerate(BANK)}
    answers = insights.answer_questions(qs, silver).collect()
    assert len(answers) == len(BANK)
    by_id = {r.question_id: r.answer for r in answers}
    assert "promo" in by_id[1].lower() and "price" in by_id[2].lower() and len(by_id[0]) > 20
    assert by_id[7] == insights.HELP_TEXT


def test_a_revenue_exactly_at_the_threshold_is_no_anomaly(spark):
    """0.2 is exactly twice the mean of 0, 0.1 and 0.2, though not as doubles."""
    from shelfwise.operators.breakdowns import group_revenue_anomalies
    from shelfwise.streaming.feed import flag_against_prior_mean

    rows = [_row(k, "2024-01-01", 1, 1, "North", "Snacks", "small", 1, "1.00", v, 0, 0) for k, v in enumerate(("0", "0.1", "0.2"))]
    silver = to_silver(spark.createDataFrame(rows, POS_SALES_SCHEMA))
    assert trends.revenue_anomalies(silver).count() == 0 and trends.revenue_anomalies(silver, 1.9).count() == 1
    assert group_revenue_anomalies(silver).count() == 0 and group_revenue_anomalies(silver, 1.9).count() == 1
    state = {"n": 3, "total": Decimal("0.3"), "last_ts": None, "n_at_last": 0, "total_at_last": 0}
    assert flag_against_prior_mean(silver, state)[0].count() == 0 and flag_against_prior_mean(silver, state, 1.9)[0].count() == 1
