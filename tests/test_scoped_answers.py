"""Scoped answers against a plain reading of made-up questions and sales."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shelfwise.operators.scoped_answers import answer_scoped_questions
from shelfwise.operators.silver import to_silver
from shelfwise.sources.tables import read_pos_sales, read_questions
from tests.helpers import dataset

MADE_UP = [
    (1, "sales trend in NORTH  and south?"), (1, "sales trend in NORTH  and south?"), (2, "promo for snacks in the northeast"), (3, "Raise price by 12.5% in east"),
    (4, "price hike"), (5, "growth of\tHousehold and snacks"), (6, None), (7, "what is north?"), (8, "discount west beverages"), (9, ""), (10, "sales in north, north. 5% of it"),
]


def _canonical(x):
    return None if x is None else re.sub("[ \t\r\n ]+", " ", x).strip(" ").lower()


def _expected(question, intent, rows, values):
    text = _canonical(question) or ""
    found = [sorted(v for v in own if re.search(rf"(?<![^\W_]){re.escape(v)}(?![^\W_])", text)) for own in values]
    scope = [r for r in rows if (not found[0] or r["region"] in found[0]) and (not found[1] or r["category"] in found[1])]
    figure, mean = None, lambda x: sum(x) / len(x) if x else None
    if intent == "TREND_ANALYSIS" and scope:
        months = {}
        for r in scope:
            months[r["year"], r["month"]] = months.get((r["year"], r["month"]), 0) + r["revenue"]
        first, last = months[min(months)], months[max(months)]
        figure = float((last - first) / first * 100) if first else None
    if intent == "PROMO_ANALYSIS":
        on, off = (mean([r["units_sold"] for r in scope if r["is_promo"] is k]) for k in (True, False))
        figure = (on - off) / off * 100 if on is not None and off else None
    if intent == "PRICE_HIKE" and scope:
        rise = re.search(r"([0-9]+(?:\.[0-9]+)?)%", question)
        figure = float(mean([r["price"] * r["units_sold"] for r in scope])) * (1 + float(rise[1] if rise else 10) / 100) * 0.95
    return found[0], found[1], figure


def test_scoped_answers_match_a_plain_reading(spark):
    silver = to_silver(read_pos_sales(spark, dataset("odd")))
    asked = read_questions(spark, dataset("odd")).select((F.col("question_id") + 1000).alias("question_id"), "question").union(
        spark.createDataFrame(MADE_UP, "question_id long, question string"))
    rows = [{**r.asDict(), "region": _canonical(r["region"]), "category": _canonical(r["category"])} for r in silver.collect()]
    values = [sorted({r[c] for r in rows if r[c]}) for c in ("region", "category")]
    texts = {r["question_id"]: r["question"] for r in asked.collect()}
    got = answer_scoped_questions(asked, silver).collect()
    assert sorted(r["question_id"] for r in got) == sorted(texts)
    for r in got:
        regions, categories, figure = _expected(texts[r["question_id"]], r["intent"], rows, values)
        assert (r["regions"], r["categories"]) == (regions, categories), texts[r["question_id"]]
        assert (r["figure"] is None) == (figure is None) and (figure is None or abs(r["figure"] - figure) <= 1e-6 * max(1, abs(figure)))
        assert r["answer"]
    by_id = {r["question_id"]: r for r in got}
    assert by_id[1]["regions"] == ["north", "south"] and by_id[2]["regions"] == []
