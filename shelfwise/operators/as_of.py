"""Figures as they were known at a given time, and answers built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.intents import PRICE_HIKE, PROMO_ANALYSIS, TREND_ANALYSIS, intent_of
from shelfwise.functions.numbers import pct_change, ratio, sentence
from shelfwise.operators.insights import HELP_TEXT, PRICE_TEMPLATE, PROMO_TEMPLATE, TREND_TEMPLATE
from shelfwise.session import checkpoint_root

_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def _totals(measures: dict[str, str]) -> list[Column]:
    return [_COMBINE[kind](name).alias(name) for name, kind in measures.items()]


def merge_between(facts: DataFrame, moments: DataFrame, measures: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Fewer facts that give ``totals_as_of`` the same totals at each of ``moments``.

    No moment tells apart the facts of an hour or a minute without one, so these count from its start and are
    added up per key before they are shuffled.  Which minutes of each hour have a moment is sent to all facts: the
    calendar bounds that table, about a megabyte a year, however many facts or moments there are.
    """
    hour = F.to_date("at").cast("timestamp_ntz") + F.hour("at") * F.expr("INTERVAL '1' HOUR")
    minute = F.col("hour") + F.minute("at") * F.expr("INTERVAL '1' MINUTE")
    asked = moments.groupBy(hour.alias("hour")).agg(F.collect_set(F.minute("at").cast("byte")).alias("minutes"))
    has_moment = F.array_contains("minutes", F.minute("at").cast("byte"))
    counts_from = F.when(F.col("minutes").isNull(), F.col("hour")).when(has_moment, F.col("at")).otherwise(minute)
    return (facts.withColumn("hour", hour).join(F.broadcast(asked), "hour", "left").withColumn("at", counts_from)
            .groupBy(*keys, "at").agg(*_totals(measures)))


def totals_as_of(facts: DataFrame, moments: DataFrame, measures: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """For each of ``moments``, the totals of all facts with ``at`` at or before its own, per key.

    Both tables have ``at`` and the key columns; ``measures`` says for each column of the facts whether
    its total is a sum, a minimum or a maximum (null where nothing was known).  Facts are never joined to moments:
    both are put in order of time, in three levels.  Days before, seconds of the day before and
    moments within the second each have a window whose size the calendar or the clock bounds, so neither
    a busy day nor a bulk load ends up in one long task.
    """
    checkpoint_root(facts.sparkSession)
    total = _totals(measures)
    asked = moments.select(*keys, "at").withColumn("asked", F.lit(True))
    known = facts.select(*keys, "at", *measures, F.lit(False).alias("asked"))
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    points = (known.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "at").agg(*total, F.max("asked").alias("asked"))
              .withColumns({"day": F.to_date("at"), "second": second}).checkpoint())
    seconds = points.groupBy(*keys, "day", "second").agg(*total)
    days = points.groupBy(*keys, "day").agg(*total)

    def running(rows: DataFrame, within: tuple[str, ...], order: str, last: int, suffix: str) -> DataFrame:
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        totals = [_COMBINE[kind](name).over(before).alias(name + suffix) for name, kind in measures.items()]
        return rows.select(*dict.fromkeys([*within, order]), *(["asked"] if "asked" in rows.columns else []), *totals)

    moment = running(points, (*keys, "day", "second"), "at", 0, "_0").where("asked").drop("asked")
    earlier = running(seconds, (*keys, "day"), "second", -1, "_1")
    whole_days = running(days, keys, "day", -1, "_2")

    def joined(name: str, kind: str) -> Column:
        parts = [F.col(f"{name}_{k}") for k in range(3)]
        if kind != "sum":
            return (F.least if kind == "min" else F.greatest)(*parts).alias(name)
        some = F.coalesce(*parts)
        return F.when(some.isNotNull(), sum(F.coalesce(p, F.lit(0)) for p in parts)).alias(name)

    found = moment.join(earlier, [*keys, "day", "second"]).join(whole_days, [*keys, "day"])
    return found.select(*keys, "at", *[joined(name, kind) for name, kind in measures.items()])


def answer_as_of_asked(questions: DataFrame, silver: DataFrame) -> DataFrame:
    """Every question with its answer from the Silver rows loaded by the time it was asked.

    ``n_rows_known`` counts those rows and ``figure`` is the number in the answer.  A repeated question is
    answered once.  The first and last month are those known at the time, so their revenue
    is looked up for the months that each time needs.  The sales are read once, and what no question
    tells apart is added up before anything else.
    """
    asked = questions.dropDuplicates(["question_id"]).select("question_id", F.col("asked_at").alias("at"), intent_of("question").alias("intent"))
    on, one = F.col("is_promo"), F.lit(1).cast("long")
    sales = silver.select(
        F.col("loaded_at").alias("at"), (F.col("year") * 100 + F.col("month")).alias("period"), one.alias("n"),
        F.when(on, F.col("units_sold")).alias("promo_units"), F.when(on, one).alias("promo_rows"),
        F.when(~on, F.col("units_sold")).alias("other_units"), F.when(~on, one).alias("other_rows"),
        (F.col("price") * F.col("units_sold")).alias("shelf_value"), "revenue")
    sums = dict.fromkeys(("n", "promo_units", "promo_rows", "other_units", "other_rows", "shelf_value"), "sum")
    checkpoint_root(silver.sparkSession)
    facts = merge_between(sales, asked, sums | {"revenue": "sum"}, ("period",)).checkpoint()
    known = totals_as_of(facts.withColumns({"first": F.col("period"), "last": F.col("period")}), asked,
                         sums | {"first": "min", "last": "max"}).checkpoint()

    trend_times = known.join(asked.where(F.col("intent") == TREND_ANALYSIS).select("at").distinct(), "at", "left_semi")
    months = trend_times.select("at", F.explode(F.array("first", "last")).alias("period")).where("period is not null")
    revenue = totals_as_of(facts, months, {"revenue": "sum"}, ("period",))
    of = lambda name: revenue.select("at", F.col("period").alias(name), F.col("revenue").alias(f"{name}_revenue"))
    ends = trend_times.select("at", "first", "last").join(of("first"), ["at", "first"]).join(of("last"), ["at", "last"])

    figures = known.join(ends.select("at", "first_revenue", "last_revenue"), "at", "left").select(
        "at", F.coalesce("n", F.lit(0)).alias("n_rows_known"),
        pct_change(F.col("last_revenue"), F.col("first_revenue")).alias("growth"),
        pct_change(ratio(F.col("promo_units"), F.col("promo_rows")), ratio(F.col("other_units"), F.col("other_rows"))).alias("uplift"),
        (ratio(F.col("shelf_value"), F.col("n")) * F.lit(1.1 * 0.95)).alias("hike"))
    is_a = lambda intent: F.col("intent") == intent
    growth, hike_text = F.col("growth"), PRICE_TEMPLATE.format(h=10, d=5)
    direction = F.when(growth > 0, "positive").when(growth.isNotNull(), "negative")
    return asked.join(figures, "at").select(
        "question_id", F.col("at").alias("asked_at"), "intent", "n_rows_known",
        F.when(is_a(TREND_ANALYSIS), growth).when(is_a(PROMO_ANALYSIS), F.col("uplift")).when(is_a(PRICE_HIKE), F.col("hike")).alias("figure"),
        F.when(is_a(TREND_ANALYSIS), sentence(TREND_TEMPLATE, direction, growth)).when(is_a(PROMO_ANALYSIS), sentence(PROMO_TEMPLATE, F.col("uplift")))
        .when(is_a(PRICE_HIKE), sentence(hike_text, F.col("hike"))).otherwise(F.lit(HELP_TEXT)).alias("answer"))


# DuckDB reference over ``silver`` and ``classified`` (question_id, asked_at, intent): figures from the rows loaded by each time.
ANSWER_AS_OF_ASKED_SQL = """
WITH q AS (SELECT DISTINCT question_id, asked_at, intent FROM classified)
, known AS (
  SELECT q.question_id, count(s.loaded_at) AS n, min(s.year * 100 + s.month) AS first, max(s.year * 100 + s.month) AS last,
         avg(s.units_sold) FILTER (s.is_promo) AS on_promo, avg(s.units_sold) FILTER (NOT s.is_promo) AS off_promo,
         avg(CAST(s.price * s.units_sold AS DOUBLE)) AS shelf
  FROM q LEFT JOIN silver s ON s.loaded_at <= q.asked_at GROUP BY q.question_id)
, ends AS (
  SELECT q.question_id, CAST(sum(s.revenue) FILTER (s.year * 100 + s.month = k.first) AS DOUBLE) AS first_revenue,
         CAST(sum(s.revenue) FILTER (s.year * 100 + s.month = k.last) AS DOUBLE) AS last_revenue
  FROM q JOIN known k USING (question_id) LEFT JOIN silver s ON s.loaded_at <= q.asked_at GROUP BY q.question_id)
SELECT question_id, asked_at, intent, n AS n_rows_known,
       CASE intent WHEN 'TREND_ANALYSIS' THEN (last_revenue - first_revenue) / NULLIF(first_revenue, 0) * 100
                   WHEN 'PROMO_ANALYSIS' THEN (on_promo - off_promo) / NULLIF(off_promo, 0) * 100
                   WHEN 'PRICE_HIKE' THEN shelf * 1.045 END AS figure
FROM q JOIN known USING (question_id) JOIN ends USING (question_id)
"""
