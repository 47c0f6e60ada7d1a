"""Answers for the regions, categories and price rise that a question names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.intents import PRICE_HIKE, PROMO_ANALYSIS, TREND_ANALYSIS, intent_of
from shelfwise.functions.numbers import NOT_ENOUGH_DATA, pct_change, ratio
from shelfwise.functions.text import canonical_value
from shelfwise.operators.insights import HELP_TEXT
from shelfwise.session import checkpoint_root

_LETTER_OR_DIGIT = "[\\p{L}\\p{Nd}]"
_BETWEEN_WORDS = "[^\\p{L}\\p{Nd}]+"


def monthly_cells(silver: DataFrame) -> DataFrame:
    """Silver per month, region and category, both in canonical form, with all sums that answers need."""
    on = F.col("is_promo")
    return silver.groupBy("year", "month", canonical_value("region").alias("region"), canonical_value("category").alias("category")).agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"), F.count("*").alias("n"), F.count_if(on).alias("n_promo"),
        F.sum("units_sold").alias("units"), F.coalesce(F.sum(F.when(on, F.col("units_sold"))), F.lit(0)).alias("promo_units"),
        F.sum(F.col("price") * F.col("units_sold")).cast("decimal(38,4)").alias("shelf_value"))


def _holds(text: Column, value: Column) -> Column:
    """Whether ``value`` occurs in ``text`` with no letter or digit beside it."""
    quoted = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.regexp_like(text, F.concat(F.lit(f"(?<!{_LETTER_OR_DIGIT})"), quoted, F.lit(f"(?!{_LETTER_OR_DIGIT})")))


def named_values(questions: DataFrame, cells: DataFrame) -> DataFrame:
    """``question_id, regions, categories`` of the questions (``question_id, text``) that name any value of ``cells``.

    A value can only occur where its first word does, so values and questions are
    joined on that word and then compared as a whole.
    """
    first_word = F.coalesce(F.get(F.array_remove(F.split("value", _BETWEEN_WORDS), ""), F.lit(0)), F.lit(""))
    values = (cells.select(F.explode(F.array(
        F.struct(F.lit("region").alias("kind"), F.col("region").alias("value")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")))).alias("v"))
        .select("v.*").where("value <> ''").distinct().withColumn("word", first_word))
    words = questions.select("question_id", F.explode(F.array_distinct(F.array_append(F.split("text", _BETWEEN_WORDS), F.lit("")))).alias("word"))
    likely = words.join(values, "word").groupBy("question_id").agg(F.collect_set(F.struct("kind", "value")).alias("likely"))
    held = F.filter("likely", lambda v: _holds(F.col("text"), v["value"]))
    of = lambda kind: F.array_sort(F.transform(F.filter("held", lambda v: v["kind"] == kind), lambda v: v["value"]))
    return (questions.join(likely, "question_id").withColumn("held", held)
            .select("question_id", of("region").alias("regions"), of("category").alias("categories")))


def scope_figures(scopes: DataFrame, cells: DataFrame) -> DataFrame:
    """Growth, promotion uplift and mean value at shelf price for each of the ``scopes`` (``regions, categories``).

    A cell counts under its own region or under all of them, and likewise for
    categories; an empty list stands for all.  Scopes then find their cells by equality.
    """
    any_of = lambda c: F.explode(F.array(F.array().cast("array<string>"), F.array(F.col(c))))
    keyed = cells.withColumn("r", any_of("region")).withColumn("c", any_of("category"))
    parts = lambda names: F.explode(F.when(F.size(names) == 0, F.array(F.array().cast("array<string>"))).otherwise(F.transform(names, lambda x: F.array(x))))
    wanted = scopes.distinct().withColumn("r", parts("regions")).withColumn("c", parts("categories"))
    sums = ("revenue", "n", "n_promo", "units", "promo_units", "shelf_value")
    months = wanted.join(keyed, ["r", "c"]).groupBy("regions", "categories", "year", "month").agg(*[F.sum(s).alias(s) for s in sums])
    period = F.col("year") * 100 + F.col("month")
    one = months.groupBy("regions", "categories").agg(
        F.min_by("revenue", period).alias("first"), F.max_by("revenue", period).alias("last"), *[F.sum(s).alias(s) for s in sums[1:]])
    return one.select(
        "regions", "categories", pct_change(F.col("last"), F.col("first")).alias("growth"),
        pct_change(ratio(F.col("promo_units"), F.col("n_promo")), ratio(F.col("units") - F.col("promo_units"), F.col("n") - F.col("n_promo"))).alias("uplift"),
        ratio(F.col("shelf_value"), F.col("n")).alias("mean_value"))


def answer_scoped_questions(questions: DataFrame, silver: DataFrame) -> DataFrame:
    """Each question once, with its intent, the regions and categories it names, and the figure for them.

    The figure is the sales growth, the promotion uplift in units, or the mean projected
    revenue after the price rise that the question states (10 % if none) and a 5 %
    drop in demand; null for other questions and without sales in the scope.
    Case and extra spaces don't change the scope.
    """
    checkpoint_root(silver.sparkSession)
    cells = monthly_cells(silver).checkpoint()
    rise = F.coalesce(F.nullif(F.regexp_extract("question", "([0-9]+(?:\\.[0-9]+)?)%", 1), F.lit("")).cast("double"), F.lit(10.0))
    asked = questions.dropDuplicates(["question_id"]).select(
        "question_id", intent_of("question").alias("intent"), canonical_value("question").alias("text"), rise.alias("rise"))
    none = F.array().cast("array<string>")
    scoped = asked.join(named_values(asked.select("question_id", "text"), cells), "question_id", "left").select(
        "question_id", "intent", "rise", F.coalesce("regions", none).alias("regions"), F.coalesce("categories", none).alias("categories")).checkpoint()
    figures = scope_figures(scoped.select("regions", "categories"), cells)
    intent = F.col("intent")
    figure = (F.when(intent == TREND_ANALYSIS, F.col("growth")).when(intent == PROMO_ANALYSIS, F.col("uplift"))
              .when(intent == PRICE_HIKE, F.col("mean_value") * (1 + F.col("rise") / 100) * 0.95))
    listed = lambda names, everything: F.when(F.size(names) == 0, everything).otherwise(F.array_join(names, ", "))
    place = F.concat(listed("regions", F.lit("all regions")), F.lit(" and "), listed("categories", F.lit("all categories")))
    answer = (F.when(~intent.isin(TREND_ANALYSIS, PROMO_ANALYSIS, PRICE_HIKE), F.lit(HELP_TEXT))
              .when(F.col("figure").isNull(), F.lit(NOT_ENOUGH_DATA))
              .when(intent == TREND_ANALYSIS, F.format_string("Revenue in %s changed by %.1f%% from the first to the last month.", place, F.col("figure")))
              .when(intent == PROMO_ANALYSIS, F.format_string("Promotions in %s change the average units sold by %.1f%%.", place, F.col("figure")))
              .otherwise(F.format_string("A price increase of %s%% in %s with a 5%% demand drop gives an average simulated revenue of %.2f.",
                                         F.col("rise").cast("string"), place, F.col("figure"))))
    return scoped.join(figures, ["regions", "categories"], "left").withColumn("figure", figure).select(
        "question_id", "intent", "regions", "categories", "figure", answer.alias("answer"))
