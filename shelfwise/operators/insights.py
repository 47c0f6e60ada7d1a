"""One-sentence answers to business questions, and question answering over tables.

The assistant knows three insights: the sales trend, the promotion uplift and
a price-hike projection.  All three come from one aggregate of Silver (per
month, then a single row), so a whole table of questions costs one scan of
Silver however many questions there are, and the questions are never
shuffled: the three insight rows are broadcast to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.intents import (
    BASIC_RULES,
    FULL_RULES,
    PRICE_HIKE,
    PROMO_ANALYSIS,
    TREND_ANALYSIS,
    IntentRules,
    intent_of,
)
from shelfwise.functions.numbers import fixed_decimal, pct_change, ratio, sentence

# Answer to questions the assistant cannot route, in its two wordings.
HELP_TEXT = (
    "I can help with sales trends, promotion impact, and price hike simulations. "
    "Please ask a related business question."
)
HELP_TEXT_BASIC = (
    "I can help with sales trends, promotion impact, and price hike simulations. "
    "Please ask a related question."
)

# Sentence templates, printf style (%% is a literal percent sign).
TREND_TEMPLATE = (
    "Sales show a %s trend, growing by %.1f%% over the observed period. "
    "This indicates overall business performance is improving."
)
TREND_TEMPLATE_BASIC = (
    "Sales have grown from %s to %s over the period, representing a growth of %.1f%%. "
    "This indicates an overall %s trend."
)
PROMO_TEMPLATE = (
    "Promotions increase average units sold by approximately %.1f%%, demonstrating that "
    "promotional campaigns are effective in driving higher demand."
)
PROMO_TEMPLATE_BASIC = (
    "Promotions increase average units sold by approximately %.1f%%. "
    "This shows that promotional campaigns are effective in driving demand."
)
PRICE_TEMPLATE = (
    "A simulated {h}%% price increase with a {d}%% demand drop results in an average "
    "simulated revenue of %.2f. This suggests that moderate price hikes may still improve "
    "overall revenue."
)
PRICE_TEMPLATE_BASIC = (
    "A simulated 10%% price increase with a 5%% demand drop results in an average simulated "
    "revenue of %.2f. This suggests that moderate price hikes may still improve revenue."
)


def insight_metrics(silver: DataFrame, hike_pct: int = 10, demand_drop_pct: int = 5) -> DataFrame:
    """One row with every figure the three insights need, from one scan of Silver.

    Silver is reduced to one row per month (with promotion and shelf-value
    sums) and then to a single row: first and last month revenue with growth
    and direction, mean units on and off promotion with the uplift, and the
    mean projected revenue of a price hike.
    """
    on, off = F.col("is_promo"), ~F.col("is_promo")
    months = silver.groupBy("year", "month").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.sum(F.when(on, F.col("units_sold"))).alias("promo_units"),
        F.count_if(on).alias("promo_rows"),
        F.sum(F.when(off, F.col("units_sold"))).alias("other_units"),
        F.count_if(off).alias("other_rows"),
        F.sum(F.col("price") * F.col("units_sold")).alias("shelf_value"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    key = F.col("year") * 100 + F.col("month")
    factor = (1 + hike_pct / 100) * (1 - demand_drop_pct / 100)
    one = months.agg(
        F.min_by("revenue", key).alias("first_revenue"),
        F.max_by("revenue", key).alias("last_revenue"),
        ratio(F.sum("promo_units"), F.sum("promo_rows")).alias("promo_avg_units"),
        ratio(F.sum("other_units"), F.sum("other_rows")).alias("non_promo_avg_units"),
        (ratio(F.sum("shelf_value"), F.sum("n_rows")) * F.lit(factor)).alias("avg_sim_revenue"),
    )
    growth = pct_change(F.col("last_revenue"), F.col("first_revenue"))
    return one.withColumn("growth_pct", growth).withColumn(
        "direction",
        F.when(F.col("growth_pct") > 0, "positive").when(F.col("growth_pct").isNotNull(), "negative"),
    ).withColumn("uplift_pct", pct_change(F.col("promo_avg_units"), F.col("non_promo_avg_units")))


def trend_insight(growth: DataFrame) -> DataFrame:
    """The trend answer from a sales_growth row."""
    return growth.select(
        F.lit(TREND_ANALYSIS).alias("intent"),
        sentence(TREND_TEMPLATE, F.col("direction"), F.col("growth_pct")).alias("answer"),
        "growth_pct",
        "direction",
    )


def trend_insight_basic(growth: DataFrame) -> DataFrame:
    """The prompt loop's trend answer with both end-month revenues."""
    return growth.select(
        F.lit(TREND_ANALYSIS).alias("intent"),
        sentence(TREND_TEMPLATE_BASIC, fixed_decimal("first_revenue", 2),
                 fixed_decimal("last_revenue", 2), F.col("growth_pct"),
                 F.col("direction")).alias("answer"),
        "first_revenue",
        "last_revenue",
        "growth_pct",
    )


def promo_insight(uplift: DataFrame, basic: bool = False) -> DataFrame:
    """The promotion answer from a promo_uplift row."""
    template = PROMO_TEMPLATE_BASIC if basic else PROMO_TEMPLATE
    return uplift.select(
        F.lit(PROMO_ANALYSIS).alias("intent"),
        sentence(template, F.col("uplift_pct")).alias("answer"),
        "uplift_pct",
    )


def price_insight(avg_sim: DataFrame, hike_pct: int = 10, demand_drop_pct: int = 5) -> DataFrame:
    """The price-hike answer from a price_hike_revenue row."""
    template = PRICE_TEMPLATE.format(h=int(hike_pct), d=int(demand_drop_pct))
    return avg_sim.select(
        F.lit(PRICE_HIKE).alias("intent"),
        sentence(template, F.col("avg_sim_revenue")).alias("answer"),
        "avg_sim_revenue",
    )


def price_insight_basic(avg_sim: DataFrame) -> DataFrame:
    """The prompt loop's price answer, always at a 10% rise and a 5% demand drop."""
    return avg_sim.select(
        F.lit(PRICE_HIKE).alias("intent"),
        sentence(PRICE_TEMPLATE_BASIC, F.col("avg_sim_revenue")).alias("answer"),
        "avg_sim_revenue",
    )


def assistant_insights(silver: DataFrame, basic: bool = False) -> DataFrame:
    """The three insight answers as ``(intent, answer)`` rows, from one Silver aggregate.

    The answers are built on the single metrics row and exploded into rows,
    so the plan scans Silver once.
    """
    if basic:
        trend = sentence(TREND_TEMPLATE_BASIC, fixed_decimal("first_revenue", 2),
                         fixed_decimal("last_revenue", 2), F.col("growth_pct"), F.col("direction"))
        promo = sentence(PROMO_TEMPLATE_BASIC, F.col("uplift_pct"))
        price = sentence(PRICE_TEMPLATE_BASIC, F.col("avg_sim_revenue"))
    else:
        trend = sentence(TREND_TEMPLATE, F.col("direction"), F.col("growth_pct"))
        promo = sentence(PROMO_TEMPLATE, F.col("uplift_pct"))
        price = sentence(PRICE_TEMPLATE.format(h=10, d=5), F.col("avg_sim_revenue"))
    rows = F.array(
        F.struct(F.lit(TREND_ANALYSIS).alias("intent"), trend.alias("answer")),
        F.struct(F.lit(PROMO_ANALYSIS).alias("intent"), promo.alias("answer")),
        F.struct(F.lit(PRICE_HIKE).alias("intent"), price.alias("answer")),
    )
    return insight_metrics(silver).select(F.inline(rows))


def classify_questions(questions: DataFrame, rules: IntentRules = FULL_RULES) -> DataFrame:
    """Every question with its keyword intent; repeats kept, no shuffle."""
    return questions.select("question_id", "question", intent_of("question", rules).alias("intent"))


def answer_questions(questions: DataFrame, silver: DataFrame, basic: bool = False) -> DataFrame:
    """Label every question and attach its insight answer or the help text.

    The insight side has one row per intent by construction, so broadcasting
    it is bounded; the question table keeps its partitioning.
    """
    rules = BASIC_RULES if basic else FULL_RULES
    help_text = HELP_TEXT_BASIC if basic else HELP_TEXT
    labelled = classify_questions(questions, rules)
    insights = assistant_insights(silver, basic=basic)
    return labelled.join(F.broadcast(insights), "intent", "left").select(
        "question_id", "question", "intent", F.coalesce("answer", F.lit(help_text)).alias("answer")
    )


# DuckDB reference for the full keyword rules over the ``biz_questions`` view.
# Dotted capital I lower-cases to "i" plus a combining dot under Unicode's
# default mapping; it is spelled out because DuckDB maps it to a bare "i".
CLASSIFY_INTENT_SQL = """
WITH q AS (SELECT question_id, question,
                  lower(replace(question, chr(304), 'i' || chr(775))) AS t FROM biz_questions)
SELECT question_id, question,
       CASE WHEN t LIKE '%price hike%' OR t LIKE '%increase price%' OR t LIKE '%price increase%'
                 OR t LIKE '%raise price%' THEN 'PRICE_HIKE'
            WHEN t LIKE '%promo%' OR t LIKE '%promotion%' OR t LIKE '%discount%' THEN 'PROMO_ANALYSIS'
            WHEN t LIKE '%trend%' OR t LIKE '%performance%' OR t LIKE '%sales%' OR t LIKE '%growth%'
                 THEN 'TREND_ANALYSIS'
            WHEN t LIKE '%what is%' OR t LIKE '%define%' THEN 'DEFINITION'
            ELSE 'UNKNOWN' END AS intent
FROM q
"""

CLASSIFY_INTENT_BASIC_SQL = """
WITH q AS (SELECT question_id, question,
                  lower(replace(question, chr(304), 'i' || chr(775))) AS t FROM biz_questions)
SELECT question_id, question,
       CASE WHEN t LIKE '%price hike%' OR t LIKE '%increase price%' OR t LIKE '%price increase%'
                 THEN 'PRICE_HIKE'
            WHEN t LIKE '%promo%' OR t LIKE '%promotion%' THEN 'PROMO_ANALYSIS'
            WHEN t LIKE '%trend%' OR t LIKE '%performance%' OR t LIKE '%sales%' THEN 'TREND_ANALYSIS'
            ELSE 'UNKNOWN' END AS intent
FROM q
"""
