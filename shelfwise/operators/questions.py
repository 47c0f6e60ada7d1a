"""What users ask the assistant: intent mix, rule review and unanswered questions.

A question_id present several times is one question submitted twice, so
questions are counted as distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.intents import DEFINITION, FULL_RULES, UNKNOWN, IntentRules, intent_of
from shelfwise.functions.numbers import ratio
from shelfwise.functions.text import normalize_question


def question_intent_mix(questions: DataFrame, rules: IntentRules = FULL_RULES) -> DataFrame:
    """Distinct questions per ask date, channel and intent."""
    return questions.groupBy(
        F.to_date("asked_at").alias("ask_date"), "channel", intent_of("question", rules).alias("intent")
    ).agg(F.count_distinct("question_id").alias("n_questions"))


def intent_rule_review(questions: DataFrame, rules: IntentRules = FULL_RULES) -> DataFrame:
    """Confusion table of reviewers' intents against the keyword rules' intents."""
    reviewed = questions.where(F.col("reviewed_intent").isNotNull()).select(
        "question_id", "reviewed_intent", intent_of("question", rules).alias("rule_intent")
    ).distinct()
    pairs = reviewed.groupBy("reviewed_intent", "rule_intent").agg(F.count(F.lit(1)).alias("n_questions"))
    per_reviewed = F.sum("n_questions").over(Window.partitionBy("reviewed_intent"))
    return pairs.withColumn("share", ratio(F.col("n_questions"), per_reviewed))


def unanswered_questions(questions: DataFrame, rules: IntentRules = FULL_RULES) -> DataFrame:
    """Questions routed to the help text, grouped by normalised text."""
    labelled = questions.withColumn("intent", intent_of("question", rules)).where(
        F.col("intent").isin(DEFINITION, UNKNOWN)
    )
    return labelled.groupBy(normalize_question("question").alias("normalized_question"), "intent").agg(
        F.count_distinct("question_id").alias("n_questions"),
        F.count_distinct("asked_by").alias("n_users"),
        F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"),
    )


# DuckDB references over ``labels`` (questions with their full-rule intent).
QUESTION_INTENT_MIX_SQL = """
SELECT CAST(q.asked_at AS DATE) AS ask_date, q.channel, l.intent, count(DISTINCT q.question_id) AS n_questions
FROM biz_questions q JOIN (SELECT DISTINCT question_id, intent FROM labels) l USING (question_id)
GROUP BY 1, 2, 3
"""

INTENT_RULE_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT q.question_id, q.reviewed_intent, l.intent AS rule_intent
           FROM biz_questions q JOIN (SELECT DISTINCT question_id, intent FROM labels) l USING (question_id)
           WHERE q.reviewed_intent IS NOT NULL),
     p AS (SELECT reviewed_intent, rule_intent, count(*) AS n_questions FROM r GROUP BY 1, 2)
SELECT *, CAST(n_questions AS DOUBLE) / sum(n_questions) OVER (PARTITION BY reviewed_intent) AS share FROM p
"""

# White space as Unicode defines it, plus the separator controls Python splits on.
_SPACE_CLASS = ("[\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
                "\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+")

UNANSWERED_QUESTIONS_SQL = f"""
WITH u AS (SELECT DISTINCT q.question_id, q.question, q.asked_by, q.asked_at, l.intent
           FROM biz_questions q JOIN (SELECT DISTINCT question_id, intent FROM labels) l USING (question_id)
           WHERE l.intent IN ('DEFINITION', 'UNKNOWN'))
SELECT trim(regexp_replace(lower(replace(question, chr(304), 'i' || chr(775))), '{_SPACE_CLASS}', ' ', 'g'))
           AS normalized_question,
       intent, count(DISTINCT question_id) AS n_questions, count(DISTINCT asked_by) AS n_users,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM u GROUP BY 1, 2
"""
