"""Phrases that would bring the keyword rules closer to the reviewers' intents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.intents import FULL_RULES, IntentRules, intent_of
from shelfwise.functions.text import EDGE_SPACE
from shelfwise.session import spread

WORD = f"[^{EDGE_SPACE}]+"


def phrases_of(texts: DataFrame, words: int = 3) -> DataFrame:
    """``phrase``: the runs of one to ``words`` successive words of ``text``, joined by single spaces."""
    placed = texts.select(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")).select("words", F.posexplode("words").alias("at", "word"))
    runs = [F.array_join(F.slice("words", F.col("at") + 1, F.lit(k)), " ") for k in range(1, words + 1)]
    return placed.select(F.explode(F.array(runs)).alias("phrase")).distinct()


def _first_at(part: str) -> Column:
    """Whether a part of ``text`` that begins at ``i`` doesn't occur earlier, so that each text counts it once."""
    return F.instr("text", F.col(part)) == F.col("i")


def missing_intent_keywords(questions: DataFrame, rules: IntentRules = FULL_RULES, key_length: int = 64) -> DataFrame:
    """``phrase, intent, n_fixed, n_broken`` of phrases that fix more reviewed questions than they break.

    Phrases are one to three words of a reviewed question.  As a keyword, a phrase relabels each question that holds it
    anywhere, unless an earlier rule already decided.  Null questions have no phrases and are never relabelled.

    Phrases are never compared with all questions.  Each question that could change gives the parts of its text
    that look like a phrase, and equal parts are added up with the phrases themselves.  Phrases longer than
    ``key_length`` characters are looked up by their beginning instead, so the parts of a text grow only with its length.
    """
    intents = [intent for intent, _ in rules]
    rank = lambda c: F.coalesce(F.array_position(F.lit(intents), F.col(c)), F.lit(0)).cast("int")
    reviewed = questions.where("reviewed_intent is not null and question is not null").dropDuplicates(["question_id"])
    texts = (reviewed.select(F.lower("question").alias("text"), intent_of("question", rules).alias("label"), "reviewed_intent")
             .groupBy("text", "label", "reviewed_intent").agg(F.count("*").alias("n"))
             .withColumns({"old": rank("label"), "wanted": rank("reviewed_intent")}))
    phrases = phrases_of(texts)
    # A phrase changes a label only to an intent whose rule comes earlier; 0 stands for no rule, which comes last.
    counts = {}
    for k in range(1, len(intents) + 1):
        earlier = (F.col("old") == 0) | (F.col("old") > k)
        counts[f"fixed_{k}"] = F.when(earlier & (F.col("wanted") == k), F.col("n")).otherwise(0)
        counts[f"broken_{k}"] = F.when(earlier & (F.col("label") == F.col("reviewed_intent")), F.col("n")).otherwise(0)
    changes = texts.select("text", *(c.alias(name) for name, c in counts.items())).where(" + ".join(counts) + " > 0")
    begins = (spread(changes).withColumn("i", F.explode(F.sequence(F.lit(1), F.length("text"))))
              .withColumn("begin", F.substring("text", F.col("i"), F.lit(key_length))))
    like_phrase = F.regexp_extract("begin", f"^{WORD}(?: {WORD}){{0,2}}", 0)
    parts = (begins.withColumn("whole", like_phrase).where("whole <> ''")
             .withColumn("phrase", F.explode(F.transform(F.sequence(F.lit(1), F.length("whole")), lambda k: F.substring("whole", F.lit(1), k))))
             .where(~F.endswith("phrase", F.lit(" ")) & _first_at("phrase")))
    short = F.length("phrase") <= key_length
    own = phrases.where(short).select("phrase", *(F.lit(0).cast("long").alias(name) for name in counts), F.lit(True).alias("asked"))
    added = parts.select("phrase", *counts, F.lit(False).alias("asked")).union(own)
    totals = [F.sum(name).alias(name) for name in counts]
    found = added.groupBy("phrase").agg(*totals, F.max("asked").alias("asked")).where("asked").drop("asked")
    long = phrases.where(~short).withColumn("begin", F.substring("phrase", 1, key_length))
    # Only a hash of the text goes with its beginnings, of which there is one per character.  Equal hashes of other texts do
    # no harm, as each text is searched for the phrase itself.  Spark's size estimate misses the explode, so it must not broadcast.
    like_long = begins.where(F.length("begin") == key_length).where(F.rtrim("begin") == like_phrase)
    maybe = like_long.select(F.xxhash64("text").alias("key"), "begin").join(long.hint("merge"), "begin").select("key", "phrase").distinct()
    hits = changes.withColumn("key", F.xxhash64("text")).join(maybe.hint("merge"), "key").where(F.contains("text", "phrase"))
    found = found.union(hits.groupBy("phrase").agg(*totals))
    per_intent = F.array([F.struct(F.lit(intent).alias("intent"), F.col(f"fixed_{k}").alias("n_fixed"), F.col(f"broken_{k}").alias("n_broken"))
                          for k, intent in enumerate(intents, 1)])
    return found.select("phrase", F.inline(per_intent)).where("n_fixed > n_broken")


# DuckDB reference that compares every phrase with every question.  ``classified`` holds each question's present intent.
MISSING_INTENT_KEYWORDS_SQL = """
WITH q AS (
  SELECT lower(question) AS text, reviewed_intent AS wanted, intent AS label,
         coalesce(list_position(['PRICE_HIKE', 'PROMO_ANALYSIS', 'TREND_ANALYSIS', 'DEFINITION'], intent), 5) AS place
  FROM (SELECT DISTINCT question_id, question, reviewed_intent FROM biz_questions) JOIN classified USING (question_id)
  WHERE reviewed_intent IS NOT NULL AND question IS NOT NULL)
, w AS (SELECT [x FOR x IN regexp_split_to_array(text, '[ \\t\\r\\n\\x{00A0}]+') IF x <> ''] AS words FROM (SELECT DISTINCT text FROM q))
, p AS (
  SELECT DISTINCT array_to_string(words[i : i + k - 1], ' ') AS phrase
  FROM (SELECT words, unnest(range(1, len(words) + 1)) AS i FROM w), (SELECT unnest([1, 2, 3]) AS k) WHERE i + k - 1 <= len(words))
, intents AS (SELECT unnest(['PRICE_HIKE', 'PROMO_ANALYSIS', 'TREND_ANALYSIS', 'DEFINITION']) AS intent, unnest([1, 2, 3, 4]) AS own)
SELECT phrase, intent, count(*) FILTER (wanted = intent) AS n_fixed, count(*) FILTER (wanted = label) AS n_broken
FROM p JOIN q ON contains(text, phrase) JOIN intents ON own < place
GROUP BY ALL HAVING n_fixed > n_broken
"""
