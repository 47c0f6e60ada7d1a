"""Keyword rules that label a business question with an intent.

A question is lower-cased with Unicode's default mapping and the first rule
with any keyword occurring as a substring gives the intent; otherwise it is
UNKNOWN.  The rules are data, so callers can pass their own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_HIKE = "PRICE_HIKE"
PROMO_ANALYSIS = "PROMO_ANALYSIS"
TREND_ANALYSIS = "TREND_ANALYSIS"
DEFINITION = "DEFINITION"
UNKNOWN = "UNKNOWN"

IntentRules = tuple[tuple[str, tuple[str, ...]], ...]

# The assistant's rules, in priority order: intent and its keywords.
FULL_RULES: IntentRules = (
    (PRICE_HIKE, ("price hike", "increase price", "price increase", "raise price")),
    (PROMO_ANALYSIS, ("promo", "promotion", "discount")),
    (TREND_ANALYSIS, ("trend", "performance", "sales", "growth")),
    (DEFINITION, ("what is", "define")),
)

# The prompt loop's shorter rules, in priority order; no DEFINITION intent.
BASIC_RULES: IntentRules = (
    (PRICE_HIKE, ("price hike", "increase price", "price increase")),
    (PROMO_ANALYSIS, ("promo", "promotion")),
    (TREND_ANALYSIS, ("trend", "performance", "sales")),
)


def intent_of(question: str | Column, rules: IntentRules = FULL_RULES) -> Column:
    """An ordered CASE over substring tests; null or unmatched text is UNKNOWN."""
    text = F.lower(F.col(question) if isinstance(question, str) else question)
    expr = None
    for intent, keywords in rules:
        hit = reduce(or_, [text.contains(k) for k in keywords])
        expr = F.when(hit, F.lit(intent)) if expr is None else expr.when(hit, F.lit(intent))
    return F.lit(UNKNOWN) if expr is None else expr.otherwise(F.lit(UNKNOWN))
