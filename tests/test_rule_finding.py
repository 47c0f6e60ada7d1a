"""Column dependencies and missing keywords, compared with trying everything."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from shelfwise.operators.missing_keywords import missing_intent_keywords
from shelfwise.schema import BUSINESS_COLUMNS, QUESTIONS_SCHEMA


def all_dependencies(rows, per_hundred):
    """Count every set of up to three columns."""
    held = {}
    for size in range(4):
        for own in combinations(sorted(BUSINESS_COLUMNS), size):
            for other in set(BUSINESS_COLUMNS) - set(own):
                if any(d == other and set(part) <= set(own) for part, d in held):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[c] for c in own)][r[other]] += 1
                left = len(rows) - sum(max(g.values()) for g in groups.values())
                if 100 * left <= per_hundred * len(rows):
                    held[own, other] = left
    return {(",".join(own), other, n) for (own, other), n in held.items()}


@pytest.mark.parametrize("key_length", [4, 64])
def test_keywords_match_inside_words_and_count_a_question_once(spark, key_length):
    # Questions made up for this test.
    asked = [("Is a REBATE a rebate?", "PROMO_ANALYSIS"), ("rebates  now", "PROMO_ANALYSIS"), ("is a  rebate ok", "UNKNOWN"),
             ("sales rebate", "TREND_ANALYSIS"), ("promo rebate", "TREND_ANALYSIS"), (None, "DEFINITION"), (" ", "DEFINITION"), ("x" * 300, "DEFINITION")]
    rows = [(i, None, None, "web", text, intent) for i, (text, intent) in enumerate(asked)]
    found = missing_intent_keywords(spark.createDataFrame(rows + rows[:2], QUESTIONS_SCHEMA), key_length=key_length)
    found = {(r["phrase"], r["intent"]): (r["n_fixed"], r["n_broken"]) for r in found.collect()}
    assert found == {
        ("a rebate?", "PROMO_ANALYSIS"): (1, 0), ("rebate?", "PROMO_ANALYSIS"): (1, 0), ("rebate a", "PROMO_ANALYSIS"): (1, 0), ("a rebate a", "PROMO_ANALYSIS"): (1, 0),
        ("a rebate", "PROMO_ANALYSIS"): (1, 0), ("is a rebate", "PROMO_ANALYSIS"): (1, 0), ("rebate a rebate?", "PROMO_ANALYSIS"): (1, 0), ("rebates", "PROMO_ANALYSIS"): (1, 0),
        ("now", "PROMO_ANALYSIS"): (1, 0), ("x" * 300, "DEFINITION"): (1, 0)}
