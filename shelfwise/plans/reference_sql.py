"""Reference SQL of the jobs, for DuckDB over the input tables as views.

Each operator module keeps the SQL of what it computes next to its code; this
module wraps those statements with the Silver and Gold relations they read,
so every entry is one statement over ``pos_sales``, ``biz_questions``,
``what_if_scenarios`` and ``sales_drop_lines``.  The statements serve as
independent tests of the Spark plans.
"""

from __future__ import annotations

from shelfwise.operators import (
    baskets,
    breakdowns,
    drivers,
    effects,
    gold,
    insights,
    missing_keywords,
    profiling,
    quality,
    questions,
    rankings,
    repair,
    scenarios,
    silver,
    trends,
    versions,
)


def with_relations(relations: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... SELECT * FROM (body)``."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM ({body}) AS result"


SILVER = {"silver": silver.SILVER_SQL}
MONTHLY = {**SILVER, "monthly": gold.GOLD_MONTHLY_SQL}
PROMO = {**SILVER, "promo": gold.GOLD_PROMO_SQL}

# Sentence answers, mirroring the templates of the insights module.
TREND_INSIGHT_SQL = """
SELECT 'TREND_ANALYSIS' AS intent,
       CASE WHEN growth_pct IS NULL OR direction IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('Sales show a %s trend, growing by %.1f%% over the observed period. '
                        || 'This indicates overall business performance is improving.', direction, growth_pct)
       END AS answer, growth_pct, direction
FROM growth
"""
TREND_INSIGHT_BASIC_SQL = """
SELECT 'TREND_ANALYSIS' AS intent,
       CASE WHEN growth_pct IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('Sales have grown from %.2f to %.2f over the period, representing a growth of %.1f%%. '
                        || 'This indicates an overall %s trend.',
                        CAST(first_revenue AS DOUBLE), CAST(last_revenue AS DOUBLE), growth_pct, direction)
       END AS answer, first_revenue, last_revenue, growth_pct
FROM growth
"""
PROMO_INSIGHT_SQL = """
SELECT 'PROMO_ANALYSIS' AS intent,
       CASE WHEN uplift_pct IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('Promotions increase average units sold by approximately %.1f%%, demonstrating that '
                        || 'promotional campaigns are effective in driving higher demand.', uplift_pct)
       END AS answer, uplift_pct
FROM uplift
"""
PROMO_INSIGHT_BASIC_SQL = """
SELECT 'PROMO_ANALYSIS' AS intent,
       CASE WHEN uplift_pct IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('Promotions increase average units sold by approximately %.1f%%. '
                        || 'This shows that promotional campaigns are effective in driving demand.', uplift_pct)
       END AS answer, uplift_pct
FROM uplift
"""
PRICE_INSIGHT_SQL = """
SELECT 'PRICE_HIKE' AS intent,
       CASE WHEN avg_sim_revenue IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('A simulated 10%% price increase with a 5%% demand drop results in an average '
                        || 'simulated revenue of %.2f. This suggests that moderate price hikes may still '
                        || 'improve overall revenue.', avg_sim_revenue)
       END AS answer, avg_sim_revenue
FROM hike
"""
PRICE_INSIGHT_BASIC_SQL = """
SELECT 'PRICE_HIKE' AS intent,
       CASE WHEN avg_sim_revenue IS NULL THEN 'Not enough data to answer this question.'
            ELSE printf('A simulated 10%% price increase with a 5%% demand drop results in an average '
                        || 'simulated revenue of %.2f. This suggests that moderate price hikes may still '
                        || 'improve revenue.', avg_sim_revenue)
       END AS answer, avg_sim_revenue
FROM hike
"""

PROMOTION_WHAT_IF_SQL = """
SELECT *, CASE WHEN NOT is_promo THEN CAST(price AS DOUBLE) * (1 - 10 / 100.0) ELSE CAST(price AS DOUBLE) END
              AS sim_price,
       CASE WHEN NOT is_promo THEN CAST(units_sold AS DOUBLE) * (1 + 20 / 100.0) ELSE CAST(units_sold AS DOUBLE) END
              AS sim_units,
       CASE WHEN NOT is_promo THEN CAST(price AS DOUBLE) * (1 - 10 / 100.0) ELSE CAST(price AS DOUBLE) END
       * CASE WHEN NOT is_promo THEN CAST(units_sold AS DOUBLE) * (1 + 20 / 100.0) ELSE CAST(units_sold AS DOUBLE) END
              AS sim_revenue
FROM silver
"""

RECONCILE_GOLD_TOTALS_SQL = """
WITH s AS (SELECT CAST(sum(revenue) AS DECIMAL(38,4)) AS rev, CAST(sum(units_sold) AS DECIMAL(38,4)) AS units,
                  CAST(count(*) AS DECIMAL(38,4)) AS n FROM silver),
     m AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,4)) AS rev, CAST(sum(total_units) AS DECIMAL(38,4)) AS units
           FROM monthly),
     p AS (SELECT CAST(sum(n_rows) AS DECIMAL(38,4)) AS n FROM promo),
     rc AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,4)) AS rev, CAST(sum(n_rows) AS DECIMAL(38,4)) AS n
            FROM region_category),
     c AS (SELECT 'monthly_revenue' AS check_name, coalesce(s.rev, 0) AS expected, coalesce(m.rev, 0) AS observed
           FROM s, m
           UNION ALL SELECT 'region_category_revenue', coalesce(s.rev, 0), coalesce(rc.rev, 0) FROM s, rc
           UNION ALL SELECT 'monthly_units', coalesce(s.units, 0), coalesce(m.units, 0) FROM s, m
           UNION ALL SELECT 'promo_rows', coalesce(s.n, 0), coalesce(p.n, 0) FROM s, p
           UNION ALL SELECT 'region_category_rows', coalesce(s.n, 0), coalesce(rc.n, 0) FROM s, rc)
SELECT check_name, CAST(expected AS DECIMAL(38,4)) AS expected, CAST(observed AS DECIMAL(38,4)) AS observed,
       expected = observed AS passed
FROM c
"""

GROWTH = {**MONTHLY, "growth": trends.SALES_GROWTH_SQL}
LABELS = {"labels": insights.CLASSIFY_INTENT_SQL}
UPLIFT = {**PROMO, "uplift": trends.PROMO_UPLIFT_SQL}
HIKE = {**SILVER, "hike": scenarios.PRICE_HIKE_REVENUE_SQL}


def _answers(basic: bool) -> str:
    trend = TREND_INSIGHT_BASIC_SQL if basic else TREND_INSIGHT_SQL
    promo = PROMO_INSIGHT_BASIC_SQL if basic else PROMO_INSIGHT_SQL
    price = PRICE_INSIGHT_BASIC_SQL if basic else PRICE_INSIGHT_SQL
    labels = insights.CLASSIFY_INTENT_BASIC_SQL if basic else insights.CLASSIFY_INTENT_SQL
    help_text = insights.HELP_TEXT_BASIC if basic else insights.HELP_TEXT
    rel = {**GROWTH, "uplift": trends.PROMO_UPLIFT_SQL, "promo": gold.GOLD_PROMO_SQL,
           "hike": scenarios.PRICE_HIKE_REVENUE_SQL,
           "ins": f"SELECT intent, answer FROM ({trend}) UNION ALL SELECT intent, answer FROM ({promo}) "
                  f"UNION ALL SELECT intent, answer FROM ({price})",
           "labels": labels}
    rel = {k: rel[k] for k in ("silver", "monthly", "promo", "growth", "uplift", "hike", "ins", "labels")}
    body = (f"SELECT l.question_id, l.question, l.intent, coalesce(i.answer, '{help_text}') AS answer "
            "FROM labels l LEFT JOIN ins i ON i.intent = l.intent")
    return with_relations(rel, body)


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    from shelfwise.plans import corrected_gold, current_state
    from shelfwise.streaming import feed as feed_streams

    gold_counts = with_relations(
        {**SILVER, "m": gold.GOLD_MONTHLY_SQL, "p": gold.GOLD_PROMO_SQL, "rc": gold.GOLD_REGION_CATEGORY_SQL},
        "SELECT 'cpg_sales_gold_monthly' AS table_name, count(*) AS n_rows FROM m "
        "UNION ALL SELECT 'cpg_sales_gold_promo', count(*) FROM p "
        "UNION ALL SELECT 'cpg_sales_gold_region_category', count(*) FROM rc")
    return {
        "build_silver": silver.SILVER_SQL,
        "stream_sales_to_silver": silver.SILVER_SQL,
        "stream_monthly_revenue": with_relations(SILVER, gold.GOLD_MONTHLY_SQL),
        "stream_store_daily_revenue": with_relations(SILVER, feed_streams.STREAM_STORE_DAILY_REVENUE_SQL),
        "stream_revenue_anomalies": with_relations(SILVER, feed_streams.STREAM_REVENUE_ANOMALIES_SQL),
        "stream_question_answers": "SELECT DISTINCT * FROM (" + _answers(basic=False) + ")",
        "build_gold_tables": gold_counts,
        "current_state_changes": with_relations(
            {"latest": current_state.LATEST_DELIVERIES_SQL}, current_state.CHANGED_DELIVERIES_SQL),
        "upsert_redelivered_sales": with_relations(
            {"latest": current_state.LATEST_DELIVERIES_SQL},
            silver.SILVER_TEMPLATE_SQL.format(source="latest")),
        "gold_monthly": with_relations(SILVER, gold.GOLD_MONTHLY_SQL),
        "gold_promo": with_relations(SILVER, gold.GOLD_PROMO_SQL),
        "gold_region_category": with_relations(SILVER, gold.GOLD_REGION_CATEGORY_SQL),
        "seasonality": with_relations(SILVER, trends.SEASONALITY_SQL),
        "mean_revenue": with_relations(SILVER, trends.MEAN_REVENUE_SQL),
        "revenue_anomalies": with_relations(SILVER, trends.REVENUE_ANOMALIES_SQL),
        "sales_growth": with_relations(MONTHLY, trends.SALES_GROWTH_SQL),
        "promo_uplift": with_relations(PROMO, trends.PROMO_UPLIFT_SQL),
        "first_period": with_relations(MONTHLY, trends.FIRST_PERIOD_SQL),
        "last_period": with_relations(MONTHLY, trends.LAST_PERIOD_SQL),
        "yoy_monthly_growth": with_relations(MONTHLY, trends.YOY_MONTHLY_GROWTH_SQL),
        "month_over_month_growth": with_relations(MONTHLY, trends.MONTH_OVER_MONTH_GROWTH_SQL),
        "rolling_store_revenue_28d": with_relations(SILVER, trends.ROLLING_STORE_REVENUE_28D_SQL),
        "store_monthly_revenue": with_relations(SILVER, trends.STORE_MONTHLY_REVENUE_SQL),
        "monthly_revenue_by_region_category": with_relations(
            SILVER, trends.MONTHLY_REVENUE_BY_REGION_CATEGORY_SQL),
        "trend_insight": with_relations(GROWTH, TREND_INSIGHT_SQL),
        "trend_insight_basic": with_relations(GROWTH, TREND_INSIGHT_BASIC_SQL),
        "promo_insight": with_relations(UPLIFT, PROMO_INSIGHT_SQL),
        "promo_insight_basic": with_relations(UPLIFT, PROMO_INSIGHT_BASIC_SQL),
        "price_insight": with_relations(HIKE, PRICE_INSIGHT_SQL),
        "price_insight_basic": with_relations(HIKE, PRICE_INSIGHT_BASIC_SQL),
        "classify_intent": insights.CLASSIFY_INTENT_SQL,
        "classify_intent_basic": insights.CLASSIFY_INTENT_BASIC_SQL,
        "answer_questions": _answers(basic=False),
        "answer_questions_basic": _answers(basic=True),
        "price_hike_projection": with_relations(SILVER, scenarios.PRICE_HIKE_PROJECTION_SQL),
        "price_hike_revenue": with_relations(SILVER, scenarios.PRICE_HIKE_REVENUE_SQL),
        "scenario_impact": with_relations(SILVER, scenarios.SCENARIO_IMPACT_SQL),
        "scenario_impact_by_region": with_relations(SILVER, scenarios.SCENARIO_IMPACT_BY_REGION_SQL),
        "scenario_impact_by_category": with_relations(SILVER, scenarios.SCENARIO_IMPACT_BY_CATEGORY_SQL),
        "scenario_monthly_projection": with_relations(SILVER, scenarios.SCENARIO_MONTHLY_PROJECTION_SQL),
        "price_elasticity_by_category": with_relations(SILVER, scenarios.PRICE_ELASTICITY_BY_CATEGORY_SQL),
        "rejected_rows_by_reason": silver.REJECTED_BY_REASON_SQL,
        "category_revenue_share": with_relations(SILVER, breakdowns.CATEGORY_REVENUE_SHARE_SQL),
        "region_category_rollup": with_relations(SILVER, breakdowns.REGION_CATEGORY_ROLLUP_SQL),
        "seasonality_by_category": with_relations(SILVER, breakdowns.SEASONALITY_BY_CATEGORY_SQL),
        "promo_uplift_by_category": with_relations(SILVER, breakdowns.PROMO_UPLIFT_BY_CATEGORY_SQL),
        "group_revenue_anomalies": with_relations(SILVER, breakdowns.GROUP_REVENUE_ANOMALIES_SQL),
        "promo_holiday_breakdown": with_relations(SILVER, breakdowns.PROMO_HOLIDAY_BREAKDOWN_SQL),
        "top_skus_by_region": with_relations(SILVER, rankings.TOP_SKUS_BY_REGION_SQL),
        "top_stores_by_revenue": with_relations(SILVER, rankings.TOP_STORES_BY_REVENUE_SQL),
        "store_yoy_growth": with_relations(SILVER, rankings.STORE_YOY_GROWTH_SQL),
        "sku_price_history": with_relations(SILVER, quality.SKU_PRICE_HISTORY_SQL),
        "matched_promo_uplift": with_relations(SILVER, effects.MATCHED_PROMO_UPLIFT_SQL),
        "price_rise_effect": with_relations(SILVER, effects.PRICE_RISE_EFFECT_SQL),
        "products_sold_together": with_relations(SILVER, baskets.PRODUCTS_SOLD_TOGETHER_SQL),
        "net_promo_effect": with_relations(SILVER, effects.NET_PROMO_EFFECT_SQL),
        "repair_dimensions": repair.REPAIRS_SQL,
        "revenue_change_drivers": with_relations(SILVER, drivers.REVENUE_CHANGE_DRIVERS_SQL),
        "promo_depth_response": with_relations(SILVER, drivers.PROMO_DEPTH_RESPONSE_SQL),
        "revenue_as_known": versions.REVENUE_AS_KNOWN_SQL,
        "refresh_corrected_gold": corrected_gold.CORRECTED_GOLD_SQL,
        "promotion_what_if": with_relations(SILVER, PROMOTION_WHAT_IF_SQL),
        "reconcile_gold_totals": with_relations(
            {**MONTHLY, "promo": gold.GOLD_PROMO_SQL, "region_category": gold.GOLD_REGION_CATEGORY_SQL},
            RECONCILE_GOLD_TOTALS_SQL),
        "profile_volume": profiling.PROFILE_VOLUME_SQL,
        "profile_dates": profiling.PROFILE_DATES_SQL,
        "profile_missing": profiling.PROFILE_MISSING_SQL,
        "profile_distribution": profiling.PROFILE_DISTRIBUTION_SQL,
        "profile_histogram": profiling.PROFILE_HISTOGRAM_SQL,
        "sales_by_region": profiling.breakdown_sql("region"),
        "sales_by_category": profiling.breakdown_sql("category"),
        "sales_by_store_size": profiling.breakdown_sql("store_size"),
        "promo_impact": profiling.flag_impact_sql("promo_flag"),
        "holiday_impact": profiling.flag_impact_sql("holiday_flag"),
        "duplicate_sales_report": quality.DUPLICATE_SALES_REPORT_SQL,
        "late_arrivals": quality.LATE_ARRIVALS_SQL,
        "revenue_mismatch": quality.REVENUE_MISMATCH_SQL,
        "store_date_gaps": quality.STORE_DATE_GAPS_SQL,
        "dimension_spellings": quality.DIMENSION_SPELLINGS_SQL,
        "store_attribute_conflicts": quality.STORE_ATTRIBUTE_CONFLICTS_SQL,
        "question_intent_mix": with_relations(LABELS, questions.QUESTION_INTENT_MIX_SQL),
        "intent_rule_review": with_relations(LABELS, questions.INTENT_RULE_REVIEW_SQL),
        "unanswered_questions": with_relations(LABELS, questions.UNANSWERED_QUESTIONS_SQL),
        "missing_intent_keywords": with_relations(
            {"classified": f"SELECT DISTINCT question_id, intent FROM ({insights.CLASSIFY_INTENT_SQL})"},
            missing_keywords.MISSING_INTENT_KEYWORDS_SQL),
    }
