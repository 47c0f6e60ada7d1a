"""Analytical reports over Silver and Gold, computed from the sales feed.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  Silver is derived in the same plan (a filter and a
projection of ``pos_sales``), so Catalyst prunes the columns a report does not
read and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    effects,
    approx,
    breakdowns,
    drivers,
    gold,
    insights,
    quality,
    questions,
    rankings,
    robust,
    scenarios,
    trends,
    versions,
)
from shelfwise.operators.silver import to_silver
from shelfwise.sources.tables import read_pos_sales, read_questions, read_scenarios, read_table


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the dataset's sales feed."""
    return to_silver(read_pos_sales(spark, data_dir))


def monthly_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_monthly(silver_of(spark, data_dir))


def gold_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Gold: total revenue, units and selling days per month."""
    return monthly_of(spark, data_dir)


def gold_promo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion Gold: mean units and revenue on and off promotion."""
    return gold.gold_promo(silver_of(spark, data_dir))


def gold_region_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and category Gold."""
    return gold.gold_region_category(silver_of(spark, data_dir))


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row revenue per month of the year."""
    return trends.seasonality(silver_of(spark, data_dir))


def mean_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean revenue of Silver."""
    return trends.mean_revenue(silver_of(spark, data_dir))


def revenue_anomalies_report(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Silver rows above ``factor`` times the global mean revenue."""
    return trends.revenue_anomalies(silver_of(spark, data_dir), factor)


def sales_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth from the first to the last month."""
    return trends.sales_growth(monthly_of(spark, data_dir))


def promo_uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uplift in mean units sold on promotion."""
    return trends.promo_uplift(gold.gold_promo(silver_of(spark, data_dir)))


def first_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest month of monthly Gold."""
    return trends.first_period(monthly_of(spark, data_dir))


def last_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month of monthly Gold."""
    return trends.last_period(monthly_of(spark, data_dir))


def yoy_monthly_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of every month."""
    return trends.yoy_monthly_growth(monthly_of(spark, data_dir))


def month_over_month_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of every month."""
    return trends.month_over_month_growth(monthly_of(spark, data_dir))


def rolling_store_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing 28-day revenue per store."""
    return trends.rolling_store_revenue(silver_of(spark, data_dir), 28)


def store_monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units, rows and distinct SKUs per store."""
    return trends.store_monthly_revenue(silver_of(spark, data_dir))


def monthly_revenue_by_region_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue cube by region and category."""
    return trends.monthly_revenue_by_region_category(silver_of(spark, data_dir))


def trend_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assistant's sales trend answer."""
    return insights.trend_insight(trends.sales_growth(monthly_of(spark, data_dir)))


def trend_insight_basic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt loop's sales trend answer."""
    return insights.trend_insight_basic(trends.sales_growth(monthly_of(spark, data_dir)))


def promo_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assistant's promotion answer."""
    return insights.promo_insight(trends.promo_uplift(gold.gold_promo(silver_of(spark, data_dir))))


def promo_insight_basic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt loop's promotion answer."""
    uplift = trends.promo_uplift(gold.gold_promo(silver_of(spark, data_dir)))
    return insights.promo_insight(uplift, basic=True)


def price_insight_report(spark: SparkSession, data_dir: str, hike_pct: int = 10,
                         demand_drop_pct: int = 5) -> DataFrame:
    """The assistant's price-hike answer."""
    avg = scenarios.price_hike_revenue(silver_of(spark, data_dir), hike_pct, demand_drop_pct)
    return insights.price_insight(avg, hike_pct, demand_drop_pct)


def price_insight_basic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt loop's price-hike answer at 10% and 5%."""
    return insights.price_insight_basic(scenarios.price_hike_revenue(silver_of(spark, data_dir)))


def classify_intent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business question with its full-rule intent."""
    return insights.classify_questions(read_questions(spark, data_dir))


def classify_intent_basic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business question with its prompt-loop intent."""
    from shelfwise.functions.intents import BASIC_RULES

    return insights.classify_questions(read_questions(spark, data_dir), BASIC_RULES)


def answer_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business question answered by the full assistant (not stored)."""
    return insights.answer_questions(read_questions(spark, data_dir), silver_of(spark, data_dir))


def answer_questions_basic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business question answered by the prompt loop's rules and wording."""
    return insights.answer_questions(read_questions(spark, data_dir), silver_of(spark, data_dir),
                                     basic=True)


def price_hike_projection_report(spark: SparkSession, data_dir: str, hike_pct: float = 10,
                                 demand_drop_pct: float = 5) -> DataFrame:
    """Every Silver row with its projection under one price hike."""
    return scenarios.price_hike(silver_of(spark, data_dir), hike_pct, demand_drop_pct)


def price_hike_revenue_report(spark: SparkSession, data_dir: str, hike_pct: float = 10,
                              demand_drop_pct: float = 5) -> DataFrame:
    """Mean projected revenue per Silver row under one price hike."""
    return scenarios.price_hike_revenue(silver_of(spark, data_dir), hike_pct, demand_drop_pct)


def category_revenue_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its region's revenue."""
    return breakdowns.category_revenue_share(silver_of(spark, data_dir))


def region_category_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-category totals with region subtotals and a grand total."""
    return breakdowns.region_category_rollup(silver_of(spark, data_dir))


def seasonality_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row revenue per category and month of the year."""
    return breakdowns.seasonality_by_category(silver_of(spark, data_dir))


def promo_uplift_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion uplift in mean units per category."""
    return breakdowns.promo_uplift_by_category(silver_of(spark, data_dir))


def group_revenue_anomalies_report(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Silver rows above ``factor`` times their region-category mean."""
    return breakdowns.group_revenue_anomalies(silver_of(spark, data_dir), factor)


def promo_holiday_breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units and revenue per promotion and holiday combination."""
    return breakdowns.promo_holiday_breakdown(silver_of(spark, data_dir))


def top_skus_by_region_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The highest-revenue SKUs of each region."""
    return rankings.top_skus_by_region(silver_of(spark, data_dir), k)


def top_stores_by_revenue_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The highest-revenue stores of each year."""
    return rankings.top_stores_by_revenue(silver_of(spark, data_dir), k)


def store_yoy_growth_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Stores ranked by revenue growth into ``year``."""
    return rankings.store_yoy_growth(silver_of(spark, data_dir), year)


def approx_distinct_store_sku_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct store-SKU pairs per month."""
    return approx.approx_distinct_store_sku(silver_of(spark, data_dir))


def approx_revenue_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue percentiles per category."""
    return approx.approx_revenue_quantiles(silver_of(spark, data_dir))


def approx_top_skus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with at least one percent of Silver rows."""
    return approx.approx_top_skus(silver_of(spark, data_dir))


def robust_revenue_anomalies_report(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Anomalies against a mean and spread that exclude the anomalies."""
    return robust.robust_revenue_anomalies(silver_of(spark, data_dir), k)


def sku_price_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days at one price per store and SKU."""
    return quality.sku_price_history(silver_of(spark, data_dir))


def matched_promo_uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion uplift with store and SKU held equal."""
    return effects.matched_promo_uplift(silver_of(spark, data_dir))


def price_rise_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue before and after observed price rises."""
    return effects.price_rise_effect(silver_of(spark, data_dir))


def revenue_change_drivers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, volume and assortment effects behind each region's yearly revenue change."""
    return drivers.revenue_change_drivers(silver_of(spark, data_dir))


def promo_depth_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue response to each discount depth per category."""
    return drivers.promo_depth_response(silver_of(spark, data_dir))


def revenue_as_known_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as known at the end of every month of loading."""
    return versions.revenue_as_known(read_pos_sales(spark, data_dir))


def promotion_what_if_report(spark: SparkSession, data_dir: str, discount_pct: float = 10,
                             demand_lift_pct: float = 20) -> DataFrame:
    """Every Silver row projected under one promotion scenario."""
    return scenarios.promotion_what_if(silver_of(spark, data_dir), discount_pct, demand_lift_pct)


def scenario_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue and change for every stored scenario."""
    return scenarios.scenario_impact(silver_of(spark, data_dir), read_scenarios(spark, data_dir))


def scenario_impact_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue and change per stored scenario and region."""
    return scenarios.scenario_impact_by_region(silver_of(spark, data_dir), read_scenarios(spark, data_dir))


def scenario_impact_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue per stored scenario and category, with demand from category elasticities."""
    return scenarios.scenario_impact_by_category(silver_of(spark, data_dir), read_scenarios(spark, data_dir))


def scenario_monthly_projection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly projected revenue per stored scenario."""
    return scenarios.scenario_monthly_projection(silver_of(spark, data_dir), read_scenarios(spark, data_dir))


def price_elasticity_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-price elasticity of demand per category."""
    return scenarios.price_elasticity_by_category(silver_of(spark, data_dir))


def question_intent_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily questions per channel and intent."""
    return questions.question_intent_mix(read_questions(spark, data_dir))


def intent_rule_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rules against reviewers' intents."""
    return questions.intent_rule_review(read_questions(spark, data_dir))


def unanswered_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions the assistant routes to its help text, grouped by normalised text."""
    return questions.unanswered_questions(read_questions(spark, data_dir))


def revenue_forecast_report(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Six-month revenue forecast per region."""
    from shelfwise.operators.forecast import revenue_forecast

    return revenue_forecast(silver_of(spark, data_dir), horizon)


def store_segments_report(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stores grouped into segments by k-means."""
    from shelfwise.operators.segments import store_segments

    return store_segments(silver_of(spark, data_dir), k)


def intent_model_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the learned classifier and of the keyword rules per script and intent."""
    from shelfwise.operators.intent_model import intent_model_review

    return intent_model_review(read_questions(spark, data_dir))


def learned_intent_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question labelled by a classifier trained on reviewed questions."""
    from shelfwise.operators.intent_model import learned_intent_classifier

    return learned_intent_classifier(read_questions(spark, data_dir))


def forecast_backtest_report(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Forecast error per region on the last complete months."""
    from shelfwise.operators.forecast import forecast_backtest

    return forecast_backtest(silver_of(spark, data_dir), horizon)


def store_segment_profile_report(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Store count and mean features per store segment."""
    from shelfwise.operators.segments import store_segment_profile, store_segments

    return store_segment_profile(store_segments(silver_of(spark, data_dir), k))


def intent_quality_by_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of rules and learned classifier per question language."""
    from shelfwise.operators.intent_model import intent_quality_by_language

    return intent_quality_by_language(read_questions(spark, data_dir), read_table(spark, data_dir, "question_languages"))
