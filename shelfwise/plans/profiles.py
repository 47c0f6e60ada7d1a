"""Profiles and quality checks of the raw sales feed and drop files.

These run on Bronze as delivered, before any cleaning, so every row counts,
repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import profiling, quality
from shelfwise.sources import drop_files
from shelfwise.sources.tables import read_drop_lines, read_pos_sales


def profile_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, stores, SKUs and store-SKU-days of Bronze."""
    return profiling.profile_volume(read_pos_sales(spark, data_dir))


def profile_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage of Bronze."""
    return profiling.profile_dates(read_pos_sales(spark, data_dir))


def profile_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares of every Bronze column."""
    return profiling.profile_missing(read_pos_sales(spark, data_dir))


def profile_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and exact quartiles of revenue, units and price."""
    return profiling.profile_distribution(read_pos_sales(spark, data_dir))


def profile_histogram_report(spark: SparkSession, data_dir: str, column: str = "revenue",
                             width: float = 100.0) -> DataFrame:
    """Rows per fixed-width bin of revenue (or units sold)."""
    return profiling.profile_histogram(read_pos_sales(spark, data_dir), column, width)


def sales_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze breakdown by raw region value."""
    return profiling.breakdown(read_pos_sales(spark, data_dir), "region")


def sales_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze breakdown by raw category value."""
    return profiling.breakdown(read_pos_sales(spark, data_dir), "category")


def sales_by_store_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze breakdown by raw store size value."""
    return profiling.breakdown(read_pos_sales(spark, data_dir), "store_size")


def promo_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows, mean units and mean revenue per raw promotion flag."""
    return profiling.flag_impact(read_pos_sales(spark, data_dir), "promo_flag")


def holiday_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows, mean units and mean revenue per raw holiday flag."""
    return profiling.flag_impact(read_pos_sales(spark, data_dir), "holiday_flag")


def profile_bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full exploratory report of Bronze in long form."""
    return profiling.profile_bronze(read_pos_sales(spark, data_dir))


def duplicate_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, classified."""
    return quality.duplicate_sales_report(read_pos_sales(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Monthly share of rows loaded late."""
    return quality.late_arrivals(read_pos_sales(spark, data_dir), lag_days)


def revenue_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose revenue cannot follow from price and units."""
    return quality.revenue_mismatch(read_pos_sales(spark, data_dir))


def store_date_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage and longest gap per store."""
    return quality.store_date_gaps(read_pos_sales(spark, data_dir))


def dimension_spellings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of the dimensions with canonical forms and counts."""
    return quality.dimension_spellings(read_pos_sales(spark, data_dir))


def store_attribute_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores reported with more than one canonical region or size."""
    return quality.store_attribute_conflicts(read_pos_sales(spark, data_dir))


def drop_file_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, data lines, parsed and malformed lines per dropped file."""
    return drop_files.drop_file_summary(read_drop_lines(spark, data_dir))
