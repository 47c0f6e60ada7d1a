"""Declared column layouts and types of the sales tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven business columns of a sales record, in file order.
BUSINESS_FIELDS: tuple[T.StructField, ...] = (
    T.StructField("sale_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("store_size", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("revenue", T.DecimalType(18, 4)),
    T.StructField("promo_flag", T.IntegerType()),
    T.StructField("holiday_flag", T.IntegerType()),
)
BUSINESS_COLUMNS: tuple[str, ...] = tuple(f.name for f in BUSINESS_FIELDS)
BUSINESS_SCHEMA = T.StructType(list(BUSINESS_FIELDS))

# Dimension columns typed by the sender, cleaned in Silver.
DIMENSIONS: tuple[str, ...] = ("region", "category", "store_size")

# The typed sales feed as delivered.
POS_SALES_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + list(BUSINESS_FIELDS)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
POS_SALES_COLUMNS: tuple[str, ...] = tuple(f.name for f in POS_SALES_SCHEMA.fields)

# Bronze is the feed plus the line number of rows that came from a dropped CSV file.
BRONZE_SCHEMA = T.StructType(
    list(POS_SALES_SCHEMA.fields) + [T.StructField("source_line", T.LongType())]
)
BRONZE_COLUMNS: tuple[str, ...] = tuple(f.name for f in BRONZE_SCHEMA.fields)

SILVER_COLUMNS: tuple[str, ...] = (
    "record_id",
    *BUSINESS_COLUMNS,
    "loaded_at",
    "year",
    "month",
    "is_promo",
    "revenue_per_unit",
)

DROP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("asked_by", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("reviewed_intent", T.StringType()),
    ]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("price_pct", T.DoubleType()),
        T.StructField("demand_pct", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Catalog names of the layer tables.
BRONZE_TABLE = "cpg_sales_table"
SILVER_TABLE = "cpg_sales_silver"
GOLD_MONTHLY_TABLE = "cpg_sales_gold_monthly"
GOLD_PROMO_TABLE = "cpg_sales_gold_promo"
GOLD_REGION_CATEGORY_TABLE = "cpg_sales_gold_region_category"
QUARANTINE_TABLE = "cpg_sales_quarantine"
REJECTED_TABLE = "cpg_sales_rejected"
ANSWERS_TABLE = "cpg_question_answers"
SCOPED_ANSWERS_TABLE = "cpg_scoped_question_answers"
CURRENT_SALES_TABLE = "cpg_sales_current"
VALIDATION_TABLE = "cpg_sales_validation"
