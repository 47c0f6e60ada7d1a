"""Read the input tables of a dataset folder with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import (
    DROP_LINES_SCHEMA,
    POS_SALES_SCHEMA,
    QUESTIONS_SCHEMA,
    SCENARIOS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Spark's file systems take it."""
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files rather than as one file."""
    at = hadoop_path(spark, path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; with a schema, cast to its types.

    The casts are no-ops when the file already has the declared types, so
    column pruning and filter pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_pos_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sales feed, one row per delivered record (Bronze)."""
    return read_table(spark, data_dir, "pos_sales", POS_SALES_SCHEMA)


def read_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of dropped sales CSV files."""
    return read_table(spark, data_dir, "sales_drop_lines", DROP_LINES_SCHEMA)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business questions typed into the assistant."""
    return read_table(spark, data_dir, "biz_questions", QUESTIONS_SCHEMA)


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored what-if price and promotion scenarios."""
    return read_table(spark, data_dir, "what_if_scenarios", SCENARIOS_SCHEMA)


def within_range(stored: DataFrame, column: str, rows: DataFrame, own: str | None = None) -> DataFrame:
    """The stored rows whose ``column`` lies between the least and greatest value of ``own`` in ``rows``.

    Narrows a growing table before rows are looked up in it: Parquet skips the row groups outside the range by their
    statistics, so what earlier loads stored under other values isn't read.
    """
    ends = rows.agg(F.min(own or column).alias("low"), F.max(own or column).alias("high")).head()
    if ends["low"] is None:
        return stored.limit(0)
    return stored.where(F.col(column).between(F.lit(ends["low"]), F.lit(ends["high"])))
