"""Streaming jobs run to completion over a dataset folder.

The dataset's table file is read as a file stream (a folder of landed files
in production).  Sinks, state and progress go to a fresh folder under the
session's checkpoint directory for each call, so each call processes the
whole table once; a production job would keep one fixed folder per job and
resume from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.insights import assistant_insights
from shelfwise.plans.reports import silver_of
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import is_folder, table_path
from shelfwise.streaming import feed as feed_streams
from shelfwise.streaming import questions as question_streams


def _run_dir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{job}/{uuid.uuid4().hex}"


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table that is one file or a folder of part files."""
    path = table_path(data_dir, table)
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}.parquet")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_streams.read_feed_stream(spark, *_source(spark, data_dir, "pos_sales"))


def stream_sales_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed into Silver; return the appended rows."""
    run = _run_dir(spark, "sales_to_silver")
    feed_streams.stream_sales_to_silver(_feed(spark, data_dir), f"{run}/silver", f"{run}/checkpoint")
    return feed_streams.read_streamed_silver(spark, f"{run}/silver")


def stream_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep monthly Gold current from the streamed feed; return the final table."""
    run = _run_dir(spark, "monthly_revenue")
    feed_streams.stream_monthly_revenue(_feed(spark, data_dir), f"{run}/monthly", f"{run}/checkpoint")
    return feed_streams.read_streamed_monthly(spark, f"{run}/monthly")


def stream_store_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store revenue from the streamed feed, late rows set aside; return the daily table."""
    run = _run_dir(spark, "store_daily_revenue")
    feed_streams.stream_store_daily_revenue(_feed(spark, data_dir), f"{run}/daily_updates", f"{run}/late",
                                            f"{run}/checkpoint")
    return feed_streams.read_store_daily(spark, f"{run}/daily_updates")


def stream_revenue_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for streamed rows above twice the mean of earlier-loaded rows."""
    run = _run_dir(spark, "revenue_anomalies")
    feed_streams.stream_revenue_anomalies(_feed(spark, data_dir), f"{run}/alerts", f"{run}/state",
                                          f"{run}/checkpoint")
    return feed_streams.read_alerts(spark, f"{run}/alerts")


def stream_question_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the streamed business questions once each; return the answers table."""
    run = _run_dir(spark, "question_answers")
    insights_path = f"{run}/insights"
    assistant_insights(silver_of(spark, data_dir)).write.mode("overwrite").parquet(insights_path)
    stream = feed_streams.read_questions_stream(spark, *_source(spark, data_dir, "biz_questions"))
    question_streams.stream_question_answers(stream, spark.read.parquet(insights_path), f"{run}/answers",
                                             f"{run}/checkpoint")
    return question_streams.read_answers(spark, f"{run}/answers")
