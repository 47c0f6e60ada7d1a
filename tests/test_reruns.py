"""Results that stay readable when a job runs again, and tables stored as folders."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.plans import  streams
from shelfwise.plans.current_state import upsert_redelivered_sales_job
from shelfwise.sources.layers import LayerStore
from tests.helpers import dataset


@pytest.mark.parametrize("job", [
    
     upsert_redelivered_sales_job,
])
def test_first_result_can_be_read_after_a_second_run(spark, job):
    first, second = job(spark, dataset("sf0.001")), job(spark, dataset("sf0.001"))
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_a_stopped_write_leaves_the_earlier_version(spark, scratch_dir):
    store = LayerStore(spark, root=os.path.join(scratch_dir, "stopped"), database="stopped_write")
    store.write(spark.range(3), "numbers")
    with pytest.raises(Exception):
        store.write(spark.range(5).select(F.raise_error(F.lit("made up for this test")).alias("id")), "numbers")
    assert store.read("numbers").count() == 3 == spark.table("stopped_write.numbers").count()


STREAMS = [streams.stream_sales_to_silver_job, streams.stream_monthly_revenue_job, streams.stream_store_daily_revenue_job,
           streams.stream_revenue_anomalies_job, streams.stream_question_answers_job]


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, scratch_dir, job):
    source = dataset("sf0.001")
    for table in ("pos_sales", "biz_questions"):
        folder = os.path.join(scratch_dir, f"{table}.parquet")
        os.makedirs(folder)
        shutil.copy(os.path.join(source, f"{table}.parquet"), os.path.join(folder, "part-00000.parquet"))
    assert sorted(map(str, job(spark, scratch_dir).collect())) == sorted(map(str, job(spark, source).collect()))
