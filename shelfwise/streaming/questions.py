"""Answer business questions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.intents import BASIC_RULES, FULL_RULES, intent_of
from shelfwise.operators.insights import HELP_TEXT, HELP_TEXT_BASIC
from shelfwise.sources.tables import within_range
from shelfwise.streaming.feed import DEFAULT_TRIGGER, _finish


def stream_question_answers(questions: DataFrame, insights: DataFrame, sink_path: str, checkpoint: str,
                            basic: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Answer each arriving question once, from insight answers computed beforehand.

    ``insights`` is a static ``(intent, answer)`` table with one row per
    intent, computed once from the current Silver table (store it first so
    batches do not recompute it); it is broadcast to every batch.  A question
    is answered unless an earlier batch stored an answer to its id, however
    late it arrives.  A batch that runs again after a stop replaces its own answers.
    """
    trigger = trigger or DEFAULT_TRIGGER
    rules = BASIC_RULES if basic else FULL_RULES
    help_text = HELP_TEXT_BASIC if basic else HELP_TEXT

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["question_id"])
        if batch_id:
            stored = batch.sparkSession.read.schema("question_id bigint, batch_id bigint").parquet(sink_path)
            earlier = within_range(stored.where(F.col("batch_id") < batch_id), "question_id", fresh)
            fresh = fresh.join(earlier.select("question_id"), "question_id", "left_anti")
        labelled = fresh.select("question_id", "question", intent_of("question", rules).alias("intent"))
        answered = labelled.join(F.broadcast(insights), "intent", "left").select(
            "question_id", "question", "intent", F.coalesce("answer", F.lit(help_text)).alias("answer"))
        answered.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    query = (
        questions.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**trigger).start()
    )
    return _finish(query, trigger)


def read_answers(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select("question_id", "question", "intent", "answer")
