"""Streaming jobs over the sales feed.

The feed is read in ``loaded_at`` order as files land; every row goes through
Silver's rules first.  A job started with ``trigger={"availableNow": True}``
processes everything available and stops, which is how a scheduled catch-up
run uses it; ``{"processingTime": "1 minute"}`` keeps it running.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.numbers import above_mean
from shelfwise.operators.silver import to_silver
from shelfwise.schema import POS_SALES_SCHEMA, QUESTIONS_SCHEMA, SILVER_COLUMNS
from shelfwise.session import unsorted_partitions
from shelfwise.sources.layers import LayerStore

DEFAULT_TRIGGER = {"availableNow": True}


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed files of ``source_dir`` (those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(POS_SALES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_questions_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Business question files of ``source_dir`` as a stream."""
    reader = spark.readStream.schema(QUESTIONS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _only_missing(error: AnalysisException) -> None:
    """Pass over a path that isn't there yet; anything else is a real error."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def _finish(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_sales_to_silver(feed: DataFrame, sink_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append the Silver rows of arriving feed rows to a year-partitioned Parquet table.

    Stateless: each batch is cleaned and appended through the file sink,
    whose commit log makes every batch land exactly once.
    """
    trigger = trigger or DEFAULT_TRIGGER
    with unsorted_partitions(feed.sparkSession):
        query = (
            to_silver(feed).writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint)
            .partitionBy("year").outputMode("append").trigger(**trigger).start()
        )
        return _finish(query, trigger)


def read_streamed_silver(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*SILVER_COLUMNS)


def _stored_at(spark: SparkSession, table_path: str) -> tuple[LayerStore, str]:
    """The store and table name for a table kept in versions under ``table_path``."""
    root, _, table = table_path.rstrip("/").rpartition("/")
    return LayerStore(spark, root), table


def stream_monthly_revenue(feed: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep monthly Gold current as rows arrive, late rows included.

    The streaming state holds one running aggregate per sale day (bounded by
    the calendar, not by the data); every batch emits the complete daily
    table, which is rolled up to months and stored as a new version of the monthly
    table.  A repeated batch stores the same result again, and open readers keep
    the version they began with.
    """
    trigger = trigger or DEFAULT_TRIGGER
    store, table = _stored_at(feed.sparkSession, table_path)
    daily = to_silver(feed).groupBy("year", "month", "sale_date").agg(
        F.sum("revenue").alias("day_revenue"), F.sum("units_sold").alias("day_units")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        monthly = batch.groupBy("year", "month").agg(
            F.sum("day_revenue").cast("decimal(28,4)").alias("total_revenue"),
            F.sum("day_units").cast("long").alias("total_units"),
            F.count(F.lit(1)).alias("n_days"),
        )
        monthly.write.parquet(store.new_version(table))

    query = (
        daily.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return _finish(query, trigger)


def read_streamed_monthly(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the streamed monthly table."""
    store, table = _stored_at(spark, table_path)
    return store.read(table).select(
        "year", "month", "total_revenue", "total_units", "n_days"
    ).orderBy("year", "month")


def days_late() -> Column:
    """Calendar days between the sale and the day the row was loaded."""
    return F.datediff(F.to_date("loaded_at"), F.col("sale_date"))


def stream_store_daily_revenue(feed: DataFrame, updates_path: str, late_path: str,
                               checkpoint: str, close_after_days: int = 7,
                               trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily revenue per store; rows loaded more than ``close_after_days`` after their day go aside.

    Each batch writes the totals of its counted rows under its batch id,
    replacing the output of a batch that runs again, and the daily table adds the
    batches up.  Nothing is dropped for arriving out of load order, and no
    state is kept.  Late rows go to their own table with their lateness.
    """
    trigger = trigger or DEFAULT_TRIGGER
    silver = to_silver(feed).withColumn("days_late", days_late())
    counted = silver.where(F.col("days_late") <= close_after_days)
    late = silver.where(F.col("days_late") > close_after_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy("store_id", "sale_date").agg(
            F.sum("revenue").cast("decimal(28,4)").alias("day_revenue"), F.sum("units_sold").alias("day_units"),
            F.count(F.lit(1)).alias("n_rows"))
        daily.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    updates = (
        counted.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint}/daily").trigger(**trigger).start()
    )
    late_rows = (
        late.writeStream.format("parquet").option("path", late_path)
        .option("checkpointLocation", f"{checkpoint}/late").outputMode("append")
        .trigger(**trigger).start()
    )
    return _finish(updates, trigger), _finish(late_rows, trigger)


_DAILY_SCHEMA = ("store_id bigint, sale_date date, day_revenue decimal(28,4), day_units bigint, n_rows bigint, "
                 "batch_id bigint")


def _day_totals(updates: DataFrame) -> DataFrame:
    return updates.groupBy("store_id", "sale_date").agg(
        F.sum("day_revenue").cast("decimal(28,4)").alias("day_revenue"), F.sum("day_units").alias("day_units"),
        F.sum("n_rows").alias("n_rows"), F.max("batch_id").alias("batch_id"))


def _updates_after(spark: SparkSession, updates_path: str, snapshot_path: str | None) -> DataFrame:
    try:
        updates = spark.read.schema(_DAILY_SCHEMA).parquet(updates_path)
    except AnalysisException as error:
        _only_missing(error)
        updates = spark.createDataFrame([], _DAILY_SCHEMA)
    if snapshot_path is None:
        return updates
    try:
        snapshot = spark.read.schema(_DAILY_SCHEMA).parquet(snapshot_path)
    except AnalysisException as error:
        _only_missing(error)
        return updates
    # Batch folders up to the snapshot's batch are pruned by partition filter.
    as_of = snapshot.agg(F.max("batch_id")).scalar()
    return snapshot.unionByName(updates.where(F.col("batch_id") > as_of))


def read_store_daily(spark: SparkSession, updates_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current daily revenue per store, added up over all batches.

    With a snapshot written by :func:`compact_store_daily`, only batch
    folders newer than the snapshot are read.
    """
    return _day_totals(_updates_after(spark, updates_path, snapshot_path)).drop("batch_id")


def compact_store_daily(spark: SparkSession, updates_path: str, snapshot_path: str) -> DataFrame:
    """Write the current daily table, with the batch id of each row, as the new snapshot.

    The snapshot replaces the previous one only after it is fully written
    (a new folder per compaction, named by its batch id), so a reader never
    sees a half-written snapshot.  Returns the snapshot's scan.
    """
    current = _day_totals(_updates_after(spark, updates_path, latest_snapshot(spark, snapshot_path)))
    as_of = current.agg(F.max("batch_id")).first()[0]
    if as_of is None:
        return current
    target = f"{snapshot_path}/as_of={as_of}"
    current.withColumn("batch_id", F.lit(as_of).cast("bigint")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_snapshot(spark: SparkSession, snapshot_path: str) -> str | None:
    """The folder of the newest snapshot under ``snapshot_path``, or None."""
    try:
        snaps = spark.read.schema(_DAILY_SCHEMA + ", as_of bigint").parquet(snapshot_path)
    except AnalysisException as error:
        _only_missing(error)
        return None
    latest = snaps.agg(F.max("as_of")).first()[0]
    return None if latest is None else f"{snapshot_path}/as_of={latest}"


def exclusive_running_totals(rows: DataFrame) -> DataFrame:
    """Revenue sum and row count of all rows with a strictly smaller ``loaded_at``, per ``loaded_at``.

    A distributed scan in two levels: totals per minute are scanned in one
    small window (one row per minute of the span), and each minute's
    distinct load times are scanned in a window of that minute only.  Rows
    sharing a load time are summed together first and never see each other.
    """
    per_ts = rows.groupBy("loaded_at").agg(
        F.sum("revenue").alias("_s"), F.count(F.lit(1)).alias("_c")
    ).withColumn("_minute", F.date_trunc("minute", "loaded_at"))
    per_minute = per_ts.groupBy("_minute").agg(F.sum("_s").alias("_ms"), F.sum("_c").alias("_mc"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minute_offsets = per_minute.select(
        "_minute", F.sum("_ms").over(before).alias("_os"), F.sum("_mc").over(before).alias("_oc")
    )
    inside = Window.partitionBy("_minute").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    within = per_ts.select(
        "loaded_at", "_minute", F.sum("_s").over(inside).alias("_is"), F.sum("_c").over(inside).alias("_ic"),
        "_s", "_c",
    )
    zero = F.lit(0)
    return within.join(minute_offsets, "_minute").select(
        "loaded_at",
        (F.coalesce("_os", zero) + F.coalesce("_is", zero)).alias("prior_sum"),
        (F.coalesce("_oc", zero) + F.coalesce("_ic", zero)).alias("prior_count"),
        F.col("_s").alias("ts_sum"), F.col("_c").alias("ts_count"),
    )


_STATE_SCHEMA = ("batch_id bigint, n bigint, total decimal(38,4), last_ts timestamp_ntz, "
                 "n_at_last bigint, total_at_last decimal(38,4)")


def flag_against_prior_mean(silver: DataFrame, state: dict, factor: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Rows above ``factor`` x the mean revenue of all earlier-loaded rows, and the batch's totals.

    ``state`` carries the totals of earlier batches (count, exact sum, last
    load time and the totals at it).
    """
    prior = exclusive_running_totals(silver)
    n0, s0 = F.lit(state["n"]).cast("long"), F.lit(state["total"]).cast("decimal(38,4)")
    if state["last_ts"] is not None:
        same = F.col("loaded_at") == F.lit(state["last_ts"]).cast("timestamp_ntz")
        n0 = F.when(same, n0 - F.lit(state["n_at_last"])).otherwise(n0)
        s0 = F.when(same, s0 - F.lit(state["total_at_last"]).cast("decimal(38,4)")).otherwise(s0)
    count = n0 + F.col("prior_count")
    total = s0 + F.col("prior_sum")
    prior = prior.select("loaded_at", F.when(count > 0, total.cast("double") / count.cast("double")).alias("prior_mean"),
                         total.cast("decimal(28,4)").alias("_total"), count.alias("_count"))
    alerts = silver.join(prior, "loaded_at").where(
        above_mean(F.col("revenue"), factor, F.col("_total"), F.col("_count"))
    ).select(*SILVER_COLUMNS, "prior_mean")
    return alerts, prior


def stream_revenue_anomalies(feed: DataFrame, alerts_path: str, state_path: str, checkpoint: str,
                             factor: float = 2.0, trigger: dict | None = None) -> StreamingQuery:
    """Flag arriving Silver rows above ``factor`` x the mean revenue of all rows loaded before them.

    The running totals live in a small table with one row per batch; a batch
    reads the row of the batch before it, so re-running a batch after a
    restart recomputes the same alerts and state, which replace its earlier
    output.
    """
    trigger = trigger or DEFAULT_TRIGGER
    spark = feed.sparkSession

    def previous_state(batch_id: int) -> dict:
        empty = {"n": 0, "total": 0, "last_ts": None, "n_at_last": 0, "total_at_last": 0}
        try:
            states = spark.read.schema(_STATE_SCHEMA).parquet(state_path)
        except AnalysisException as error:
            _only_missing(error)
            return empty
        row = states.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).limit(1).collect()
        return row[0].asDict() if row else empty

    def process(batch: DataFrame, batch_id: int) -> None:
        state = previous_state(batch_id)
        silver = batch.persist()
        # Totals come first: they fill the cache in one pass, while both sides of the alerts' join would each begin to fill it.
        totals = silver.agg(
            F.count(F.lit(1)).alias("n"), F.sum("revenue").cast("decimal(38,4)").alias("total"),
            F.max("loaded_at").alias("last_ts"),
        ).first()
        alerts, _ = flag_against_prior_mean(silver, state, factor)
        alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")
        n, total = state["n"] + totals["n"], (state["total"] or 0) + (totals["total"] or 0)
        last_ts, n_at_last, total_at_last = state["last_ts"], state["n_at_last"], state["total_at_last"]
        if totals["last_ts"] is not None and (last_ts is None or totals["last_ts"] >= last_ts):
            at = silver.where(F.col("loaded_at") == F.lit(totals["last_ts"])).agg(
                F.count(F.lit(1)).alias("n"), F.sum("revenue").cast("decimal(38,4)").alias("s")).first()
            if last_ts is not None and totals["last_ts"] == last_ts:
                n_at_last, total_at_last = n_at_last + at["n"], total_at_last + (at["s"] or 0)
            else:
                n_at_last, total_at_last = at["n"], at["s"] or 0
            last_ts = totals["last_ts"]
        spark.createDataFrame(
            [(batch_id, n, total, last_ts, n_at_last, total_at_last)], _STATE_SCHEMA
        ).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        silver.unpersist()

    query = (
        to_silver(feed).writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return _finish(query, trigger)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path).select(*SILVER_COLUMNS, "prior_mean")


# DuckDB references over ``silver`` (Silver of the whole feed): the state the
# streams reach once the whole table has been read.
STREAM_STORE_DAILY_REVENUE_SQL = """
SELECT store_id, sale_date, CAST(sum(revenue) AS DECIMAL(28,4)) AS day_revenue,
       CAST(sum(units_sold) AS BIGINT) AS day_units, count(*) AS n_rows
FROM silver WHERE CAST(loaded_at AS DATE) - sale_date <= 7
GROUP BY store_id, sale_date
"""

STREAM_REVENUE_ANOMALIES_SQL = """
WITH t AS (SELECT loaded_at, sum(revenue) AS s, count(*) AS c FROM silver GROUP BY loaded_at),
     p AS (SELECT loaded_at,
                  sum(s) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
                  sum(c) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pc
           FROM t)
SELECT s.*, CAST(p.ps AS DOUBLE) / p.pc AS prior_mean
FROM silver s JOIN p USING (loaded_at)
WHERE p.pc > 0 AND s.revenue * CAST(p.pc AS DECIMAL(15,0)) > 2 * p.ps
"""
