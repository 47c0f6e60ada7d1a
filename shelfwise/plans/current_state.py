"""Current-state sales table: the latest delivery of every record.

The feed re-delivers records, sometimes corrected.  The current state keeps,
per record_id, the row with the greatest ``loaded_at`` (a fixed order of the
remaining columns breaks exact ties), *before* cleaning: a record whose
latest delivery fails Silver's rules is absent from the current Silver view,
and no earlier version comes back.

Merging a batch appends the latest delivery of each of its records, so a small
batch never rewrites the table and is written by as many tasks as it needs.  Readers
take the latest delivery among all batches, which makes merging free of
order and harmless to repeat.  ``compact_current_state`` reduces the table to one row
per record now and then.  A log of merged batches lets a restarted job go on
after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import repeated_records
from shelfwise.operators.silver import to_silver
from shelfwise.schema import BUSINESS_COLUMNS, POS_SALES_COLUMNS
from shelfwise.sources.layers import LayerStore

STATE_TABLE = "cpg_sales_current_raw"
BATCH_LOG_TABLE = "cpg_sales_current_batches"


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per record_id: its delivery with the greatest loaded_at.

    Spark sorts the rows by record for a ``max`` over a struct.  They are dealt out by
    record first, since most records come once: reducing them where they are read
    would sort all rows of an input split in memory and leave about as many.
    """
    others = [c for c in POS_SALES_COLUMNS if c not in ("record_id", "loaded_at")]
    best = F.max(F.struct("loaded_at", *others)).alias("_latest")
    return rows.repartition("record_id").groupBy("record_id").agg(best).select(
        "record_id", *[F.col(f"_latest.{c}").alias(c) for c in others], F.col("_latest.loaded_at").alias("loaded_at")
    ).select(*POS_SALES_COLUMNS)


def current_silver(state: DataFrame) -> DataFrame:
    """Silver rows of the current state: cleaned latest deliveries, one per record."""
    return to_silver(state.select(*POS_SALES_COLUMNS))


def merge_batch(store: LayerStore, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch into the state unless ``batch_id`` is already merged.

    Returns True when the batch was merged now.  A stop between the two writes
    leaves the batch out of the log; merging it again changes nothing.
    """
    if store.exists(BATCH_LOG_TABLE) and not store.read(BATCH_LOG_TABLE).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    store.write(latest_deliveries(batch.select(*POS_SALES_COLUMNS)), STATE_TABLE, mode="append")
    store.write(store.spark.createDataFrame([(batch_id,)], "batch_id string"), BATCH_LOG_TABLE, mode="append")
    return True


def compact_current_state(store: LayerStore) -> DataFrame:
    """Write a new version of the state with one row per record; return its scan."""
    return store.write(latest_deliveries(store.read(STATE_TABLE)), STATE_TABLE)


def load_batches(feed: DataFrame) -> list[tuple[str, DataFrame]]:
    """The feed by year of loading, in order, each with an id that changes if its rows do."""
    year = F.coalesce(F.year("loaded_at"), F.lit(0))
    rows = feed.groupBy(year.alias("year")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*POS_SALES_COLUMNS).cast("decimal(38,0)")).alias("sum")).orderBy("year").collect()
    return [(f"{r['year']}-{r['n']}-{r['sum']}", feed.where(year == r["year"])) for r in rows]


def changed_deliveries(feed: DataFrame) -> DataFrame:
    """Earlier deliveries of a record whose business values differ from its current version.

    Only records delivered more than once are compared.  Every delivery meets its record's latest delivery (one row per
    record_id), so each row has exactly one partner however often a
    record is delivered; the join is keyed on record_id and streams the feed.
    ``changed_columns`` lists, in file order, the business columns whose value
    differs (nulls compare equal to nulls).  A delivery equal to the current
    version in every business column is not a change.  Repeated copies of the
    same earlier delivery are counted in ``n_deliveries``; rows without a
    record_id belong to no record and are left out.
    """
    feed = repeated_records(feed)
    current = latest_deliveries(feed)
    cur = current.select(
        "record_id",
        F.col("loaded_at").alias("current_loaded_at"),
        *[F.col(c).alias(f"_cur_{c}") for c in BUSINESS_COLUMNS],
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in BUSINESS_COLUMNS]),
        lambda name: name.isNotNull(),
    )
    pairs = feed.join(cur, "record_id").select(
        "record_id", "loaded_at", "current_loaded_at", changed.alias("changed_columns")
    )
    return (
        pairs.where(F.size("changed_columns") > 0)
        .groupBy("record_id", "loaded_at", "current_loaded_at", "changed_columns")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
    )


def current_sales(store: LayerStore) -> DataFrame:
    """Current Silver from the stored state."""
    return current_silver(latest_deliveries(store.read(STATE_TABLE)))


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in POS_SALES_COLUMNS if c not in ("record_id", "loaded_at"))

# DuckDB reference: the latest delivery of each record, then Silver's rules.
LATEST_DELIVERIES_SQL = f"""
SELECT * FROM pos_sales
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC NULLS LAST, {_ORDER}) = 1
"""


def upsert_redelivered_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge what is new in the dataset's sales feed into its current state; return current Silver.

    Each dataset folder has a state of its own.
    """
    from shelfwise.sources.tables import read_pos_sales

    store = LayerStore(spark).of_dataset("current-state", data_dir)
    for batch_id, batch in load_batches(read_pos_sales(spark, data_dir)):
        merge_batch(store, batch, batch_id)
    return current_sales(store)


def current_state_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier deliveries that differ from their record's current version, with the changed columns."""
    from shelfwise.sources.tables import read_pos_sales

    return changed_deliveries(read_pos_sales(spark, data_dir))


_CHANGED = ", ".join(
    f"CASE WHEN p.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in BUSINESS_COLUMNS
)

# DuckDB reference: every delivery against its record's latest delivery.
CHANGED_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT p.record_id, p.loaded_at, c.loaded_at AS current_loaded_at,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
  FROM pos_sales p JOIN latest c ON p.record_id = c.record_id)
SELECT record_id, loaded_at, current_loaded_at, changed_columns, count(*) AS n_deliveries
FROM d WHERE len(changed_columns) > 0
GROUP BY record_id, loaded_at, current_loaded_at, changed_columns
"""
