"""Products that stores sell on the same day more often than chance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def _rows_of(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of some baskets lie, and how many each has."""
    sizes = offsets[rows + 1] - offsets[rows]
    return np.arange(sizes.sum()) + np.repeat(offsets[rows] - np.cumsum(sizes) + sizes, sizes), sizes


def _by_item(offsets: np.ndarray, items: np.ndarray, n: int) -> list[np.ndarray]:
    """For each item the baskets that hold it."""
    baskets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(items, kind="stable")
    return np.split(baskets[order], np.cumsum(np.bincount(items, minlength=n))[:-1])


def sets_in_baskets(offsets: np.ndarray, items: np.ndarray, n: int, partners: list[np.ndarray] | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """How often items 0 to n-1 share a basket: first item, second item, third items and their counts.

    Without ``partners`` pairs are counted, with a second item of -1.  With them, which are the later items that
    each item is often sold with, triples of which all pairs are frequent.
    """
    for first, rows in enumerate(_by_item(offsets, items, n)):
        if not len(rows) or (partners is not None and len(partners[first]) < 2):
            continue
        places, sizes = _rows_of(offsets, rows)
        near = items[places]
        if partners is None:
            counts = np.bincount(near, minlength=n)
            later = np.flatnonzero(counts[first + 1 :]) + first + 1
            yield first, -1, later, counts[later]
            continue
        # Only the baskets with the first item, and of them only its partners, matter for its triples.
        own = partners[first]
        keep = np.isin(near, own)
        ends = np.concatenate(([0], np.cumsum(np.bincount(np.repeat(np.arange(len(rows)), sizes)[keep], minlength=len(rows)))))
        for second, inner in enumerate(_by_item(ends, small := np.searchsorted(own, near[keep]), len(own))):
            counts = np.bincount(small[_rows_of(ends, inner)[0]], minlength=len(own))
            third = np.flatnonzero(counts[second + 1 :]) + second + 1
            third = third[np.isin(own[third], partners[own[second]])]
            if len(third):
                yield first, int(own[second]), own[third], counts[third]


def _count_sets(baskets: DataFrame, skus: np.ndarray, partners: list[np.ndarray] | None, least: int) -> DataFrame:
    """``a, b, c, n`` for sets of frequent SKUs, by place in ``skus``, on at least ``least`` store-days."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["skus"]
            values = lists.flatten().to_numpy()
            place = np.minimum(np.searchsorted(skus, values), len(skus) - 1)
            known = skus[place] == values
            offsets = np.concatenate(([0], np.cumsum(known)))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            found = list(sets_in_baskets(offsets, place[known], len(skus), partners))
            if found:
                sizes = [len(f[2]) for f in found]
                columns = [np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes), *(np.concatenate([f[k] for f in found]) for k in (2, 3))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "c", "n"])

    rows = baskets.select("skus").mapInArrow(count, "a long, b long, c long, n long")
    return rows.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def products_sold_together(silver: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs and triples of SKUs that a store sells on one day on at least ``min_share`` of all store-days and more often than chance.

    Silver becomes one set of SKUs per store and day.  Only SKUs, and then pairs, that are frequent
    themselves can be part of a frequent set.  Their number depends on the size of the sets and on ``min_share``, not on the
    number of store-days, so tasks get them as a whole and count within their own store-days; sets are never joined.
    """
    spark = silver.sparkSession
    checkpoint_root(spark)
    baskets = silver.where("units_sold > 0").groupBy("store_id", "sale_date").agg(F.collect_set("sku_id").alias("skus")).checkpoint()
    least = max(1, math.ceil(Fraction(str(min_share)) * baskets.count()))
    often = baskets.select(F.explode("skus").alias("sku_id")).groupBy("sku_id").count().where(F.col("count") >= least)
    skus = np.array(sorted(r["sku_id"] for r in often.collect()), dtype=np.int64)
    out = "sku_1 long, sku_2 long, sku_3 long, n_store_days long, expected_store_days double, lift double"
    if len(skus) < 2:
        return spark.createDataFrame([], out)
    pairs = _count_sets(baskets, skus, None, least).toPandas()
    partners = [np.zeros(0, np.int64)] * len(skus)
    for first, own in pairs.groupby("a"):
        partners[first] = np.sort(own["c"].to_numpy())
    triples = _count_sets(baskets, skus, partners, least).toPandas()
    # Places of each set's SKUs; a pair has no third one, which then plays no part in the product below.
    sets = np.concatenate([np.column_stack([pairs["a"], pairs["c"], np.full(len(pairs), -1)]), triples[["a", "b", "c"]].to_numpy()]).astype(np.int64)
    if not len(sets):
        return spark.createDataFrame([], out)
    counts = np.concatenate([pairs["n"], triples["n"]]).astype(np.int64)

    def expected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets))
        for batch in batches:
            for days, sold in zip(batch["days"].to_pylist(), batch["sold"].to_pylist()):
                share = np.zeros(len(skus) + 1)
                share[-1] = 1.0
                ids, n = np.array([s["sku_id"] for s in sold]), np.array([s["n"] for s in sold])
                place = np.minimum(np.searchsorted(skus, ids), len(skus) - 1)
                share[place[skus[place] == ids]] = n[skus[place] == ids] / days
                total += days * share[sets].prod(axis=1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["set", "expected"])

    spans = baskets.groupBy("store_id").agg((F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).alias("days"))
    sold = baskets.select("store_id", F.explode("skus").alias("sku_id")).groupBy("store_id", "sku_id").agg(F.count("*").alias("n"))
    stores = sold.groupBy("store_id").agg(F.collect_list(F.struct("sku_id", "n")).alias("sold")).join(spans, "store_id")
    chance = stores.select("days", "sold").mapInArrow(expected, "set long, expected double").groupBy("set").agg(F.sum("expected").alias("expected")).toPandas()
    chance = chance.set_index("set")["expected"].reindex(range(len(sets)), fill_value=0.0).to_numpy()
    more = counts > chance
    names = [[int(skus[k]) if k >= 0 else None for k in own] for own in sets[more]]
    rows = [(*own, int(n), float(e), float(n / e)) for own, n, e in zip(names, counts[more], chance[more])]
    return spark.createDataFrame(rows, out)


# DuckDB reference over ``silver``, for a share of 0.001.
PRODUCTS_SOLD_TOGETHER_SQL = """
WITH b AS MATERIALIZED (SELECT DISTINCT store_id, sale_date, sku_id FROM silver WHERE units_sold > 0)
, t AS (SELECT count(DISTINCT (store_id, sale_date)) AS all_days FROM b)
, sets AS (
  SELECT x.sku_id AS sku_1, y.sku_id AS sku_2, CAST(NULL AS BIGINT) AS sku_3, count(*) AS n_store_days
  FROM b x JOIN b y ON x.store_id = y.store_id AND x.sale_date = y.sale_date AND x.sku_id < y.sku_id GROUP BY ALL
  UNION ALL
  SELECT x.sku_id, y.sku_id, z.sku_id, count(*)
  FROM b x JOIN b y ON x.store_id = y.store_id AND x.sale_date = y.sale_date AND x.sku_id < y.sku_id
  JOIN b z ON x.store_id = z.store_id AND x.sale_date = z.sale_date AND y.sku_id < z.sku_id GROUP BY ALL)
, often AS (SELECT sets.* FROM sets, t WHERE n_store_days * 1000 >= all_days)
, spans AS (SELECT store_id, CAST(max(sale_date) - min(sale_date) + 1 AS DOUBLE) AS d FROM b GROUP BY store_id)
, sold AS (SELECT store_id, sku_id, count(*) AS n FROM b GROUP BY ALL)
, chance AS (
  SELECT o.*, sum(d * (i.n / d) * (j.n / d) * CASE WHEN o.sku_3 IS NULL THEN 1 ELSE coalesce(k.n, 0) / d END) AS expected_store_days
  FROM often o JOIN sold i ON i.sku_id = o.sku_1 JOIN sold j ON j.sku_id = o.sku_2 AND j.store_id = i.store_id
  LEFT JOIN sold k ON k.sku_id = o.sku_3 AND k.store_id = i.store_id JOIN spans s ON s.store_id = i.store_id GROUP BY ALL)
SELECT *, n_store_days / expected_store_days AS lift FROM chance WHERE n_store_days > expected_store_days
"""
