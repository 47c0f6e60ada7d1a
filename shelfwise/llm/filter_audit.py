"""How text filters interact: what each removes in every order in which they can run.

A document's failures are a bit mask, so all orders can be judged on the counts per
mask.  A mask's row holds 0 for a filter it fails and "never" for the others; adding
the filter's place in an order and taking the minimum over the filters gives the
step that removes the document.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunk_table import blocks
from shelfwise.session import checkpoint_root

#: The text filters by bit: too short, repetitive, shouting, markup symbols, copy of another text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS, _SYMBOLS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a character's UTF-8 form, all but the first
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def own_failures(text: bytes) -> int:
    """The mask of the filters that a text fails by itself."""
    words = text.split()  # at ASCII white space
    without = lambda some: len(text) - len(text.translate(None, some))
    return ((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
            + 4 * (100 * without(_CAPITALS) > 2 * (len(text) - without(_LATER_BYTES))) + 8 * (without(_SYMBOLS) > 0))


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails, digest`` of every document; ``fails`` lacks the copies, which equal digests reveal."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in blocks(batch):
                texts = [t or b"" for t in some["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["part"], pa.array(map(own_failures, texts), pa.int32()),
                     pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                    ["doc_id", "part", "fails", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        judge, "doc_id long, part string, fails int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents per source and mask, and how many are labelled good or toxic.

    Of all rows with one text, the one with the smallest id is the original and the others
    are copies; a null id comes first, and of repeated rows one is the original.  Copies are counted
    as all rows less the originals, so no text's rows ever meet in one task.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("int").alias("toxic"))
    folder = f"{checkpoint_root(spark)}/judged-texts-{uuid.uuid4().hex}"
    judge_texts(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).write.parquet(folder)
    judged, group = spark.read.parquet(folder), ["part", "fails", "good", "toxic"]
    everyone = judged.groupBy(*group).agg(F.count("*").alias("n"))
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *group)).alias("first"))
    first = first.groupBy(*[F.col(f"first.{c}").alias(c) for c in group]).agg(F.count("*").alias("n"))
    as_copy = F.col("fails").bitwiseOR(COPY)
    rows = everyone.withColumn("fails", as_copy).union(first.withColumn("fails", as_copy).withColumn("n", -F.col("n"))).union(first)
    return rows.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter at each step of each order, and the step (from 0) that removes each mask in each order, ``n`` for none."""
    orders = np.array(list(permutations(range(n))))
    places = np.argsort(orders, axis=1)
    never = np.where(np.arange(1 << n)[:, None] >> np.arange(n) & 1, 0, n)
    return orders, (never[:, None, :] + places[None, :, :]).min(axis=2)


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with the :data:`COUNTS`.

    kept: documents left after the step; removed: those it takes; redundant: those that fail its
    filter but were gone before; unique_fails: those that fail no other filter; good_lost and
    toxic_lost: those it takes that are labelled so; shapley: what its filter takes in all orders
    together.  The number of orders is the factorial of the number of filters.  No counts give no rows.
    """
    n = len(filters)
    orders, steps = removal_steps(n)
    at = np.arange(n)
    taken = (steps[:, :, None] == at).astype(np.int64)  # by mask, order and step
    fails = (np.arange(1 << n)[:, None] >> at & 1)[:, orders]
    gone = fails * (steps[:, :, None] < at)
    names = ["".join(filters[f] for f in order) for order in orders]

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch["part"].to_pylist(), batch["masks"].to_pylist()):
                weights = np.zeros((3, 1 << n), np.int64)
                for m in masks:
                    weights[:, m["fails"]] = m["n"], m["good"], m["toxic"]
                removed, good, toxic = np.tensordot(weights, taken, 1)
                shapley = np.bincount(orders.ravel(), removed.ravel(), n).astype(np.int64)
                found = (weights[0].sum() - removed.cumsum(axis=1), removed, np.tensordot(weights[0], gone, 1),
                         weights[0][1 << orders], good, toxic, shapley[orders])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * orders.size), pa.array(np.repeat(names, n).tolist()), pa.array(np.tile(at + 1, len(orders)), pa.int32()),
                     *[pa.array(c.ravel(), pa.int64()) for c in found]], ["part", "filter_order", "step", *COUNTS])

    masks = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("masks"))
    return masks.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
