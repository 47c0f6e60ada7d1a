"""Benchmark decontamination: test items whose text occurs inside training documents.

An item counts as contained when a document holds at least ``share`` of the
item's distinct word shingles.  Items are partitioned by size.  Each partition
has a MinHash sketch length - the number of smallest shingle hashes kept per
item - that is larger than the number of shingles an item of that size may
miss.  A document that contains an item thus always holds some of its sketch,
however long the document is, and the number of sketch hashes it must hold is
known.  Documents found that way are verified by their exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import let, plain_words_of, window_hashes

BROADCAST_ROWS = 500_000
SPARE = 4


def item_shingles(items: DataFrame, width: int = 5) -> DataFrame:
    """Distinct shingles of each item: ``item_id, width, shingle, hash``.

    An item of fewer than ``width`` words is one shingle of all its words; one
    without words has none and is never found.  Repeated rows count once.
    """
    words = items.where("item_id is not null").select("item_id", plain_words_of(F.col("text")).alias("w")).where("size(w) > 0")
    size = F.least(F.lit(width), F.size("w"))
    each = F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))
    return (words.select("item_id", size.alias("width"), F.explode(each).alias("s"))
            .select("item_id", "width", F.array_join("s", " ").alias("shingle"), F.xxhash64("s").alias("hash")).distinct())


def item_sketches(shingles: DataFrame, share: float = 0.8) -> DataFrame:
    """``item_id, hash, needed``: each item's sketch and how many of its hashes a containing document holds at least.

    Sizes are partitioned at powers of two; a partition's sketch length follows from its largest size.
    """
    hashes = shingles.groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("h"))
    size = F.size("h")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    may_miss = lambda n: F.floor((1 - share) * n + F.lit(1e-9)).cast("int")
    length = F.least(size, may_miss(largest) + SPARE)
    return hashes.select("item_id", F.explode(F.slice("h", F.lit(1), length)).alias("hash"),
                         F.greatest(F.lit(1), length - may_miss(size)).alias("needed"))


def _held(docs: DataFrame, widths: list[int]) -> DataFrame:
    """One row for each distinct shingle hash of a document, with the document's words."""
    hashed = lambda w: F.array_distinct(F.flatten(F.array(*[window_hashes(w, n) for n in widths])))
    words = docs.where("doc_id is not null").select("doc_id", plain_words_of(F.col("text")).alias("w"))
    return words.select("doc_id", F.explode(let(F.col("w"), hashed)).alias("hash"))


def _small(table: DataFrame, rows: int) -> DataFrame:
    """Sent to all executors when its counted rows are few; otherwise Spark shuffles both sides."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` for each test item inside a document.

    Case, punctuation and white space don't matter.  Null and empty texts
    contain nothing; repeated rows of either table give one row.  Rows that share an id but not
    a text are looked at one by one, and the one that holds most of the item counts.
    """
    shingles = item_shingles(items, width)
    facts = {r["width"]: r["n"] for r in shingles.groupBy("width").agg(F.count("*").alias("n")).collect()}
    widths, n = sorted(facts) or [width], sum(facts.values())
    sketches = _small(item_sketches(shingles, share), n)
    pairs = (_held(docs, widths).join(sketches, "hash").groupBy("doc_id", "item_id")
             .agg(F.count_distinct("hash").alias("hits"), F.first("needed").alias("needed"))
             .where("hits >= needed").select("doc_id", "item_id"))
    return verified(docs, pairs, shingles, widths, n, share)


def verified(docs: DataFrame, pairs: DataFrame, shingles: DataFrame, widths: list[int], n: int, share: float) -> DataFrame:
    """The candidate ``pairs`` whose document really holds ``share`` of the item's shingles, compared as text."""
    suspects = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    words = suspects.select("doc_id", F.xxhash64("text").alias("version"), plain_words_of(F.col("text")).alias("w"))

    def runs_of(w: Column, k: int) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(w) - (k - 1)), lambda i: F.array_join(F.slice(w, i, k), " "))
        return F.when(F.size(w) >= k, each).otherwise(F.array().cast("array<string>"))

    runs = lambda w: F.array_distinct(F.flatten(F.array(*[runs_of(w, k) for k in widths])))
    held = words.select("doc_id", "version", F.explode(let(F.col("w"), runs)).alias("shingle"))
    sizes = shingles.groupBy("item_id").agg(F.count_distinct("shingle").alias("n_shingles"))
    found = (held.join(_small(shingles.select("item_id", "shingle"), n), "shingle")
             .groupBy("doc_id", "version", "item_id").agg(F.count_distinct("shingle").alias("n_found"))
             .groupBy("doc_id", "item_id").agg(F.max("n_found").alias("n_found")))
    return (found.join(pairs, ["doc_id", "item_id"], "left_semi").join(_small(sizes, n), "item_id")
            .where(F.col("n_found") >= share * F.col("n_shingles") - 1e-9)
            .select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a test item, and any rows with the same id; documents with a null id stay."""
    found = contained_items(docs, items, width, share).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
