"""Removal of line runs that a corpus holds more than once.

Documents are sequences of line ids.  Prefix doubling, as in building a suffix
array, ranks the suffixes by their first 1, 2, 4, ... lines: a rank of twice
the length is the pair of the ranks of its halves.  Only equality of ranks
matters here, so a rank is a hash rather than an ordinal, and suffixes whose
beginning is unique leave after each round.  Two ranks that overlap stand for a
run of any length; suffixes that agree in them are an interval of the suffix
array with at least that common prefix.  In each interval the first run in
document order stays and the others are deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import let
from shelfwise.session import checkpoint_root

LINES = "doc_id long, version long, pos int, id binary, ahead int, back int"


def runs_of(words: list[int], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line the length of the shortest run of ``least_words`` words that starts there, and that ends there; 0 for none.

    Blank lines neither start nor end a run.
    """
    sums, at = np.concatenate(([0], np.cumsum(words))), np.arange(len(words))
    end = np.searchsorted(sums, sums[:-1] + least_words)
    start = np.searchsorted(sums, sums[1:] - least_words, side="right") - 1
    full = np.array(words) > 0
    return np.where(full & (end <= len(words)), end - at, 0), np.where(full & (start >= 0), at + 1 - start, 0)


def _lines(least_words: int):
    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, pos, names, ahead, back = [], [], [], [], [], []
            for doc_id, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
                own = (text.as_py() or "").split("\n")
                a, b = runs_of([len(x.split()) for x in own], least_words)
                ids += [doc_id] * len(own)
                versions += [version] * len(own)
                pos += range(len(own))
                names += [xxhash.xxh3_128_digest(x.encode()) for x in own]
                ahead.append(a)
                back.append(b)
            whole = lambda x: pa.array(np.concatenate(x) if x else [], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(pos, pa.int32()), pa.array(names, pa.binary()), whole(ahead), whole(back)],
                ["doc_id", "version", "pos", "id", "ahead", "back"])

    return lines


def _repeated(ranks: DataFrame) -> DataFrame:
    """Rows whose rank occurs more than once.

    The counts are stored first: Spark splits the rows of a very common rank over
    several tasks only if neither side of the join is still being aggregated.
    """
    often = ranks.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank").checkpoint()
    return ranks.join(often, "rank", "left_semi")


def later_copies(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id, version, pos, length``: runs of lines that occur earlier in the corpus.

    Documents are ordered by id.  Rows that share an id are told apart by ``version``, a hash
    of the text, and of equal rows only one is looked at.  ``pos`` counts lines from
    0.  The runs cover every line of every repeated run of at
    least ``least_words`` words, except the run's first occurrence and what
    overlaps it.  Blank lines within such a run may stay.  Shorter repeats stay.  Rows without an id are left out.
    """
    checkpoint_root(docs.sparkSession)
    lines = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("string"))
             .mapInArrow(_lines(least_words), LINES))
    ranks = _repeated(lines.withColumnRenamed("id", "rank")).dropDuplicates(["doc_id", "version", "pos"]).checkpoint()
    windows = (ranks.where("ahead > 0").select("doc_id", "version", "pos", F.col("ahead").alias("length"))
               .union(ranks.where("back > 0").select("doc_id", "version", F.col("pos") - F.col("back") + 1, "back")).distinct()).checkpoint()
    ranks = ranks.select("doc_id", "version", "pos", "rank")
    longest = windows.agg(F.max("length")).head()[0] or 0
    found, size = None, 1
    while size <= longest:
        end = ranks.select("doc_id", "version", F.col("pos").alias("last"), F.col("rank").alias("rank2"))
        runs = (windows.where(F.col("length").between(size, 2 * size - 1)).join(ranks, ["doc_id", "version", "pos"])
                .withColumn("last", F.col("pos") + F.col("length") - size).join(end, ["doc_id", "version", "last"])
                .select("doc_id", "version", "pos", "length", "rank", "rank2"))
        found = runs if found is None else found.union(runs)
        next_ = ranks.select("doc_id", "version", (F.col("pos") - size).alias("pos"), F.col("rank").alias("rank2"))
        if 2 * size <= longest:
            ranks = _repeated(ranks.join(next_, ["doc_id", "version", "pos"]).select(
                "doc_id", "version", "pos", F.unhex(F.md5(F.concat("rank", "rank2"))).alias("rank"))).checkpoint()
        size *= 2
    if found is None:
        return windows
    found = found.checkpoint()
    same = ["length", "rank", "rank2"]
    first = found.groupBy(same).agg(F.min(F.struct("doc_id", "version", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    return (found.join(first, same).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version")) | (F.col("pos") >= F.col("first.pos") + F.col("length")))
            .select("doc_id", "version", "pos", "length"))


def without_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``n_removed_lines``.

    A text without such runs stays as it is, null included.  A document that
    is a later copy as a whole keeps its row, with an empty text or blank lines.
    """
    dropped = (later_copies(docs, least_words).select("doc_id", "version", F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("p"))
               .groupBy("doc_id", "version").agg(F.collect_set("p").alias("lines")))
    rows, cuts = docs.alias("rows"), dropped.alias("cuts")
    text, gone = F.col("rows.text"), F.col("cuts.lines")
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = let(lines, lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))
    cut = F.when(gone.isNull(), text).otherwise(kept)
    same = (F.col("rows.doc_id") == F.col("cuts.doc_id")) & (F.xxhash64(text) == F.col("cuts.version"))
    return rows.join(cuts, same, "left").select(
        *[cut.alias("text") if c == "text" else F.col(f"rows.`{c}`") for c in docs.columns if c != "n_removed_lines"],
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed_lines"))
