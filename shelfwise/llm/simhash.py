"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found by a generalised
pigeonhole search.  Correlated bits are grouped into parts, each part gets its
own threshold by dynamic programming over estimated candidate counts, and
fingerprints that are within the threshold in a part are compared in full.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import checkpoint_root


def fingerprint(text: str | None, width: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set if more than half of the shingle hashes, repeats included, have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - width + 1)
    ends = ends[len(words) - last:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), ends.tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(x.as_py()) for x in batch["text"]], dtype="<u8").view("<i8")
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, print``: the fingerprint of each whole text as a signed 64-bit number."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_fingerprints, "doc_id long, print long")


@dataclass(frozen=True)
class Part:
    """A group of fingerprint bits, and how many of them may differ between candidates (-1: never compared)."""

    bits: tuple[int, ...]
    differ: int


def _mask(bits: Iterable[int]) -> int:
    """The signed 64-bit number with these bits set."""
    x = sum(1 << b for b in bits)
    return x - (1 << 64) if x >> 63 else x


def group_bits(sample: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """The 64 bits in ``n_parts`` groups of nearly equal size, correlated bits together."""
    ones = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    ones -= ones.mean(axis=0) if len(ones) else 0
    scale = np.sqrt((ones**2).sum(axis=0)) + 1e-9
    like = np.abs(ones.T @ ones / np.outer(scale, scale))
    left, groups = list(range(64)), []
    for k in range(n_parts):
        group = [left.pop(0)]
        while len(group) < 64 // n_parts + (k < 64 % n_parts):
            group.append(left.pop(int(np.argmax(like[np.ix_(group, left)].sum(axis=0)))))
        groups.append(tuple(sorted(group)))
    return groups


def allot(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """A threshold for each part that add up to ``total`` at the lowest sum of ``costs``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = so_far + c, [*chosen, t]
        best = step
    return best[total]


def plan_parts(sample: np.ndarray, n: int, distance: int = 4) -> list[Part]:
    """Parts and thresholds for finding all pairs of ``n`` fingerprints within ``distance`` bits.

    If the thresholds add up to ``distance`` less the number of parts plus one,
    each such pair is within the threshold in at least one part: otherwise
    it would differ in more than ``distance`` bits.  Candidate counts are
    estimated on the sample's pairs; rows to shuffle count 20 times a comparison.
    """
    plans = []
    pairs = max(1, len(sample) * (len(sample) - 1) / 2)
    for n_parts in range(2, distance + 2):
        groups, costs = group_bits(sample, n_parts), []
        for bits in groups:
            own = sample & np.uint64(_mask(bits) % (1 << 64))
            seen = np.zeros(65)
            for k in range(0, len(own), 512):
                seen += np.bincount(np.bitwise_count(own[k:k + 512, None] ^ own[None, :]).ravel(), minlength=65)
            seen[0] -= len(own)
            cost = {-1: 0.0}
            for t in range(0, min(3, distance - n_parts + 2) + 1):
                near = sum(math.comb(len(bits), j) for j in range(t + 1))
                chance = max(seen[: t + 1].sum() / 2 / pairs, near / 2 ** len(bits))
                cost[t] = n * (1 + near) / 2 + 0.05 * chance * n * (n - 1) / 2
            costs.append(cost)
        total = distance - n_parts + 1
        price, chosen = allot(costs, total)
        plans.append((price, [Part(b, t) for b, t in zip(groups, chosen)]))
    return min(plans, key=lambda p: p[0])[1]


def _ball(bits: Iterable[int], radius: int) -> list[tuple[int, int]]:
    """Each way to flip 1 to ``radius`` of the bits, as (mask of the flipped bits, mask of the highest)."""
    return [(_mask(c), _mask(c[-1:])) for r in range(1, radius + 1) for c in itertools.combinations(sorted(bits), r)]


def near_pairs(prints: DataFrame, distance: int = 4, sample_rows: int = 3000, crowded: int = 4000) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints (column ``print``) within ``distance`` bits.

    A key that over ``crowded`` fingerprints share isn't compared pair by pair.
    Its fingerprints name all numbers within half the distance instead: two are
    near exactly if they name a common number, so linking those that named it to
    the smallest of them keeps every component, at a cost in proportion to their number.
    For an odd distance such links are verified pair by pair.
    """
    n = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("print"), "print").limit(sample_rows).collect()], dtype="<i8").view("<u8")
    parts = [(k, p) for k, p in enumerate(plan_parts(sample, n, distance)) if p.differ >= 0]
    key = lambda p: F.col("print").bitwiseAND(F.lit(_mask(p.bits)))
    own = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), key(p).alias("key")) for k, p in parts])).alias("x")).select("x.part", "x.key", "print")
    probes = own.select("part", "key", "print", F.lit(False).alias("flipped"))
    for k, p in parts:
        if p.differ:
            ways = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(top).alias("top")) for m, top in _ball(p.bits, p.differ)])
            rising = F.filter(ways, lambda w: F.col("print").bitwiseAND(w["top"]) == 0)
            here = key(p)
            keys = F.transform(rising, lambda w: here.bitwiseXOR(w["m"]))
            probes = probes.union(prints.select(F.lit(k), F.explode(keys), "print", F.lit(True)))
    full = own.groupBy("part", "key").count().where(F.col("count") > crowded).select("part", "key").checkpoint()
    any_full = not full.isEmpty()
    mine, theirs = own, probes
    if any_full:
        mine = own.join(full, ["part", "key"], "left_anti")
    near = F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= distance
    links = (mine.alias("l").join(theirs.alias("r"), (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key"))
                                  & near & (F.col("r.flipped") | (F.col("l.print") < F.col("r.print"))))
             .select(F.col("l.print").alias("a"), F.col("r.print").alias("b")))
    if any_full:
        links = links.union(_crowd_links(probes.join(full, ["part", "key"], "left_semi").select("print").distinct(), distance))
    return links.distinct()


def _crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links within a crowd by common numbers at half the distance (rounded up for an odd one)."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(m) for m, _ in _ball(range(64), distance // 2)])
    named = prints.select("print", F.explode(F.transform(flips, lambda m: F.col("print").bitwiseXOR(m))).alias("n"))
    if distance % 2:
        one = F.array(F.lit(0).cast("long"), *[F.lit(m) for m, _ in _ball(range(64), 1)])
        other = named.select("print", F.explode(F.transform(one, lambda m: F.col("n").bitwiseXOR(m))).alias("n")).distinct()
        near = F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= distance
        return (named.alias("l").join(other.alias("r"), (F.col("l.n") == F.col("r.n")) & near & (F.col("l.print") < F.col("r.print")))
                .select(F.col("l.print").alias("a"), F.col("r.print").alias("b")))
    hubs = named.groupBy("n").agg(F.min("print").alias("hub"), F.count("*").alias("c")).where("c > 1")
    return named.join(hubs, "n").where("print <> hub").select(F.col("hub").alias("a"), F.col("print").alias("b"))


def near_duplicates(docs: DataFrame, distance: int = 4) -> DataFrame:
    """``doc_id, print, component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable by links.  Null and empty
    texts have fingerprint 0 and are linked like any other.  A null id has a
    fingerprint but no component.  Repeated rows of an id share its component.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs).checkpoint()
    first = found.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    named = near_pairs(first.select("print"), distance)
    links = (named.join(first.select(F.col("print").alias("a"), F.col("first").alias("x")), "a")
             .join(first.select(F.col("print").alias("b"), F.col("first").alias("y")), "b"))
    same = (found.where("doc_id is not null").groupBy("doc_id").agg(F.min("print").alias("p"), F.max("print").alias("q"))
            .where("p <> q").select("doc_id"))
    repeated = (found.join(same, "doc_id", "left_semi").join(first, "print").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")).union(repeated))
    merged = first.join(groups, first["first"] == groups["node"], "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return found.join(merged, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame, distance: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each component one row with the smallest id stays, and all rows without an id."""
    others = near_duplicates(docs, distance).where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])
