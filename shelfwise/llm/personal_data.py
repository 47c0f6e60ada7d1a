"""Personal data in text: fixed patterns, and identifiers learned from their surroundings.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  They are the seeds of a bootstrapping search: the words around a seed,
alone and with the seed's shape, make lexical patterns, patterns are scored by the
share of known identifiers among what they match, and identifiers by the patterns that
match them.  Patterns of words alone reach identifiers of new shapes.  Confident patterns add identifiers that no fixed pattern knows, which in
turn raise other patterns, until nothing new is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# An address is found from its @, so that long words without one cost nothing more.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGES = ".,;:!?\"'()[]{}<>|*#&%$"
# A word that is not letters alone, with the short groups of digits that follow it.
_EDGE = f"[{re.escape(_EDGES)}]*+"
_IDENTIFIER = re.compile(rf"(?<!\S)(?!{_EDGE}(?:[^\W\d_]++(?:['’-][^\W\d_]++)*+)?{_EDGE}(?!\S))\S++(?:(?<=[0-9]) [0-9]{{2,4}}+(?![^\s.,;:!?)]))*+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all identifiers that a fixed pattern finds, in order."""
    out, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < m.start():
                end = m.end()
                out.append((start, 0, end))
    for m in _IP.finditer(text):
        if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def shape(identifier: str) -> str:
    """The identifier with runs of letters as ``a`` and of digits as ``9``."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", identifier))


def _near_words(text: str, at: int, count: int, ahead: bool) -> list[str]:
    """The ``count`` words before or after a place, whole, however long they are."""
    size = 80
    while True:
        found = (text[at:at + size] if ahead else text[max(0, at - size):at]).split()
        # Only the farthest word can be cut off.
        if len(found) > count or size >= (len(text) - at if ahead else at):
            return found[:count] if ahead else found[-count:]
        size *= 4


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a place: the word before, the two words before, and the word after, each with the shape and alone."""
    before = [w.strip(_EDGES).lower() for w in _near_words(text, start, 2, False)]
    after = [w.strip(_EDGES).lower() for w in _near_words(text, end, 1, True)]
    around = [f"after {w}" for w in before[-1:]] + [f"after {' '.join(before)}"] * (len(before) == 2) + [f"before {w}" for w in after]
    own = shape(text[start:end])
    return [f"{own} {x}" for x in around] + around


def identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int | None]]:
    """``known`` and all other words that are not letters alone, as ``(start, end, kind or None)``."""
    yield from ((a, b, k) for a, k, b in known)
    at = 0
    for m in _IDENTIFIER.finditer(text):
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
        end = m.end() - (len(m[0]) - len(m[0].rstrip(_EDGES)))
        while at < len(known) and known[at][2] <= start:
            at += 1
        if any(map(str.isalnum, text[start:end])) and not (at < len(known) and known[at][0] < end):
            yield start, end, None


_SPAN = "struct<start: int, kind: int, end: int>"
_SEEN = "struct<value: string, kind: int, start: int, end: int, patterns: array<string>>"


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    i, s = pa.int32(), pa.string()
    spans_type = pa.list_(pa.struct([("start", i), ("kind", i), ("end", i)]))
    seen_type = pa.list_(pa.struct([("value", s), ("kind", i), ("start", i), ("end", i), ("patterns", pa.list_(s))]))
    for batch in batches:
        spans, seen = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            known = fixed_spans(text)
            spans.append([dict(start=a, kind=k, end=b) for a, k, b in known])
            seen.append([dict(value=text[a:b], kind=k, start=a, end=b, patterns=contexts(text, a, b)) for a, b, k in identifiers(text, known)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, spans_type), pa.array(seen, seen_type)], ["doc_id", "spans", "seen"])


class _Cores(dict):
    """Words without their edges, in lower case."""

    def __missing__(self, word: str) -> str:
        if len(self) > 200_000:
            self.clear()
        core = self[word] = word.strip(_EDGES).lower()
        return core


def context_sizes(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """``pattern, n``: at how many places of the texts patterns of words alone match, whatever stands there."""
    wanted = {tuple(p.split(" ")[1:]) for p in patterns}
    words, pairs = {w[0] for w in wanted if len(w) == 1}, {w for w in wanted if len(w) == 2}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cores, found = _Cores(), Counter()
        for batch in batches:
            for text in batch["text"]:
                own = [cores[w] for w in (text.as_py() or "").split()]
                found.update(filter(words.__contains__, own))
                found.update(filter(pairs.__contains__, zip(own, own[1:])))
        rows = [(f"{side} {w}", n) for w, n in found.items() if isinstance(w, str) for side in ("after", "before")]
        rows += [(f"after {w[0]} {w[1]}", n) for w, n in found.items() if not isinstance(w, str)]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["pattern", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def learn_identifiers(seen: DataFrame, docs: DataFrame, least_known: int = 3, confidence: float = 0.8) -> DataFrame:
    """``value, kind`` of identifiers that confident patterns find besides the known ones.

    ``seen`` has one row per place in the texts of ``docs``: ``value``, ``kind``
    (null if unknown) and ``patterns``.  A pattern is confident if at least
    ``least_known`` different known identifiers of one kind match it and they make up
    ``confidence`` of all it matches, counting one more.  Patterns with a shape
    compare numbers of identifiers.  Patterns of words alone match any word, so they
    compare numbers of places, and speak only for identifiers with half of their
    places there.  An unknown identifier is accepted if the confident patterns of a
    kind, taken as independent, leave less than ``1 - confidence`` of doubt.  Accepted
    ones count as known in the next round.
    """
    checkpoint_root(seen.sparkSession)
    edges = (seen.select("value", "kind", F.explode("patterns").alias("pattern"))
             .groupBy("value", "pattern").agg(F.max("kind").alias("kind"), F.count("*").alias("places"))).checkpoint()
    alone = F.col("pattern").rlike("^(after|before) ")
    sizes = (edges.groupBy("pattern").agg(F.count("*").alias("n"), F.count("kind").alias("k"), F.sum("places").alias("places"))
             .where((F.col("n") > F.col("k")) & (F.col("n") > least_known))).checkpoint()
    wide = context_sizes(docs, [r["pattern"] for r in sizes.where(alone).select("pattern").toLocalIterator()])
    wide = sizes.where(alone).drop("n").join(wide, "pattern").where(F.col("places") >= confidence * (F.col("n") + 1))
    # Stored first, so that Spark can split the rows of a very common pattern over tasks.
    sizes = sizes.where(~alone).select("pattern", "n").union(wide.select("pattern", "n")).checkpoint()
    edges = edges.join(sizes, "pattern").checkpoint()
    everywhere = seen.join(edges.where(alone & F.col("kind").isNull()).select("value").distinct(), "value", "left_semi")
    everywhere = everywhere.groupBy("value").agg(F.count("*").alias("of"))
    edges = edges.join(everywhere, "value", "left").select(
        "value", "pattern", "kind", "n", F.when(alone, F.col("places")).otherwise(1).alias("weight"),
        (~alone | (2 * F.col("places") >= F.col("of"))).alias("typical")).checkpoint()
    learned = edges.select("value", F.col("kind").alias("new")).limit(0)
    count = 0
    while True:
        now = edges.join(learned, "value", "left").select("value", "pattern", "n", "weight", F.coalesce("kind", "new").alias("kind"))
        sure = (now.where("kind is not null").groupBy("pattern", "kind")
                .agg(F.count("*").alias("k"), F.sum("weight").alias("weight"), F.first("n").alias("n"))
                .withColumn("score", F.least(F.col("weight"), F.col("n")) / (F.col("n") + 1))
                .where((F.col("k") >= least_known) & (F.col("score") >= confidence)).select("pattern", "kind", "score"))
        doubt = (edges.where("kind is null and typical").select("value", "pattern").join(sure, "pattern").groupBy("value", "kind")
                 .agg(F.sum(F.log(1 - F.col("score"))).alias("doubt")).where(F.col("doubt") <= F.log(F.lit(1 - confidence)) + 1e-9))
        new = doubt.groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("new")).union(learned)
        learned = new.groupBy("value").agg(F.min("new").alias("new")).checkpoint()
        if (found := learned.count()) == count:
            return learned.withColumnRenamed("new", "kind")
        count = found


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, added`` of each document: places by fixed pattern, and those that learned patterns add.

    A place is ``start, kind, end`` in code points, the end exclusive, with the
    kind's number in ``KINDS``.  A null or empty text has none.  Rows that
    repeat an id must have the same text.
    """
    checkpoint_root(docs.sparkSession)
    found = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .mapInArrow(_scan, f"doc_id long, spans array<{_SPAN}>, seen array<{_SEEN}>").checkpoint())
    places = found.select("doc_id", F.explode("seen").alias("s")).select("doc_id", "s.*")
    learned = learn_identifiers(places.select("value", "kind", "patterns"), docs)
    added = (places.where("kind is null").drop("kind").join(learned, "value").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("added")))
    return found.select("doc_id", "spans").join(added, "doc_id", "left").select(
        "doc_id", "spans", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")).alias("added"))
