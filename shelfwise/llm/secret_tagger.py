"""Secrets in text: fixed patterns, and a sequence model that learns from them.

A linear-chain conditional random field tags words as the beginning of a secret,
its inside or outside.  It sees a word's shape, the words beside it and how
the whole text looks.  Every word is tagged.  Where a word's own score for outside
outweighs all that its neighbours' tags could add, the best tagging has it outside,
so only the words between such ones need decoding, which is exact.  The model is
trained on what the fixed patterns find in a bounded sample.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}+")
_WORD = re.compile(r"\S+")
_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
_EDGES = "\"'`.,;:!?()[]{}<>|*#&%$="
SIZE, PER_WORD = 1024, 10
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all secrets that a fixed pattern finds, in order."""
    out = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if ":" in text or "=" in text:
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    return sorted(out)


def _name(kind: str, value: object) -> int:
    return zlib.crc32(f"{kind} {value}".encode("utf-8", "replace")) % SIZE


_DIGITS, _HEX_DIGITS = str.maketrans("", "", "0123456789"), frozenset("0123456789abcdef")


def _shape(core: str, low: str) -> tuple:
    """What a word looks like, coarsely enough for most words to share it; ``low`` is its lower-case form."""
    size, characters = len(core), set(core)
    digits = 0 if core.isalpha() else size - len(core.translate(_DIGITS))
    changes = len(_CHANGE.findall(core)) if digits or core != low else 0
    kinds = (digits == size, core.isalnum(), low == core, core.upper() == core, characters <= _HEX_DIGITS)
    return min(size, 48) // 4, kinds, 5 * digits // max(1, size), min(len(characters), 24) // 3, min(changes, 6)


@functools.cache
def _own(shape: tuple) -> list[int]:
    """The numbers of the features that a word of this shape has by itself."""
    length, kinds, digits, distinct, changes = shape
    return [0, _name("length", length), _name("kinds", kinds), _name("kinds and length", (kinds, length // 2)),
            _name("digits", digits), _name("distinct", distinct), _name("changes", changes)]


def _near(low: str) -> tuple[int, int, int]:
    """The numbers of a word's features for the next word, for the one after that if nothing is between, and for the one before."""
    h = zlib.crc32(low.encode("utf-8", "replace"))
    return h % SIZE, (h >> 10) % SIZE, (h >> 20) % SIZE


def features(words: list[str], k: int, look: int) -> list[int]:
    """The numbers of the ``PER_WORD`` features of word ``k``."""
    last, second, after = (words[i].strip(_EDGES).lower() if 0 <= i < len(words) else "" for i in (k - 1, k - 2, k + 1))
    core = words[k].strip(_EDGES)
    return [*_own(_shape(core, core.lower())), _near(last)[0] if last else _near(second)[1], _near(after)[2], _name("look", look)]


def look_of(text: str) -> int:
    """How much the text looks like code or settings, from 0 to 3."""
    return min(3, int(1000 * (text.count("=") + text.count("{")) / max(1, len(text))))


class _Scores(dict):
    """Numbers of words, to which belong the number of their shape and those of their features for other words."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.codes = weights, array("q")
        self.shapes: dict[tuple, int] = {}
        self.own = np.zeros((0, 3))  # tag scores by shape

    def __missing__(self, word: str) -> int:
        k = self[word] = len(self)
        core = word.strip(_EDGES)
        low = core.lower()
        shape = self.shapes.setdefault(_shape(core, low), len(self.shapes))
        before, second, after = _near(low)
        self.codes.extend((shape, before if low else -1, second, after))
        return k

    def of(self, words: list[str], look: int) -> np.ndarray:
        """The tag scores of all words of a text."""
        if len(self) > 200_000:
            self.clear()
            self.codes = array("q")
        ids = np.fromiter(map(self.__getitem__, ["", "", *words, ""]), int, len(words) + 3)
        if len(self.own) < len(self.shapes):
            self.own = np.array([self.weights[_own(s)].sum(axis=0) for s in self.shapes])
        codes = np.frombuffer(self.codes, np.int64).reshape(-1, 4)[ids]
        before = np.where(codes[1:-2, 1] < 0, codes[:-3, 2], codes[1:-2, 1])
        return self.own[codes[2:-1, 0]] + self.weights[before] + self.weights[codes[3:, 3]] + self.weights[_name("look", look)]


class Tagger:
    """A linear-chain conditional random field over three tags."""

    def __init__(self, words: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.words = np.zeros((SIZE, 3)) if words is None else words
        self.steps = np.zeros((4, 3)) if steps is None else steps  # the last row: from the start of a text
        self.scores = _Scores(self.words)

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
        """Maximise the likelihood of runs, each the features and tags of its words and its weight, by adaptive gradient steps."""
        if not runs:
            return self
        n, longest = len(runs), max(len(t) for _, t, _ in runs)
        x, y, there = np.zeros((n, longest, PER_WORD), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for k, (a, b, _) in enumerate(runs):
            x[k, :len(b)], y[k, :len(b)], there[k, :len(b)] = a, b, True
        seen_words, seen_steps = np.full((SIZE, 3), 1e-8), np.full((4, 3), 1e-8)
        target = np.eye(3)[y] * there[..., None]
        weight = np.array([w for _, _, w in runs], float)[:, None, None]
        # Secrets are rare among all words; measured against all of them they would weigh less than the decay.
        total = max(1, (y != OUTSIDE).sum())
        for _ in range(rounds):
            score = self.words[x].sum(axis=2)
            forward = np.zeros((n, longest, 3))
            forward[:, 0] = score[:, 0] + self.steps[3]
            for t in range(1, longest):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.steps[None, :3], axis=1) + score[:, t]
                forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
            whole = np.logaddexp.reduce(forward[:, -1], axis=1)
            backward, moves = np.zeros((n, longest, 3)), np.zeros((4, 3))
            for t in range(longest - 1, 0, -1):
                ahead = self.steps[None, :3] + (score[:, t] + backward[:, t])[:, None, :]
                pair = np.exp(forward[:, t - 1, :, None] + ahead - whole[:, None, None]) * there[:, t, None, None] * weight
                moves[:3] += pair.sum(axis=0)
                np.subtract.at(moves, (y[:, t - 1][there[:, t]], y[:, t][there[:, t]]), weight[there[:, t], 0, 0])
                backward[:, t - 1] = np.where(there[:, t, None], np.logaddexp.reduce(ahead, axis=2), backward[:, t])
            chance = np.exp(forward + backward - whole[:, None, None]) * there[..., None]
            error = (chance - target) * weight
            moves[3] = error[:, 0].sum(axis=0)
            slope = np.stack([np.bincount(x.ravel(), np.repeat(error[..., c].ravel(), PER_WORD), SIZE) for c in range(3)], axis=1)
            slope, moves = slope / total + decay * self.words, moves / total + decay * self.steps
            seen_words += slope**2
            seen_steps += moves**2
            self.words -= rate * slope / np.sqrt(seen_words)
            self.steps -= rate * moves / np.sqrt(seen_steps)
        return self

    def tags(self, x: np.ndarray) -> list[int]:
        """The most likely tags of words with features ``x``."""
        return self._best(self.words[x].sum(axis=1), self.steps[3], np.zeros(3))

    def _best(self, score: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[int]:
        """The best tags (Viterbi), with what the steps to the first and from the last word add."""
        back, best = [], score[0] + first
        for s in score[1:]:
            ways = best[:, None] + self.steps[:3]
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + s
        out = [int((best + last).argmax())]
        for b in reversed(back):
            out.append(int(b[out[-1]]))
        return out[::-1]

    def tags_of(self, words: list[str], look: int) -> dict[int, int]:
        """The most likely tags of a text's words, without those outside."""
        if not words:
            return {}
        score, steps = self.scores.of(words, look), self.steps
        gain = (steps - steps[:, :1]).max(axis=0) + (steps[:3] - steps[0]).max(axis=1).clip(0)
        open_ = np.flatnonzero((score[:, :1] - score[:, 1:] <= gain[1:] + 1e-9).any(axis=1))
        out = {}
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            a, b = int(run[0]), int(run[-1]) + 1
            tags = self._best(score[a:b], steps[OUTSIDE if a else 3], steps[:3, OUTSIDE] if b < len(words) else np.zeros(3))
            out.update((a + k, t) for k, t in enumerate(tags) if t != OUTSIDE)
        return out


def labelled(text: str, every: int = 1, longest: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Pieces of a text with tags from the fixed patterns, and weights: all with a secret, and one in ``every`` of the others."""
    # Of an assignment only the value is secret.
    spans = [(_ASSIGN.match(text, a).start(1) if k == 0 else a, b) for a, k, b in fixed_spans(text)]
    found, words, look, at = list(_WORD.finditer(text)), text.split(), look_of(text), 0
    spans.sort()
    tags, held = [], None
    for m in found:
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        span = spans[at] if at < len(spans) and spans[at][0] < m.end() else None
        tags.append(OUTSIDE if span is None else INSIDE if span is held else BEGIN)
        held = span
    for k in range(0, len(words), longest):
        own = tags[k:k + longest]
        secret = any(own)
        if secret or zlib.crc32(" ".join(words[k:k + longest]).encode("utf-8", "replace")) % every == 0:
            yield np.array([features(words, i, look) for i in range(k, k + len(own))]), np.array(own), 1 if secret else every


def train_tagger(docs: DataFrame, sample_rows: int = 20_000, most_runs: int = 5000) -> Tagger:
    """A tagger from at most ``most_runs`` runs of the ``sample_rows`` documents whose ids hash lowest."""
    last = docs.where("doc_id is not null").select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(sample_rows).agg(F.max("h"), F.count("*")).head()
    last, every = last[0], 1 + last[1] // 1000

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(h, x.ravel().tolist(), y.tolist(), w) for h, t in zip(b["h"].to_pylist(), b["text"]) for x, y, w in labelled(t.as_py() or "", every)]
            columns = [pa.array([r[k] for r in found], t) for k, t in enumerate((pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["h", "x", "y", "weight"])

    if last is None:
        return Tagger()
    rows = (docs.select(F.xxhash64("doc_id").alias("h"), F.col("text").cast("string")).where(F.col("h") <= last)
            .mapInArrow(runs, "h long, x array<bigint>, y array<bigint>, weight long").orderBy("h", "x", "y").limit(most_runs).collect())
    return Tagger().fit([(np.array(r["x"]).reshape(-1, PER_WORD), np.array(r["y"]), r["weight"]) for r in rows])


def tagged_spans(text: str, tagger: Tagger, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Secrets that the tagger finds outside the ``known`` ones."""
    tags = tagger.tags_of(text.split(), look_of(text))
    if not tags:
        return []
    found, out, at = [], [], 0
    for k, m in enumerate(_WORD.finditer(text)):
        if k in tags:
            word = m[0]
            start, end = m.start() + len(word) - len(word.lstrip(_EDGES)), m.end() - len(word) + len(word.rstrip(_EDGES))
            if tags[k] == INSIDE and k - 1 in tags:
                found[-1] = (found[-1][0], 3, end)
            else:
                found.append((start, 3, end))
    for start, kind, end in found:
        while at < len(known) and known[at][2] <= start:
            at += 1
        if start < end and not any(k[0] < end and start < k[2] for k in known[at:at + 8]):
            out.append((start, kind, end))
    return out


def secrets(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id, spans, added``: secrets by fixed pattern, and those that the tagger adds.

    A place is ``start, kind, end`` in code points, the end exclusive, with the
    kind's number in ``KINDS``.  A null or empty text has none.  Without a given
    ``tagger`` one is trained on a sample of ``docs``.
    """
    tagger = tagger or train_tagger(docs)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [dict(start=a, kind=k, end=b) for a, k, b in spans]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, added = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = fixed_spans(text)
                fixed.append(rows(known))
                added.append(rows(tagged_spans(text, tagger, known)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fixed, kind), pa.array(added, kind)], ["doc_id", "spans", "added"])

    span = "array<struct<start: int, kind: int, end: int>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, spans {span}, added {span}")
