"""Packing of tokenized documents into sequences of a fixed window, in order.

The documents of a task form one stream of ids.  Dynamic programming chooses
where to cut it: each window pays for its padding, and each cut inside a
document for the truncation, less at the end of a sentence than elsewhere.  The best
predecessor of a cut is the smallest of a sliding range, kept in a monotone queue,
so the work is in proportion to the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunk_table import blocks
from shelfwise.llm.tokens import WordEncoder, encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
#: Sequences per task are numbered within a range of this size.
TASK_RANGE = 1 << 32
#: Marks that end a sentence in Chinese, Japanese, Arabic, Urdu, Hindi, Armenian, Ethiopic and Burmese.
OTHER_STOPS = "。！？｡؟۔।॥։።၊။…"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cuts from 0 to the last of ``places``, at most ``window`` apart, at the lowest total cost.

    ``places`` are the positions where a cut may be, ascending, the last one
    being the end, with gaps of at most ``window``.  The cost is the padding of each
    window plus the penalty of each cut.  The last window counts like any other.
    """
    spots, cost = [0, *places.tolist()], [0.0] * (len(places) + 1)
    back, queue = [0] * len(spots), deque([(0.0, 0)])
    for k, penalty in enumerate(penalties.tolist(), 1):
        at = spots[k]
        while spots[queue[0][1]] < at - window:
            queue.popleft()
        best, back[k] = queue[0]
        cost[k] = penalty + window - at + best
        value = cost[k] + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
    cuts, k = [], len(spots) - 1
    while k:
        cuts.append(spots[k])
        k = back[k]
    return [0, *cuts[::-1]]


def possible_cuts(lengths: np.ndarray, sentence_ends: np.ndarray, slack: int, sentence: float, inside: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and penalties: document ends are free, sentence ends cost ``sentence``.

    Wherever neither comes for more than ``slack`` ids, places that far apart are added at a
    cost of ``inside``, so no window has to be shorter than its limit by more than ``slack``.
    """
    ends = np.cumsum(lengths)
    places = np.union1d(ends, sentence_ends)
    before = np.concatenate(([0], places[:-1]))
    more = (places - before - 1) // slack
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
    extra = np.repeat(before, more) + (nth + 1) * slack
    penalties = np.full(len(places), sentence)
    penalties[np.searchsorted(places, ends)] = 0.0
    places, penalties = np.concatenate((places, extra)), np.concatenate((penalties, np.full(len(extra), inside)))
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


class Packer:
    """Takes documents one after another and gives the pieces of finished windows."""

    def __init__(self, window: int, stops: np.ndarray, first_sequence: int, sentence: float, inside: float, block: int):
        self.window, self.stops, self.sequence, self.block = window, stops, first_sequence, block  # stops: by id, whether it ends a sentence
        self.sentence, self.inside = sentence, inside
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, ids before this rest, all ids, the rest
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)
        if self.size >= self.block:
            yield from self.flush(False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Cut what is there; unless it is the end of the stream, the last few windows wait for what follows."""
        if not self.size:
            return
        stream = np.concatenate([d[3] for d in self.docs])
        ends = np.flatnonzero(self.stops[stream]) + 1
        cuts = choose_cuts(*possible_cuts(np.array([len(d[3]) for d in self.docs]), ends, max(1, self.window // 128), self.sentence, self.inside), self.window)
        cuts = cuts if last else cuts[:-4] or [0]
        k, at = 0, 0  # the document and where its rest begins in the stream
        for low, high in zip(cuts, cuts[1:]):
            here = low
            while here < high:
                doc_id, before, total, ids = self.docs[k]
                to = min(high, at + len(ids))
                yield doc_id, before + here - at, to - here, zlib.crc32(stream[here:to]), total, self.sequence, here - low
                here = to
                if to == at + len(ids):
                    k, at = k + 1, to
            self.sequence += 1
        rest = self.docs[k:]
        if rest and cuts[-1] > at:
            doc_id, before, total, ids = rest[0]
            rest[0] = doc_id, before + cuts[-1] - at, total, ids[cuts[-1] - at:]
        self.docs, self.size = rest, sum(len(d[3]) for d in rest)


def sentence_stops(coder: WordEncoder, end_id: int) -> np.ndarray:
    """By id, whether it ends a sentence or a document."""
    words = coder.tokenizer.get_vocab()
    stops = np.zeros(max(end_id, *words.values()) + 1, bool)
    stops[[i for w, i in words.items() if w.removesuffix("</w>").strip("\"'`)]").endswith((".", "!", "?"))] + [end_id]] = True
    for mark in OTHER_STOPS:
        ids = coder.tokenizer.encode(mark, add_special_tokens=False).ids
        stops[ids if len(ids) == 1 else []] = True
    return stops


def _pack(path: str, end_id: int, window: int, sentence: float, inside: float, block: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        packer = Packer(window, sentence_stops(coder, end_id), TaskContext.get().partitionId() * TASK_RANGE, sentence, inside, block)
        kinds = [pa.int64()] * 7
        names = [x.split()[0] for x in PIECES.split(", ")]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for part in blocks(batch):
                rows = []
                ids, at = coder.encode(part["text"], end_id)
                for doc_id, own in zip(part["doc_id"].to_pylist(), np.split(ids, at[1:-1])):
                    rows += packer.add(doc_id, own)
                if rows:
                    yield table(rows)
        if rows := list(packer.flush()):
            yield table(rows)

    return pack


def packed(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, sentence: float = 4.0, inside: float = 24.0,
           block: int = 2_000_000) -> DataFrame:
    """The pieces of all documents in sequences of at most ``window`` ids.

    ``tokenizer`` is a vocabulary file that the executors can read.  ``end_id``
    follows each document; a null or empty text is this id alone.  A piece holds
    ``length`` ids of a document from ``start`` on, at ``offset`` of its sequence,
    with their crc32 as little-endian 32-bit numbers.  Documents keep the
    order in which a task reads them.  Padding stays around a hundredth of a sequence; one sequence of a task can be shorter.
    ``block`` is the number of ids cut at a time, which bounds a task's memory.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pack(tokenizer, end_id, window, sentence, inside, block), PIECES)
