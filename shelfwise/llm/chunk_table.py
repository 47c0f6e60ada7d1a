"""Ids of many texts at once, from a table of their distinct chunks.

Where a tokenizer never merges across certain places, a text's ids are those of the
chunks between them in a row.  Words repeat, so each distinct chunk of a block of
texts is encoded once, and the ids are joined back by position.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, which bounds a task's memory; none is empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(low, high - low)
        low = high


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end of the last; null texts are empty."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class ChunkTable:
    """Remembers the ids of chunks; ``most_chunks`` bounds its memory, and further chunks are encoded in each block."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], most_chunks: int) -> None:
        self.encode, self.most_chunks = encode, most_chunks
        self.known: dict[str, bytes] = {}

    def ids(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unsigned 32-bit ids of all of ``data``, whose chunks begin at ``starts``, and where each chunk's ids begin, with the end."""
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        places = np.append(starts, len(data)).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        words = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        gaps = [k for k, x in enumerate(found) if x is None]
        if gaps:
            missing = [words[k] for k in gaps]
            new = [array("I", x).tobytes() for x in self.encode(missing)]
            for k, own in zip(gaps, new):
                found[k] = own
            if len(self.known) + len(new) <= self.most_chunks:
                self.known.update(zip(missing, new))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        table = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<u4")))
        spread = table.take(chunks.indices)
        return spread.flatten().to_numpy(zero_copy_only=False), spread.offsets.to_numpy() - spread.offsets[0].as_py()
