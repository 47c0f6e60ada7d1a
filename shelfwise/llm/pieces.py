"""Encoding of texts with a sentencepiece model, and decoding of the ids."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunk_table import ChunkTable, blocks, text_bytes

#: The character that stands for a space in pieces.
MARK = "▁"


class PieceEncoder:
    """Encodes texts by marked words: a run of spaces and what follows it.

    No piece of most models holds a space mark after another character, and then no
    merge crosses the place where a marked word begins.  Models that have such pieces,
    change the text before they split it, or add no mark in front encode whole texts.
    """

    def __init__(self, path: str, most_words: int) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.processor = SentencePieceProcessor(model_file=path)
        model = ModelProto.FromString(self.processor.serialized_model_proto())
        how = model.normalizer_spec
        self.by_words = (
            how.add_dummy_prefix and how.escape_whitespaces and not how.remove_extra_whitespaces and not how.precompiled_charsmap
            and model.trainer_spec.byte_fallback and not model.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in p.piece.lstrip(MARK) or p.type == p.USER_DEFINED for p in model.pieces))
        self.table = ChunkTable(self._encode_words, most_words)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # The processor puts a mark in front itself; of a space alone it would leave nothing.
        found = self.processor.encode([w[1:] for w in words], num_threads=1)
        return [ids if len(w) > 1 else [self.processor.piece_to_id(MARK)] for w, ids in zip(words, found)]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin, with the end; null and empty texts have none."""
        if not self.by_words:
            found = self.processor.encode(pc.fill_null(texts, "").to_pylist(), num_threads=1)
            ends = np.cumsum([0, *map(len, found)])
            return np.fromiter((i for ids in found for i in ids), "<u4", ends[-1]), ends
        marked = pc.binary_join_element_wise(" ", pc.replace_substring(texts, MARK, " "), "")
        data, begins = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked))
        spaces = data == 32
        after_space = np.concatenate(([False], spaces[:-1]))[: len(data)]
        after_space[begins[:-1][begins[:-1] < len(data)]] = False
        starts = np.flatnonzero(spaces & ~after_space)
        ids, at = self.table.ids(data, starts)
        return ids, at[np.searchsorted(starts, begins)]


@functools.cache
def piece_encoder(path: str, most_words: int = 200_000) -> PieceEncoder:
    """The encoder of a model file; each Python worker has one, which its tasks share."""
    return PieceEncoder(path, most_words)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every document, as the sentencepiece library encodes whole texts.

    ``model`` is a model file that the executors can read.  Begin and end ids aren't
    added.  A null or empty text has no ids; repeated rows are each encoded, and other
    columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in blocks(batch):
                ids, at = encoder.encode(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: the library's text for each row's ids; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_encoder(model).processor
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ends = pc.fill_null(pc.list_value_length(part["ids"]), 0).to_numpy(zero_copy_only=False).cumsum()
                flat = part["ids"].flatten().to_numpy(zero_copy_only=False)
                texts = [processor.decode(own.tolist()) if len(own) else "" for own in np.split(flat, ends)[:-1]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
