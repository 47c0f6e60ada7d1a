"""Token ids of whole texts from a public tokenizer's vocabulary file."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.chunk_table import ChunkTable, text_bytes

_SPACE, _MARK, _OTHER, _LETTER, _SIGN = 1, 2, 4, 8, 16


def _byte_kinds() -> np.ndarray:
    """What each byte says about its character: ASCII white space, another ASCII character, or the first byte of no white space.

    Of ASCII, letters and digits are told from punctuation.
    Bytes that may begin white space beyond ASCII, and the separators that some libraries take for it, say nothing.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[[*range(9, 14), 32]] = _SPACE
    kinds[[*range(9), *range(14, 28), *range(33, 128)]] = _MARK | _OTHER
    kinds[33:127] |= np.array([_LETTER if chr(k).isalnum() else _SIGN for k in range(33, 127)], np.uint8)
    kinds[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _OTHER
    return kinds


_KINDS = _byte_kinds()


def word_starts(data: np.ndarray, begins: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where chunks begin that the tokenizers encode alike alone and within their text.

    A word begins with the one space before it.  Other white space is a chunk of its own,
    and the last character of a longer run is apart from the rest.  ASCII punctuation is
    apart from the letters and digits beside it, so that a word is the same chunk before a
    comma and a full stop; only an apostrophe keeps what follows, as in ``'s``.  Texts marked
    in ``whole`` stay in one piece.
    """
    kinds = _KINDS[data]
    before = np.concatenate(([0], kinds[:-1]))[: len(kinds)].astype(np.uint8)
    first = begins[:-1][np.diff(begins) > 0]
    before[first] = 0
    words = np.flatnonzero((before == _SPACE) & (kinds & _OTHER > 0))
    starts = (before & _MARK > 0) & (kinds == _SPACE)
    starts |= (before & _LETTER > 0) & (kinds & _SIGN > 0)
    signs = np.flatnonzero((before & _SIGN > 0) & (kinds & _LETTER > 0))
    starts[signs[data[signs - 1] != ord("'")]] = True
    starts[words - 1] = True
    starts[words[data[words - 1] != 32]] = True
    for k in np.flatnonzero(whole):
        starts[begins[k] : begins[k + 1]] = False
    starts[first] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """Encodes texts by their distinct words.

    Both supported kinds of vocabulary split a text at white space and punctuation before
    they merge anything, so the ids of a text are those of its words in a row.
    Texts with ``<|``, which may start a special token, are encoded as a whole.
    """

    def __init__(self, path: str, most_words: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        encode = self.tokenizer.encode_batch_fast
        self.table = ChunkTable(lambda words: [x.ids for x in encode(words, add_special_tokens=False)], most_words)

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin, with the end; ``end_id`` follows each text.  Null texts are empty."""
        data, begins = text_bytes(texts)
        starts = word_starts(data, begins, pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False))
        ids, at = self.table.ids(data, starts)
        at = at[np.searchsorted(starts, begins)]
        if end_id is None:
            return ids, at
        return np.insert(ids, at[1:], np.uint32(end_id)), at + np.arange(len(at))


@functools.cache
def encoder(path: str, most_words: int = 300_000) -> WordEncoder:
    """The encoder of a vocabulary file; each Python worker has one, which its tasks share and which stays in memory."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, most_words)
