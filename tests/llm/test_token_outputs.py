"""Packing and token files, compared with the tokenizers library on whole texts."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import packing, token_files
from shelfwise.llm.jobs import packed_sequences, token_file_index
from shelfwise.llm.tokens import WordEncoder

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
ODD = ["", " ", "  a  b ", "\n\n x\t\ty \n", "don't we'll I'M", "a\x1cb !\x1c! \x85 q\u3000\u2003z\u00a0 \u200b", "x<|endoftext|>  y <|endoftext|>", "é e\u0301 \u0301 İ ΑΣ ΑΣ. ß",
       "1234 12.5% ''s  's \n's", "😀👩‍👩‍👧 中文 文字", "a" * 3000, "\r\n\r\n", "tail   "]


def plain_ids(path, texts, end):
    t = Tokenizer.from_file(path)
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, end], dtype="<u4") for x in texts]


@pytest.mark.parametrize("path", [WORD, BYTE])
@pytest.mark.parametrize("most_words", [0, 10, 10_000])
def test_word_by_word_ids_equal_whole_text_ids(path, most_words, texts):
    some = [*ODD, None, *itertools.islice(texts.values(), 60)]
    coder = WordEncoder(path, most_words)
    for texts in (some, some[:5], random_texts(3000)):
        for end in (None, 7):
            ids, at = coder.encode(pa.array(texts, pa.string()), end)
            for text, a, b, want in zip(texts, at, at[1:], plain_ids(path, texts, 7)):
                assert ids[a:b].tolist() == want[: None if end else -1].tolist(), text


def random_texts(n):
    """Short texts full of the places where words and white space meet."""
    rng = random.Random(n)
    parts = [*"  \n\t\r\x0b\x1cab.'1-", "'s", "\u00a0", "\u3000", "\u2009", "\x85", "é", "中", "\u0301", "“", "😀", "Σ", "Ä"]
    return ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(n)]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_words_beside_punctuation_are_encoded_once(path):
    coder = WordEncoder(path, 100)
    coder.encode(pa.array([" word, word. word! word; word? word: word) word"]))
    assert set(coder.table.known) == {" word", *",.!;?:)"}


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_around_punctuation(path):
    rng = random.Random(1)
    parts = [*" \n\x00aSt19.,!'\"(-_<=>|", "'s", "'S", "'ll", "é", "\u0301", "\u0338", "\u0345", "’", "Σ", "²", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    ids, at = WordEncoder(path, 10_000).encode(pa.array(texts), 7)
    for text, a, b, want in zip(texts, at, at[1:], plain_ids(path, texts, 7)):
        assert ids[a:b].tolist() == want.tolist(), text


def check_pieces(rows, ids, window):
    """Every id lies in one piece, and sequences have no gaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert set(by_doc) == set(ids)
    for d, pieces in by_doc.items():
        at = 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            assert p["start"] == at and p["length"] > 0 and p["doc_tokens"] == len(ids[d])
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[d][p["start"]:at].tobytes())
        assert at == len(ids[d])
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= window
    return len(by_sequence)


def test_packed_documents(spark, data_dir, texts):
    ids = dict(zip(texts, plain_ids(WORD, texts.values(), 2)))
    n = check_pieces(packed_sequences(spark, data_dir).collect(), ids, 4096)
    assert sum(map(len, ids.values())) > 0.98 * 4096 * (n - 1)


@pytest.mark.parametrize("length", [1100, 1366, 2000, 5000])
def test_documents_without_sentence_ends_fill_the_sequences(documents, length):
    rows = packing.packed(documents(*["no " * (length - 1)] * 60).coalesce(1), WORD).collect()
    assert sum(r["length"] for r in rows) == 60 * length
    assert 60 * length >= 0.98 * 4096 * (len({r["sequence_id"] for r in rows}) - 1)


def test_packing_in_small_blocks(documents):
    texts = [*ODD, "No stop here " * 200, "One two. Three four! " * 50]
    ids = dict(enumerate(plain_ids(WORD, texts, 2)))
    for block in (1, 100, 10**6):
        check_pieces(packing.packed(documents(*texts).coalesce(1), WORD, window=32, block=block).collect(), ids, 32)
    assert packing.packed(documents("x").limit(0), WORD).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(200):
        places = np.cumsum(rng.integers(1, 9, rng.integers(1, 9)))
        penalties = rng.integers(0, 6, len(places)).astype(float)
        cost = lambda cuts: sum(10 - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(penalties[places.tolist().index(c)] for c in cuts[1:])
        ways = [[0, *c, places[-1]] for n in range(len(places)) for c in itertools.combinations(places[:-1].tolist(), n)]
        best = min(cost(w) for w in ways if all(b - a <= 10 for a, b in zip(w, w[1:])))
        assert cost(packing.choose_cuts(places, penalties, 10)) == best


def test_token_files_round_trip(spark, data_dir, texts):
    start = 0
    rows = sorted(token_file_index(spark, data_dir).collect())
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r, ids in zip(rows, plain_ids(BYTE, [texts[k] for k in sorted(texts)], 0)):
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_from_token_files(spark, documents, scratch_dir):
    docs = documents(*ODD, (100, None), (100, "again"), (None, "no id"))
    token_files.write_tokens(docs, BYTE, f"{scratch_dir}/tokens", shard_bytes=50)
    for k, ids in enumerate(plain_ids(BYTE, ODD, 0)):
        assert token_files.read_document(spark, f"{scratch_dir}/tokens", k).tolist() == ids.tolist()
    assert token_files.read_document(spark, f"{scratch_dir}/tokens", 77) is None
    rows = token_files.read_tokens(spark, f"{scratch_dir}/tokens", with_ids=True).collect()
    assert len(rows) == len(ODD) + 3 and all(len(r["ids"]) == r["n_tokens"] for r in rows)
    token_files.write_tokens(docs.limit(0), BYTE, f"{scratch_dir}/none")
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0
