"""Encoding by marked words, compared with the sentencepiece library on whole texts."""

import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from shelfwise.llm import pieces
from shelfwise.llm.jobs import piece_encoding_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "▁", " a▁ ▁b ", "\n\n x\t\ty \n", "<s> x</s><unk>", "\x00 \x00", "日本 語　中文", "😀👩‍👩‍👧 é é", "a" * 3000, " " * 100 + "b", "tail   "]


def test_all_documents(spark, data_dir, texts):
    processor = SentencePieceProcessor(model_file=MODEL)
    rows = piece_encoding_digests(spark, data_dir).collect()
    assert len(rows) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        ids = processor.encode(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(processor.decode(ids)))


def test_odd_texts(spark):
    processor, rng = SentencePieceProcessor(model_file=MODEL), random.Random(1)
    texts = [None, *ODD, *["".join(rng.choices(" ▁\nab日😀é<s>", k=rng.randrange(12))) for _ in range(2000)]]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)] + [(None, "a b", ""), (3, "again", "")], "doc_id long, text string, ids string")
    encoded = pieces.encode_texts(docs, MODEL)
    rows = pieces.decode_ids(encoded, MODEL).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r["text"] not in ("a b", "again"):
            want = processor.encode(texts[r["doc_id"]] or "")
            assert (r["ids"], r["text"]) == (want, processor.decode(want) if want else "")
    assert pieces.decode_ids(pieces.encode_texts(docs.limit(0), MODEL), MODEL).count() == 0


def test_forgotten_words_are_encoded_again(texts):
    import pyarrow as pa

    some = pa.array([*list(texts.values())[:50], *ODD, None])
    small, large = (pieces.PieceEncoder(MODEL, n) for n in (3, 10**6))
    for _ in range(2):
        assert [x.tolist() for x in small.encode(some)] == [x.tolist() for x in large.encode(some)]
