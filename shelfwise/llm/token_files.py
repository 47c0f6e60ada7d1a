"""Files of token ids in which each document can be read alone.

A file set has a ``shards`` table and a ``dictionary`` table, both Parquet, so
that any store Spark can write will do.  A row of ``shards`` holds documents in
ascending order of id: their ids, the number of ids of each, the byte offset of
each and their bytes.  A document's token ids, as little-endian 16- or 32-bit
numbers, are one zstandard frame.  All frames share one trained dictionary, which
makes short documents small, and each shard names it by its hash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chunk_table import blocks
from shelfwise.llm.tokens import encoder

SHARDS = "part int, number int, dictionary string, width int, doc_ids array<bigint>, sizes array<bigint>, offsets array<bigint>, frames binary"
BROADCAST_SHARDS = 1_000_000


def _ids(path: str, end_id: int, texts: pa.StringArray) -> list[np.ndarray]:
    ids, at = encoder(path).encode(texts, end_id)
    return np.split(ids, at[1:-1])


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, width: int, sample_rows: int = 1000, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the ids of ``sample_rows`` documents, those whose ids hash lowest.

    At most 16,384 ids of each are used.  Too few documents give an empty one.
    """
    chosen = [r[0] for r in docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows).collect()]

    def serialized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for some in blocks(b):
                ids = [x[:16_384].astype(f"<u{width}").tobytes() for x in _ids(tokenizer, end_id, some["text"])]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    found = docs.where(F.col("doc_id").isin(chosen)).select("text").mapInArrow(serialized, "ids binary").collect()
    try:
        return zstandard.train_dictionary(size, [bytes(r[0]) for r in found]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # it needs more than a few samples
        return b""


def _packer(dictionary: bytes, level: int):
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=level, dict_data=shared)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, level: int = 3, shard_bytes: int = 4 << 20) -> None:
    """Encode all documents and write them to ``folder``, which must not exist yet.

    ``end_id`` follows each document; a null or empty text is this id alone.
    Rows without an id come first.
    """
    width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(docs, tokenizer, end_id, width)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _packer(dictionary, level).compress
        part, number = TaskContext.get().partitionId(), 0
        ids, sizes, frames, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            values = [part, number, name, width, ids, sizes, offsets, b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], [x.split()[0] for x in SHARDS.split(", ")])

        for batch in batches:
            for some in blocks(batch):
                for doc_id, own in zip(some["doc_id"].to_pylist(), _ids(tokenizer, end_id, some["text"])):
                    frame = compress(own.astype(f"<u{width}").tobytes())
                    ids.append(doc_id), sizes.append(len(own)), frames.append(frame)
                    held += len(frame)
                    if held >= shard_bytes:
                        yield shard()
                        number += 1
                        ids, sizes, frames, held = [], [], [], 0
        if ids:
            yield shard()

    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARDS)
     .write.option("compression", "uncompressed").parquet(f"{folder}/shards"))


def _dictionaries(spark: SparkSession, folder: str) -> dict[str, bytes]:
    return {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}


def read_frame(frame: bytes, dictionary: bytes, width: int) -> np.ndarray:
    """The ids of one document."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(frame), dtype=f"<u{width}").astype("<u4")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, of which only its own frame leaves the files; null if there is none."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    rows = (spark.read.parquet(f"{folder}/shards").where(F.array_contains("doc_ids", F.lit(doc_id))).withColumn("at", at)
            .select("dictionary", "width", F.expr("substring(frames, int(offsets[at - 1]) + 1, int(coalesce(get(offsets, at), length(frames)) - offsets[at - 1]))").alias("frame"))
            .head(1))
    return read_frame(bytes(rows[0]["frame"]), _dictionaries(spark, folder)[rows[0]["dictionary"]], rows[0]["width"]) if rows else None


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of all documents in a file set, and their ``ids`` if asked for.

    ``start`` is the number of ids of all documents before it.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    sizes = shards.select("part", "number", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = F.expr("coalesce(sum(n) over (order by part, number rows between unbounded preceding and 1 preceding), 0)")
    starts = sizes.withColumn("before", before).select("part", "number", "before")
    if sizes.count() <= BROADCAST_SHARDS:
        starts = F.broadcast(starts)
    known = _dictionaries(spark, folder)
    out = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<bigint>" * with_ids

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None) for k, d in known.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch[c][row] for c in batch.schema.names}
                frames, offsets = r["frames"].as_buffer(), r["offsets"].as_py()
                decompress, width = readers[r["dictionary"].as_py()].decompress, r["width"].as_py()
                own = [np.frombuffer(decompress(frames[a:b]), dtype=f"<u{width}").astype("<u4") for a, b in zip(offsets, [*offsets[1:], frames.size])]
                sizes = np.array([len(x) for x in own])
                columns = [r["doc_ids"].values, pa.array(r["before"].as_py() + np.cumsum(sizes) - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(x) for x in own], pa.int64())]
                columns += [pa.array([x.astype("i8") for x in own], pa.list_(pa.int64()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in out.split(", ")])

    return shards.join(starts, ["part", "number"]).select("dictionary", "width", "doc_ids", "offsets", "frames", "before").mapInArrow(documents, out)
