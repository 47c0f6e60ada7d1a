"""Corpus jobs over the tables of a dataset folder: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    filter_audit,
    line_dedup,
    packing,
    page_text,
    personal_data,
    pieces,
    quality_rules,
    secret_tagger,
    simhash,
    token_files,
    url_rules,
    whitening,
)
from shelfwise.session import checkpoint_root

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _places(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined in order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...], counted: int) -> DataFrame:
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kinds[k]}")
    return found.select("doc_id", *[count(k) for k in range(counted)], F.sha2(_places(F.col("spans"), kinds), 256).alias("base_sha256"),
                        _places(F.sort_array(F.concat("spans", "added")), kinds).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data per document; counts and hash cover the fixed patterns, ``spans`` also what was learned."""
    return _span_report(personal_data.personal_data(_table(spark, data_dir, "documents")), personal_data.KINDS, 4)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets per document; counts and hash cover the fixed patterns, ``spans`` also what the tagger adds."""
    return _span_report(secret_tagger.secrets(_table(spark, data_dir, "documents")), secret_tagger.KINDS, 3)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics per document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "rule")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return packing.packed(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and index what is read back."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder)
    return token_files.read_tokens(spark, folder)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with later copies of long repeated line runs cut from their texts."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each crawled page and its length in code points."""
    found = page_text.main_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    counts = filter_audit.failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.interactions(counts)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def piece_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes of each document's sentencepiece ids and of the text that they decode to."""
    model = _vocabulary("piece_bpe_32k.model")
    found = pieces.decode_ids(pieces.encode_texts(_table(spark, data_dir, "documents"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
