"""The audit of filter orders, compared with running every order over every document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from shelfwise.llm import filter_audit
from shelfwise.llm.jobs import filter_order_audit


def plain_audit(docs, labels):
    """Rows of the audit by filtering lists of documents; docs are (id, text, source) with ids in ascending order."""
    seen, failing = set(), []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        failing.append((source or "", {f for f, hit in tests.items() if hit}, *labels.get(doc_id, (0, 0))))
    rows = {}
    for part in {f[0] for f in failing}:
        own, by_filter = [f for f in failing if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                by_filter[name] += len(out)
                failed = sum(name in f[1] for f in own)
                rows[part, "".join(order), step] = [len(left), len(out), failed - len(out), sum(f[1] == {name} for f in own),
                                                    sum(f[2] == 1 for f in out), sum(f[3] == 1 for f in out)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(by_filter[order[step - 1]])
    return rows


def as_dict(found):
    assert found.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    rows = found.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): list(r[3:]) for r in rows}


def test_all_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source").orderBy("doc_id").collect()
    labels = {r[0]: tuple(r[1:]) for r in spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    assert as_dict(filter_order_audit(spark, data_dir)) == plain_audit(docs, labels)


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(250))
    docs = [(1, None, None), (2, "", "a"), (3, long, "a"), (4, long, None), (5, long.upper(), "b"), (6, long + " #", "b"), (7, "x " * 300, "b"),
            (8, "É Ü " * 120, "b"), (9, long + "\x1c", "b"), (10, long, "a")]
    labels = {2: (None, 1), 3: (1, None), 4: (1, 0), 10: (1, 1)}
    table = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, source string, part string, fails int")
    known = spark.createDataFrame([(k, *v, "extra") for k, v in labels.items()] * 2 + [(None, 1, 1, "")], "doc_id long, quality int, toxic int, text string")
    assert as_dict(filter_audit.interactions(filter_audit.failure_counts(table, known))) == plain_audit(docs, labels)
    none = filter_audit.interactions(filter_audit.failure_counts(table.limit(0), known))
    assert none.count() == 0


def test_of_repeated_rows_one_is_the_original(spark):
    table = spark.createDataFrame([(1, "x", "a")] * 3 + [(None, "y", "a"), (1, "y", "a")], "doc_id long, text string, source string")
    counts = filter_audit.failure_counts(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r["fails"]: r["n"] for r in counts.where("n > 0").collect()} == {1: 2, 1 | filter_audit.COPY: 3} or pytest.fail(str(counts.collect()))
