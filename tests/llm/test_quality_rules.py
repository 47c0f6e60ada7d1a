import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.llm.jobs import quality_report
from shelfwise.llm.quality_rules import COUNTS, judge, learn_rules, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark, data_dir, texts):
    rows = quality_report(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = by_hand(texts[r["doc_id"]])
        assert tuple(r[c] for c in COUNTS) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_odd_texts(documents):
    odd = [None, "", " \t\r\n", "\u00a0 \u2003x", "a b c d e f g h " * 3, "x " * 5000, "é#😀 \x0b&\x1c<", "a\na\n\na \n b\na", " ".join(map(str, range(9))) + " 0 1 2 3 4 5 6 7"]
    got = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in measure(documents(*odd).withColumn("n_words", F.lit("own"))).collect()}
    assert got == {k: by_hand(t or "") for k, t in enumerate(odd)}


def test_rules_find_a_known_boundary_on_held_out_rows(spark, documents):
    """Made-up labels: texts with many marks are bad, and one label in fifty is wrong."""
    text = lambda k, bad: " ".join(f"word{k}x{j}" + ("!!" if bad else "") for j in range(30))
    bad = lambda k: k % 3 == 0
    docs = documents(*[text(k, bad(k)) for k in range(900)])
    labels = spark.createDataFrame([(k, int(not bad(k)) ^ (k % 50 == 0), 0) for k in range(600)] + [(None, 1, 0), (5, None, 0), (10_000, 0, 0)], "doc_id long, quality int, toxic int")
    judged = {r["doc_id"]: r["kept"] for r in judge(docs, labels).select("doc_id", "kept").collect()}
    assert all(judged[k] == (not bad(k)) for k in range(600, 900))


def test_without_labels_the_base_conditions_decide(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(" ".join(map(str, range(30))), "short", None)
    assert [r["kept"] for r in judge(docs, labels).orderBy("doc_id").collect()] == [True, False, False]
    assert judge(docs.limit(0), labels).count() == 0
    assert learn_rules(measure(docs).withColumn("quality", F.lit(0))) == []
