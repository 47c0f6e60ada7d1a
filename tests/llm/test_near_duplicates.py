import itertools
import random

import numpy as np
import xxhash

from shelfwise.llm import simhash
from shelfwise.llm.components import connected_components
from shelfwise.llm.jobs import near_duplicate_groups


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lower) if w]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each, by repeated search."""
    out = {}
    for n in sorted(nodes):
        if n not in out:
            todo = [n]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = n
                    todo += linked[x]
    return out


def by_hand(prints, distance=4):
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype="u8")
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    return groups(ids, {i: [ids[j] for j in np.flatnonzero(near[k])] for k, i in enumerate(ids)})


def test_groups_equal_comparing_all_pairs(spark, data_dir, texts):
    rows = near_duplicate_groups(spark, data_dir).collect()
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == by_hand(prints)


def test_odd_rows(spark, documents):
    docs = documents("a b c d e", "A  B\tc\nd E", None, "", "one", (None, "a b c d e"), (4, "a b c d e"), (9, "é è ê ë ì í"))
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs.withColumnRenamed("lang", "print")).collect()}
    assert got == {(0, 0), (1, 0), (2, 2), (3, 2), (4, 0), (None, None), (9, 9)}
    kept = simhash.first_of_each_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, None, 9} and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_of_crowded_and_scattered_fingerprints(spark):
    """Clusters around a few centres, searched with each way of treating common keys."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for c in centres:
        values |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(25)}
    prints = spark.createDataFrame([(_signed(v),) for v in values], "print long")
    for distance, crowded in ((4, 4000), (4, 3), (3, 5), (1, 4000)):
        want = by_hand({_signed(v): v for v in values}, distance)
        found = {r["node"]: r["component"] for r in connected_components(simhash.near_pairs(prints, distance, crowded=crowded)).collect()}
        assert {v: found.get(v, v) for v in want} == want, (distance, crowded)


def test_any_thresholds_of_a_plan_find_all_pairs():
    rng = np.random.default_rng(5)
    sample = rng.integers(0, 1 << 63, 500, dtype="u8")
    for n in (10, 10**5, 10**8, 10**11):
        parts = simhash.plan_parts(sample, n)
        assert sorted(itertools.chain(*[p.bits for p in parts])) == list(range(64))
        assert sum(p.differ for p in parts) == 4 - len(parts) + 1


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1040)] + [(5000, 2000 + k) for k in range(50)] + [(7, 7)]
    linked = {n: set() for e in links for n in e}
    for a, b in links:
        linked[a].add(b), linked[b].add(a)
    want = {n: g for n, g in groups(linked, linked).items() if linked[n] - {n}}
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
