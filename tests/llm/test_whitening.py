"""Whitening, compared with exact arithmetic and with known eigenvectors."""

from fractions import Fraction

import numpy as np

from shelfwise.llm import whitening
from shelfwise.llm.jobs import whitened_embeddings

VECTORS = "vec_id long, embedding array<float>, n string"


def whole(vectors):
    return np.floor(np.array(vectors, dtype=np.float32).astype(float) * 1024).astype(np.int64) + 100_000


def check(rows, entries):
    """``entries`` by id; every row and statistic is compared with sums of whole numbers."""
    x = np.array(list(entries.values()))
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = {(r["vec_id"], r["component"]): r for r in rows}
    count = min(8, x.shape[1])
    assert len(found) == len(rows) == n * count
    for k, own in entries.items():
        for c in range(1, count + 1):
            r = found[k, c]
            assert (r["n"], r["deviation"]) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums)))
            assert abs(r["explained"] - values[c - 1] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9
    white = np.array([[found[k, c]["whitened"] for c in range(1, count + 1)] for k in entries])
    directions = np.linalg.lstsq(centred, white, rcond=None)[0] * np.sqrt(values[:count])
    assert np.abs(covariance @ directions - directions * values[:count]).max() < 1e-8 * values[0]
    return white


def test_all_embeddings(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = {r[0]: r[1] for r in rows if r[1] is not None and all(e is not None and np.isfinite(e) for e in r[1])}
    found = whitened_embeddings(spark, data_dir)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check(found.collect(), dict(zip(usable, whole(list(usable.values())))))


def test_odd_vectors(spark):
    rng = np.random.default_rng(0)
    good = {k: rng.normal(size=3).astype(np.float32).tolist() for k in range(40)}
    bad = [(50, None), (51, [1.0, None, 2.0]), (52, [1.0, float("nan"), 2.0]), (53, [float("inf")] * 3), (54, [1.0, 2.0]), (55, [])]
    table = spark.createDataFrame([(k, v, "extra") for k, v in [*good.items(), *bad]], VECTORS).repartition(5)
    check(whitening.whiten(table).collect(), dict(zip(good, whole(list(good.values())))))
    for none in (table.limit(0), table.where("vec_id in (50, 51, 55)"), table.where("vec_id = 50")):
        assert whitening.whiten(none).count() == 0


def test_constant_vectors_have_no_whitened_value(spark):
    rows = whitening.whiten(spark.createDataFrame([(k, [1.0, float(k)], "") for k in range(4)], VECTORS)).collect()
    assert len(rows) == 8 and {r["component"] for r in rows if r["whitened"] is None} == {2}
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "")] * 3, VECTORS)).collect()
    assert len(same) == 6 and all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in same)


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(1)
    for values in ([5, 3, 3, 3, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5], [1e6, 1e6 - 1e-3, 1e-3, 2e-3, 0], list(range(1, 40)), [2, 2, 2]):
        values = np.sort(np.array(values, dtype=float))[::-1]
        basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
        for _ in range(3):  # orthogonal to extended precision
            basis = basis @ (1.5 * np.eye(len(values)) - 0.5 * basis.T @ basis)
        matrix = (basis * values) @ basis.T
        got, x = whitening.refined_eigenvectors(matrix)
        assert np.abs(got - values).max() <= 4e-16 * values[0]
        assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-15
        for k, v in enumerate(values):
            alone = np.abs(values - v) > 1e-12 * values[0]
            alone[k] = False
            if alone.sum() == len(values) - 1:  # a simple eigenvalue has one direction
                error = np.abs(np.abs(x[:, k] @ basis[:, k]) - 1)
                off = np.abs(x[:, k] - basis[:, k] * np.sign(x[:, k] @ basis[:, k])).max()
                gap = np.abs(values[alone] - v).min() / values[0]
                assert error < 1e-14 and off < 1e-15 + 1e-18 * len(values) / gap, (v, off, gap)


def test_sums_of_whole_numbers_are_exact(spark):
    far = [(k, [float(1 << 20) + k % 7, -3.5 * k], "") for k in range(1000)]
    r = whitening.whiten(spark.createDataFrame(far, VECTORS).repartition(9)).where("vec_id = 3 and component = 1").head()
    x = whole([v for _, v, _ in far])
    sums = [int(s) for s in x.sum(axis=0)]
    assert Fraction(int(r["deviation"])) == sum((1000 * int(a) - s) ** 2 for a, s in zip(x[3], sums))
