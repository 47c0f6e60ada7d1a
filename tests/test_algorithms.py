"""Distributed algorithms against brute force on data small enough to check directly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.approx import approx_distinct_store_sku, approx_revenue_quantiles, approx_top_skus
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.operators.rankings import global_row_number
from shelfwise.operators.robust import robust_revenue_anomalies
from shelfwise.plans.reports import silver_of
from tests.helpers import dataset


def test_exact_quantiles_in_rounds(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.lognormal(3, 1.5, 20_000), 2)
    b = np.concatenate([np.full(9_000, 5.0), rng.normal(0, 1, 3_000)])  # one value holds most rows
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 1.5), ("a", None)]
    df = spark.createDataFrame(rows, "_key string, _v double").repartition(7)
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    # A tiny final window and a coarse sketch force several narrowing rounds.
    got = exact_quantiles(df, probs, final_rows=50, accuracy=100)
    for key, values in (("a", a), ("b", b), ("c", np.array([1.5]))):
        for q in probs:
            assert got[key][q] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12), (key, q)


def _brute_force_robust(values: np.ndarray, k: float):
    flagged = np.zeros(len(values), dtype=bool)
    rounds = 0
    while True:
        rounds += 1
        rest = values[~flagged]
        m, sd = rest.mean(), rest.std()
        new = values > m + k * sd
        if (new == flagged).all():
            return new, m, sd, rounds
        flagged = new


@pytest.mark.parametrize("data,k", [("odd", 3.0), ("sf0.001", 2.0)])
def test_robust_anomalies_match_brute_force(spark, data, k):
    silver = silver_of(spark, dataset(data))
    values = np.array([float(r[0]) for r in silver.select("revenue").collect()])
    flagged, m, sd, rounds = _brute_force_robust(values, k)
    out = robust_revenue_anomalies(silver, k)
    rows = out.collect()
    assert len(rows) == int(flagged.sum())
    assert sorted(float(r.revenue) for r in rows) == sorted(values[flagged].tolist())
    assert rows[0].iterations == rounds
    assert rows[0].final_mean == pytest.approx(m) and rows[0].final_sd == pytest.approx(sd)


def test_robust_anomalies_empty(spark):
    silver = silver_of(spark, dataset("sf0.001")).where("false")
    assert robust_revenue_anomalies(silver).count() == 0


def test_approximations_within_bounds(spark):
    silver = silver_of(spark, dataset("sf0.01"))
    exact = {(r.year, r.month): r.n for r in silver.groupBy("year", "month").agg(
        F.count_distinct("store_id", "sku_id").alias("n")).collect()}
    for r in approx_distinct_store_sku(silver).collect():
        assert abs(r.n_pairs_est - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    revenue = {}
    for r in silver.select("category", "revenue").collect():
        revenue.setdefault(r.category, []).append(float(r.revenue))
    for r in approx_revenue_quantiles(silver).collect():
        vals = np.sort(np.array(revenue[r.category]))
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = np.nonzero(vals == float(est))[0]
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1
    n = silver.count()
    counts = {r.sku_id: r.c for r in silver.groupBy("sku_id").agg(F.count("*").alias("c")).collect()}
    reported = {r.sku_id: r.est_rows for r in approx_top_skus(silver).collect()}
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in reported
        if c < 0.005 * n:
            assert sku not in reported
    for sku, est in reported.items():
        assert abs(est - counts[sku]) <= 0.005 * n


def test_global_row_number_matches_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id")).repartition(9)
    order = [F.desc("v"), F.asc("id")]
    got = global_row_number(df, order, "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())
