"""Revenue anomalies against a mean and spread that exclude the anomalies.

Rows above ``m + k * sd`` are flagged, where m and sd (population) are taken
over the rows not flagged so far; the filter repeats until the flagged set
stops changing.  A flagged set is always "revenue above a threshold", so each
round is one distributed aggregate with a literal threshold, and only three
numbers come back to the driver; the row count of the unflagged rows tells
whether the flagged set changed.  The rounds run over distinct revenue
values with their counts (exact decimal sums of v x n and v^2 x n), stored
once, and Silver is scanned again only to return the flagged rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def revenue_counts(silver: DataFrame) -> DataFrame:
    """Distinct revenue values with their row counts, stored once.

    Every round of the filter only needs counts and moments of revenue below
    a threshold, so the rounds read this table instead of Silver.  Repeated
    values collapse map-side; at worst it is one column of Silver.
    """
    checkpoint_root(silver.sparkSession)
    return silver.groupBy("revenue").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def _moments(counts: DataFrame, threshold: float | None):
    """Row count, mean and population standard deviation of revenue at or under ``threshold``."""
    rows = counts if threshold is None else counts.where(F.col("revenue").cast("double") <= F.lit(threshold))
    v = F.col("revenue")
    agg = rows.agg(
        F.sum("n").alias("n"),
        F.sum(v * F.col("n")).alias("s1"),
        F.sum((v * v) * F.col("n")).alias("s2"),
    ).first()
    n = agg["n"] or 0
    if n == 0:
        return 0, None, None
    mean = float(agg["s1"]) / n
    var = max(float(agg["s2"]) / n - mean * mean, 0.0)
    return n, mean, math.sqrt(var)


def robust_revenue_anomalies(silver: DataFrame, k: float = 3.0) -> DataFrame:
    """Finally flagged Silver rows with final_mean, final_sd and the number of rounds run."""
    rev = F.col("revenue").cast("double")
    counts = revenue_counts(silver)
    total, m, sd = _moments(counts, None)
    if total == 0:
        return silver.where(F.lit(False)).select(
            "*", F.lit(None).cast("double").alias("final_mean"), F.lit(None).cast("double").alias("final_sd"),
            F.lit(None).cast("int").alias("iterations"))
    rounds, flagged_before, seen = 1, 0, {0}
    while True:
        threshold = m + k * sd
        kept, next_m, next_sd = _moments(counts, threshold)
        flagged_now = total - kept
        # For k of 1 or more the flagged set only grows; for smaller ones it can come back to an earlier set.
        if flagged_now == flagged_before or flagged_now in seen:
            break
        rounds += 1
        seen.add(flagged_now)
        flagged_before, m, sd = flagged_now, next_m, next_sd
    return silver.where(rev > F.lit(threshold)).select(
        "*", F.lit(m).alias("final_mean"), F.lit(sd).alias("final_sd"), F.lit(rounds).alias("iterations")
    )
