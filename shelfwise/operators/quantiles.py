"""Exact quantiles of very large columns without sorting or collecting them.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, and a global sort moves the whole column.  Here the k-th smallest value
is found by narrowing a value window in rounds: an approximate quantile sketch
(``percentile_approx``, merged across tasks) brackets the wanted rank, two
counts check that the rank really lies inside the bracket, and the window
shrinks by a factor of about ``accuracy / 4`` per round.  Once a window holds
at most ``final_rows`` rows it is ranked exactly.  Every
round is a distributed aggregate over the rows and only a few numbers per
wanted rank reach the driver, so the method works however many rows there
are and however often one value repeats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class _Target:
    key: object
    rank: int                 # 0-based rank wanted within its key
    lo: float = -math.inf     # value window known to hold the rank
    hi: float = math.inf
    lo_open: bool = False     # window excludes ``lo`` itself
    hi_open: bool = False
    below: int = 0            # rows of the key under the window
    inside: int = 0           # rows of the key inside the window
    value: float | None = None


def _in_window(t: _Target) -> Column:
    v = F.col("_v")
    cond = F.col("_key").eqNullSafe(F.lit(t.key))
    if t.lo != -math.inf:
        cond = cond & ((v > F.lit(t.lo)) if t.lo_open else (v >= F.lit(t.lo)))
    if t.hi != math.inf:
        cond = cond & ((v < F.lit(t.hi)) if t.hi_open else (v <= F.lit(t.hi)))
    return cond


def _narrow(t: _Target, a: float, b: float, lt_a: int, eq_a: int, lt_b: int, eq_b: int) -> None:
    """Move the window to the part holding the rank, given counts in the window around [a, b]."""
    r = t.rank - t.below
    if r < lt_a:                      # below the bracket
        t.hi, t.hi_open, t.inside = a, True, lt_a
    elif r < lt_a + eq_a:             # the bracket's lower value itself
        t.value = a
    elif r < lt_b:                    # strictly inside the bracket
        t.lo, t.lo_open, t.hi, t.hi_open = a, True, b, True
        t.below, t.inside = t.below + lt_a + eq_a, lt_b - lt_a - eq_a
    elif r < lt_b + eq_b:             # the bracket's upper value itself
        t.value = b
    else:                             # above the bracket
        t.lo, t.lo_open = b, True
        t.below, t.inside = t.below + lt_b + eq_b, t.inside - lt_b - eq_b


def select_ranks(values: DataFrame, wanted: dict[object, Sequence[int]], counts: dict[object, int],
                 final_rows: int = 100_000, accuracy: int = 10_000) -> dict[tuple[object, int], float]:
    """The value at each wanted 0-based rank of each key.

    ``values`` has columns ``_key`` and ``_v`` (double, no nulls); ``counts``
    gives each key's row count.  Each round brackets every open rank with two
    sketch quantiles, then counts the rows under and at both bracket values:
    the rank is then either one of the two values or lies in a window that
    excludes at least one of them, so every round makes progress even when a
    single value fills most of the column.
    """
    v = F.col("_v")
    targets = [_Target(key, r, inside=counts[key]) for key, ranks in wanted.items() for r in ranks]
    while True:
        open_targets = [t for t in targets if t.value is None and t.inside > final_rows]
        if not open_targets:
            break
        brackets = []
        for i, t in enumerate(open_targets):
            rel = (t.rank - t.below) / max(t.inside - 1, 1)
            step = 2.0 / accuracy
            probs = [max(0.0, rel - step), min(1.0, rel + step)]
            brackets.append(F.percentile_approx(F.when(_in_window(t), v), probs, accuracy).alias(f"b{i}"))
        bounds = values.agg(*brackets).first()
        checks = []
        for i, t in enumerate(open_targets):
            a, b = bounds[f"b{i}"]
            win = _in_window(t)
            checks += [
                F.count_if(win & (v < F.lit(a))).alias(f"la{i}"),
                F.count_if(win & (v == F.lit(a))).alias(f"ea{i}"),
                F.count_if(win & (v < F.lit(b))).alias(f"lb{i}"),
                F.count_if(win & (v == F.lit(b))).alias(f"eb{i}"),
            ]
        got = values.agg(*checks).first()
        for i, t in enumerate(open_targets):
            a, b = bounds[f"b{i}"]
            _narrow(t, float(a), float(b), got[f"la{i}"], got[f"ea{i}"], got[f"lb{i}"], got[f"eb{i}"])
    exact: dict[tuple[object, int], float] = {(t.key, t.rank): t.value for t in targets if t.value is not None}
    pending = [(i, t) for i, t in enumerate(targets) if t.value is None]
    if pending:
        # One pass marks each value with all windows it lies in.
        marks = F.array_compact(F.array(*[F.when(_in_window(t), F.lit(i)) for i, t in pending]))
        parts = values.select(F.explode(marks).alias("_t"), "_v")
        pos = F.row_number().over(Window.partitionBy("_t").orderBy("_v"))
        wanted_pos = F.create_map(*[x for i, t in pending for x in (F.lit(i), F.lit(t.rank - t.below + 1))])
        rows = parts.withColumn("_pos", pos).where(F.col("_pos") == wanted_pos[F.col("_t")]).collect()
        picked = {row["_t"]: row["_v"] for row in rows}
        for i, t in pending:
            exact[(t.key, t.rank)] = picked[i]
    return exact


def exact_quantiles(values: DataFrame, probs: Sequence[float], final_rows: int = 100_000,
                    accuracy: int = 10_000) -> dict[object, dict[float, float | None]]:
    """Linear-interpolation quantiles of ``_v`` per ``_key``.

    The quantile at q sits at position (n - 1) x q of the sorted values,
    interpolating between the two neighbouring ranks (as SQL's
    ``percentile_cont``).  Returns ``{key: {q: value}}``; a key without values
    maps every q to None.
    """
    clean = values.where(F.col("_v").isNotNull())
    counts = {r["_key"]: r["n"] for r in clean.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {}
    for key, n in counts.items():
        ranks = set()
        for q in probs:
            pos = (n - 1) * q
            ranks.update({math.floor(pos), math.ceil(pos)})
        wanted[key] = sorted(ranks)
    found = select_ranks(clean, wanted, counts, final_rows, accuracy) if wanted else {}
    out: dict[object, dict[float, float | None]] = {}
    for key, n in counts.items():
        out[key] = {}
        for q in probs:
            pos = (n - 1) * q
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = found[(key, lo)], found[(key, hi)]
            out[key][q] = a + (b - a) * (pos - lo)
    return out
