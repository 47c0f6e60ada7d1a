"""Column expressions over words and shingles, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \\x09-\\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    A plain reference inside a higher-order function can be inlined by the
    optimizer and then runs again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), "")


def plain_words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, so that case, punctuation and line breaks don't matter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+"), "")


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` words, in text order; shorter texts give an empty array."""
    return F.when(
        F.size(words) >= width,
        F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width))),
    ).otherwise(F.array().cast("array<bigint>"))


def words_in_repeats(words: Column, width: int) -> Column:
    """How many words lie in a run of ``width`` words that the array holds twice or more, first copies included."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = F.filter(rows, lambda x, k: (x["h"] == F.when(k > 0, F.get(rows, k - 1)["h"]))
                            | (x["h"] == F.get(rows, k + 1)["h"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            reach = F.transform(starts, lambda s, k: F.least(F.lit(width), F.get(starts, k + 1) - s))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(ordered, repeated), total)

    return let(
        window_hashes(words, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )
