"""Allow and block rules for URLs by host and path prefix.

A host is turned around and cut at its dots, so that ``www.example.org`` becomes
``org.example.www.``.  A rule's host is then a prefix of the keys of all its
subdomains: an interval in sorted order, and the intervals of several rules are
nested or apart.  URLs and rules are dealt out by ranges of keys, a rule
to each range that its interval meets.  In each range one sweep in key order holds the
rules that are open at the current URL on a stack.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\U0010ffff"
JUDGED = "page_id long, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, its ASCII letters in lower case, and path without query and fragment; both empty if there is no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def longest_rule(open_rules: list[tuple[str, dict[str, tuple[str, str]]]], path: str) -> tuple[str, str] | None:
    """Of the open rules whose path starts ``path`` the longest, host and path together; the longer host on a tie."""
    best, size = None, -1
    for key, by_path in open_rules:
        for own, rule in by_path.items():
            if len(key) + len(own) >= size and path.startswith(own):
                best, size = rule, len(key) + len(own)
    return best


def sweep(urls: pd.DataFrame, rules: pd.DataFrame, default: str) -> pd.DataFrame:
    """Judge the URLs of one range of keys."""
    urls, rules = urls.astype({"host": object, "path": object}).sort_values("key", kind="stable"), rules.sort_values(["key", "path", "verdict"])
    coming = [(key, {r.path: (r.rule, r.verdict) for r in own.itertuples()}) for key, own in rules.groupby("key", sort=True)]
    at, stack, found = 0, [], []
    for key, path in zip(urls["key"], urls["path"]):
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        while at < len(coming) and coming[at][0] <= key:
            if key.startswith(coming[at][0]):
                stack.append(coming[at])
            at += 1
        found.append(longest_rule(stack, path) or (None, default))
    judged = pd.DataFrame(found, index=urls.index, columns=["rule", "verdict"], dtype=object)
    return urls[["page_id", "host", "path"]].join(judged)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", range_rows: int = 100_000, most_ranges: int = 1_000) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains
    if the URL's path starts with the rule's.  The longest one decides; if
    two rows are the same rule with both verdicts, it blocks.  Without a rule the
    verdict is ``default``.  Null URLs have an empty host and path.

    A task judges about ``range_rows`` URLs.  Where that takes more than ``most_ranges`` ranges of keys, each range is
    shared out over several tasks, which all get its rules, so the sample that sets the ranges stays small.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    # Ranges end where a small sample of the URLs says; rows of one host are told apart by path and id.
    place = F.concat("key", F.lit(" "), "path", F.lit(" "), F.coalesce(F.xxhash64("page_id").cast("string"), F.lit("")))
    rows = urls.count()
    tasks = max(1, rows // range_rows)
    n = min(tasks, most_ranges)
    shares = -(-tasks // n)
    share = min(1.0, 50 * n / max(1, rows))
    sample = sorted(r[0] for r in urls.select(place.alias("x")).sample(share, seed=7).collect()) if n > 1 else []
    ends = sorted({sample[len(sample) * k // n] for k in range(1, n)}) if sample else []

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return places.map(lambda x: bisect_right(ends, x)).astype("int32")

    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), "path", "verdict", host_key(F.translate("host", UPPER, LOWER)).alias("key")).distinct()
    dealt = rules.withColumn("range", F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(END))))))
    dealt = dealt.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    own_share = F.pmod(F.hash("page_id", "path"), F.lit(shares))
    return (urls.withColumns({"range": range_of(place), "share": own_share}).groupBy("range", "share").cogroup(dealt.groupBy("range", "share"))
            .applyInPandas(lambda u, r: sweep(u, r, default), JUDGED))
