"""Retail sales analytics on Spark.

Sales records of many stores and SKUs go through Bronze (raw), Silver (cleaned
and enriched) and Gold (aggregated) tables.  On top of those layers the package
computes trends, seasonality, promotion uplift, revenue anomalies and what-if
revenue projections, profiles and checks the raw feed, and answers whole tables
of plain-language business questions with figures from the data.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune, push down and fuse it.  Jobs that
write tables live in :mod:`shelfwise.plans`; continuous versions of the feed
jobs live in :mod:`shelfwise.streaming`.
"""

__version__ = "0.1.0"
