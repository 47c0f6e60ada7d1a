"""Repair of region, store size and category: one value per store or SKU, the one that most of its rows hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_value
from shelfwise.operators.quality import CANONICAL_SQL
from shelfwise.session import checkpoint_root

#: The columns to repair and whose property each is.
OWNERS = {"region": "store_id", "store_size": "store_id", "category": "sku_id"}


def found_values(feed: DataFrame) -> DataFrame:
    """``column_name, owner, found_value, n``: rows per store or SKU and canonical value; missing and empty values are null."""
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(o).alias("owner"), F.nullif(canonical_value(c), F.lit("")).alias("found_value"))
                     for c, o in OWNERS.items()])
    raw = feed.groupBy(*dict.fromkeys(OWNERS.values()), *OWNERS).agg(F.count("*").alias("n"))
    return raw.select("n", F.inline(rows)).groupBy("column_name", "owner", "found_value").agg(F.sum("n").alias("n"))


def true_values(found: DataFrame) -> DataFrame:
    """``column_name, owner, repaired_value``: the value of most rows; on a tie the one more common in the table, then the lowest."""
    everywhere = found.where("found_value is not null").groupBy("column_name", "found_value").agg(F.sum("n").alias("in_all"))
    ranked = found.join(everywhere, ["column_name", "found_value"])
    order = F.struct(-F.col("n"), -F.col("in_all"), "found_value")
    return ranked.groupBy("column_name", "owner").agg(F.min(order)["found_value"].alias("repaired_value"))


def repaired_sales(feed: DataFrame, truth: DataFrame) -> DataFrame:
    """Every row of the feed with its three dimension values replaced by the true ones, null where none is known.

    ``truth`` has a row per store or SKU.  It should be stored, so that Spark knows its size and
    broadcasts it if it is small, and otherwise can split the rows of a busy store.
    """
    out = feed.drop(*OWNERS)
    for owner in dict.fromkeys(OWNERS.values()):
        columns = [c for c, o in OWNERS.items() if o == owner]
        own = truth.where(F.col("column_name").isin(columns)).groupBy(F.col("owner").alias(owner)).agg(
            *[F.max(F.when(F.col("column_name") == c, F.col("repaired_value"))).alias(c) for c in columns])
        checkpoint_root(feed.sparkSession)
        out = out.join(own.checkpoint(), owner, "left")
    return out.select(*feed.columns)


def repairs(found: DataFrame, truth: DataFrame) -> DataFrame:
    """Rows changed per column, value found and value put in its place; spelling by case and spaces is no change."""
    changed = found.join(truth, ["column_name", "owner"]).where(~F.col("found_value").eqNullSafe(F.col("repaired_value")))
    return changed.groupBy("column_name", "found_value", "repaired_value").agg(F.sum("n").alias("n_rows"))


REPAIRS_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, v AS found_value, t AS repaired_value, count(*) AS n_rows
FROM (SELECT {owner} AS o, NULLIF({CANONICAL_SQL.format(c=column)}, '') AS v FROM pos_sales)
JOIN (SELECT o, v AS t FROM (SELECT o, v, count(*) AS n, sum(count(*)) OVER (PARTITION BY v) AS a
                             FROM (SELECT {owner} AS o, NULLIF({CANONICAL_SQL.format(c=column)}, '') AS v FROM pos_sales)
                             WHERE v IS NOT NULL GROUP BY o, v)
      QUALIFY row_number() OVER (PARTITION BY o ORDER BY n DESC, a DESC, v) = 1) USING (o)
WHERE v IS DISTINCT FROM t GROUP BY v, t""" for column, owner in OWNERS.items())
