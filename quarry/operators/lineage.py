"""Chains of references between rows of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def chain_ends(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """``key, depth, root``: how many references lead from a row to one without
    a reference, and that row's key.

    Both are null where the chain runs into a missing key or a loop.  Keys are
    unique.  Every pass doubles the steps taken, so a chain of n rows takes
    about log2(n) passes; what is open after more steps than there are rows can
    only be a loop.  Resolved rows no longer take part in the joins.
    """
    found = cut_lineage(rows.select(
        F.col(key).alias("key"), F.col(parent).alias("next"), F.col(parent).isNotNull().cast("int").alias("depth"),
        F.when(F.col(parent).isNull(), F.col(key)).alias("root")))
    open_rows, steps, total = found.where("next IS NOT NULL"), 1, found.count()
    while steps <= total and not open_rows.isEmpty():
        ahead = found.select(F.col("key").alias("next"), F.col("next").alias("further"),
                             F.col("depth").alias("more"), F.col("root").alias("end"))
        # Without a row ahead, next becomes null and the root stays null.
        moved = open_rows.join(ahead, "next", "left").select(
            "key", F.col("further").alias("next"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("end").alias("root"))
        found = cut_lineage(found.where("next IS NULL").unionByName(moved))
        open_rows, steps = found.where("next IS NOT NULL"), steps * 2
    return found.select(F.col("key").alias(key), F.when(F.col("root").isNotNull(), F.col("depth")).alias("depth"), "root")
