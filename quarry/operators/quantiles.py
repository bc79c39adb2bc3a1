"""Exact quantiles from a distributed sort of distinct values.

Rows are first reduced to (group, value, count), so a value that fills most of
a column is one row.  These rows are range-sorted; running counts within each
sorted partition, shifted by the counts of the partitions before it, give the
ranks that a value covers.  No task holds more than its range of distinct
values, and the method is the same at every size.

Quantiles are linearly interpolated at position p * (n - 1) (0-based), like
``percentile``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def quantile_table(df: DataFrame, group_cols: Sequence[str], x: str, probs: Sequence[float]) -> DataFrame:
    """One row per (group, p): ``value`` = the exact p quantile of non-null x."""
    groups = list(group_cols)
    counted = (df.select(*groups, F.col(x).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
               .groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__count")))
    ordered = cut_lineage(counted.orderBy(*groups, "__v").withColumn("__part", F.spark_partition_id()))
    # One row per group and sorted partition.
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*groups, "__part").agg(F.sum("__count").alias("__pc"))
             .select(*[F.col(g).alias(f"__of_{g}") for g in groups], F.col("__part").alias("__of_part"),
                     F.coalesce(F.sum("__pc").over(earlier), F.lit(0)).alias("__start"),
                     F.sum("__pc").over(whole).alias("__n")))
    same = [F.col("__part") == F.col("__of_part"), *[F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in groups]]
    before = Window.partitionBy(*groups, "__part").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ordered.join(parts, same).withColumn(
        "__first", F.col("__start") + F.coalesce(F.sum("__count").over(before), F.lit(0)))
    # Each p needs the values at two ranks; a value row answers those it covers.
    last = F.col("__first") + F.col("__count") - 1
    wanted = F.lit([float(p) for p in probs])

    def covers(p, step: int):
        rank = F.least(F.floor(p * (F.col("__n") - 1)) + step, F.col("__n") - 1)
        return rank.between(F.col("__first"), last)

    hits = ranked.select(*groups, "__v", "__n", "__first", "__count", F.explode(
        F.filter(wanted, lambda p: covers(p, 0) | covers(p, 1))).alias("p"))
    ends = hits.groupBy(*groups, "p").agg(
        F.max("__n").alias("__n"), F.max(F.when(covers(F.col("p"), 0), F.col("__v"))).alias("__low"),
        F.max(F.when(covers(F.col("p"), 1), F.col("__v"))).alias("__high"))
    position = F.col("p") * (F.col("__n") - 1)
    share = position - F.floor(position)
    return ends.select(*groups, "p", F.when(share == 0, F.col("__low")).otherwise(
        F.col("__low") + share * (F.col("__high") - F.col("__low"))).alias("value"))
