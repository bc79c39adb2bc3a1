"""Distributed ranks, seeded splits and folds.

A rank over a whole table (or a whole class) with ``row_number()`` over a
window without ``partitionBy`` would pull every row into one task.  Instead
rows are first assigned to ordered buckets -- by a uniform hash or by
approximate quantiles of the order column -- so that the bucket order agrees
with the row order.  Exact counts per bucket become offsets through a running
sum over the small (class x bucket) table; each bucket is then ranked in
parallel and shifted by its offset.  The result is the exact global rank.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_uniform


def uniform_bucket(u: Column, buckets: int) -> Column:
    """Bucket of a value in [0, 1): monotone in ``u``."""
    return F.least(F.floor(u * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def quantile_bucket(df: DataFrame, col: str, buckets: int = 256,
                    rel_error: float = 0.001) -> tuple[DataFrame, str]:
    """Adds ``__bucket`` monotone in ``col`` using approximate quantile splits.

    Only the ``buckets`` split points reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, rel_error) if buckets > 1 else []
    splits = sorted(set(float(c) for c in cuts if c is not None and not math.isnan(c)))
    splits = [-math.inf] + splits + [math.inf]
    out = Bucketizer(splits=splits, inputCol="__bucket_in", outputCol="__bucket",
                     handleInvalid="keep") \
        .transform(df.withColumn("__bucket_in", F.col(col).cast("double"))) \
        .drop("__bucket_in")
    return out.withColumn("__bucket", F.col("__bucket").cast("int")), "__bucket"


def rank_with_buckets(df: DataFrame, partition_cols: Sequence[str], bucket_col: str,
                      order_cols: Sequence, rank_name: str = "rank0") -> DataFrame:
    """0-based rank of each row within ``partition_cols`` by ``order_cols``.

    ``bucket_col`` must be non-decreasing in ``order_cols`` within a partition.
    """
    parts = list(partition_cols)
    counts = df.groupBy(*parts, bucket_col).agg(F.count(F.lit(1)).alias("__bn"))
    prefix = Window.partitionBy(*parts).orderBy(bucket_col) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__bn").over(prefix), F.lit(0))) \
                    .drop("__bn")
    within = Window.partitionBy(*parts, bucket_col).orderBy(*order_cols)
    # offsets has one row per (partition, bucket): its size is fixed by the
    # bucket count, not by the data.
    return (df.join(F.broadcast(offsets), [*parts, bucket_col])
              .withColumn(rank_name, (F.row_number().over(within) - 1 + F.col("__offset"))
                          .cast("bigint"))
              .drop("__offset"))


ROWS_PER_BUCKET = 500_000


def seeded_rank(df: DataFrame, key_col: str, seed: int, partition_cols: Sequence[str] = (),
                buckets: int = 1024, u_name: str = "u") -> DataFrame:
    """Adds ``u`` = md5 uniform of ``seed:key`` and ``rank0``, the 0-based
    rank by (u, key) within ``partition_cols``.

    Each partition gets at least ``buckets`` buckets, more for large ones, so
    a bucket holds about ``ROWS_PER_BUCKET`` rows at most: u is uniform, so
    equal-width buckets of u are equally full.
    """
    parts = list(partition_cols)
    with_u = df.withColumn(u_name, md5_uniform(seed, F.col(key_col)))
    sizes = with_u.groupBy(*parts).agg(F.count(F.lit(1)).alias("__size"))
    width = F.greatest(F.lit(buckets), F.ceil(F.col("__size") / F.lit(ROWS_PER_BUCKET))).cast("int")
    # one row per partition value: bounded by the number of classes
    sized = with_u.join(F.broadcast(sizes.select(*parts, width.alias("__nb"))), parts) if parts \
        else with_u.withColumn("__nb", sizes.select(width).scalar())
    bucketed = sized.withColumn(
        "__bucket", F.least(F.floor(F.col(u_name) * F.col("__nb")), F.col("__nb") - 1).cast("int"))
    return rank_with_buckets(bucketed.drop("__nb"), parts, "__bucket",
                             [F.col(u_name), F.col(key_col)]).drop("__bucket")


def stratified_holdout(df: DataFrame, key_col: str, class_col: str, test_size: float,
                       seed: int = 42, side_col: str = "side") -> DataFrame:
    """Exact-size seeded hold-out: within each class the first
    ceil(test_size * class size) rows by (u, key) are 'test'."""
    ranked = seeded_rank(df, key_col, seed, [class_col])
    sizes = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("__class_n"))
    cut = F.ceil(F.lit(test_size) * F.col("__class_n"))
    return (ranked.join(F.broadcast(sizes), class_col, "left")
                  .withColumn(side_col, F.when(F.col("rank0") < cut, "test").otherwise("train"))
                  .drop("__class_n"))


def stratified_folds(df: DataFrame, key_col: str, class_col: str, k: int,
                     seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Class-balanced folds: rank within class by (u, key), modulo k."""
    ranked = seeded_rank(df, key_col, seed, [class_col])
    return ranked.withColumn(fold_col, (F.col("rank0") % k).cast("int"))


def global_rank(df: DataFrame, order_col: str, rank_name: str = "rank0",
                buckets: int = 256) -> DataFrame:
    """0-based rank of every row by ``order_col`` (then by itself), exact and
    distributed via quantile buckets (more buckets for larger tables)."""
    n = df.count()
    bucketed, b = quantile_bucket(df, order_col, max(buckets, -(-n // ROWS_PER_BUCKET)))
    return rank_with_buckets(bucketed, [], b, [F.col(order_col)], rank_name).drop(b)


def equal_groups(df: DataFrame, order_cols: Sequence, groups: int, name: str = "group_no") -> DataFrame:
    """Cut the rows, sorted by ``order_cols``, into ``groups`` consecutive groups
    numbered from 1.  Their sizes differ by one at most, larger ones first; rows
    that tie may fall into different groups."""
    numbered = row_numbers(df, order_cols, "__place")
    small, larger = divmod(numbered.count(), groups)
    rest = F.col("__place") - larger * (small + 1)
    group = F.when(rest < 0, F.floor(F.col("__place") / (small + 1))).otherwise(
        larger + F.floor(rest / max(small, 1)))
    return numbered.withColumn(name, (group + 1).cast("int")).drop("__place")


def row_numbers(df: DataFrame, order_cols: Sequence, name: str = "row_number") -> DataFrame:
    """0-based position of every row in the total order ``order_cols``.

    A distributed sort (range partitioning) puts rows in order across
    partitions; each row takes its index within its sorted partition, the
    table is checkpointed so those indexes are stable, and per-partition counts
    (one row per partition) become offsets.  Exact, with no single-task window.
    """
    from quarry.session import cut_lineage
    ordered = df.orderBy(*order_cols).withColumn("__mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered).withColumn("__part", F.shiftright("__mid", 33))
    parts = ordered.groupBy("__part").agg(F.min("__mid").alias("__first"),
                                          F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))) \
                   .drop("__n")
    return ordered.join(F.broadcast(offsets), "__part").withColumn(
        name, F.col("__offset") + F.col("__mid") - F.col("__first")) \
        .drop("__part", "__mid", "__first", "__offset")
