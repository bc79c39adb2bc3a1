"""Statistical inference from sufficient statistics.

Spark reduces each group to a handful of sums (count, sum, sum of squares,
higher moments); closed-form statistics are column expressions over those
one-row-per-group tables, and distribution functions that Spark SQL lacks
(Student t, normal quantiles) are Arrow-batched helpers applied to the same
small tables.

Bootstrap resampling works on block summaries: the rows of a group are dealt
in random order over a fixed number of blocks of equal size, each block is
reduced to (count, sum, sum of squares), and every replicate draws as many
blocks as there are, with replacement.  A group with no more rows than blocks
has one row in each, which is the plain bootstrap.  The work is groups x blocks
x replicates, independent of the number of rows, and every row contributes
through its block; each task draws one chunk of replicates with a seeded
generator.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.distributions import (kurtosis_score, normal_upper_tail, skewness_score, t_quantile_udf,
                                            t_two_sided_p_udf)
from quarry.operators.ranking import seeded_rank


def moments(df: DataFrame, group_cols: Sequence[str], x: str) -> DataFrame:
    """n, mean, population and sample SD per group over non-null x."""
    v = F.col(x)
    return df.filter(v.isNotNull()).groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("sd_pop"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("sd_samp"))


def mean_intervals(df: DataFrame, group_cols: Sequence[str], x: str,
                   level: float = 0.95) -> DataFrame:
    """z and t intervals for the mean, plus the one-sided t lower bound."""
    m = df.filter(F.col(x).isNotNull()).groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))
    ok = F.col("n") >= 2
    z = float(_z(1 - (1 - level) / 2))
    se = F.col("sd") / F.sqrt(F.col("n"))
    df_ = (F.col("n") - 1).cast("double")
    q = t_quantile_udf(F.lit(1 - (1 - level) / 2), df_)
    q1 = t_quantile_udf(F.lit(level), df_)
    m = m.withColumn("sd", F.when(ok, F.col("sd"))).withColumn("se", F.when(ok, se)) \
         .withColumn("mean", F.col("mean"))
    m = m.withColumn("__q", F.when(ok, q)).withColumn("__q1", F.when(ok, q1))
    return m.select(*group_cols, "n", "mean", "sd", "se",
                    F.when(ok, F.col("mean") - F.lit(z) * F.col("se")).alias("z_lower"),
                    F.when(ok, F.col("mean") + F.lit(z) * F.col("se")).alias("z_upper"),
                    (F.col("mean") - F.col("__q") * F.col("se")).alias("t_lower"),
                    (F.col("mean") + F.col("__q") * F.col("se")).alias("t_upper"),
                    (F.col("mean") - F.col("__q1") * F.col("se")).alias("t_lower_one"))


def _z(p: float) -> float:
    from quarry.functions.distributions import normal_ppf
    return normal_ppf(p)


def two_group_stats(df: DataFrame, group_col: str, x: str) -> DataFrame:
    """One row with n, mean and sample variance for group true (1) and false (0)."""
    g = F.col(group_col)
    v = F.col(x)
    one, zero = g == F.lit(True), g == F.lit(False)
    return df.filter(v.isNotNull()).agg(
        F.count(F.when(one, v)).alias("n1"), F.count(F.when(zero, v)).alias("n0"),
        F.avg(F.when(one, v)).alias("mean1"), F.avg(F.when(zero, v)).alias("mean0"),
        F.var_samp(F.when(one, v)).alias("var1"), F.var_samp(F.when(zero, v)).alias("var0"))


def ttest_pooled(df: DataFrame, group_col: str, x: str) -> DataFrame:
    s = two_group_stats(df, group_col, x)
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    sp2 = ((n1 - 1) * F.col("var1") + (n0 - 1) * F.col("var0")) / (n1 + n0 - 2)
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (sp2 > 0)
    t = (F.col("mean1") - F.col("mean0")) / (F.sqrt(sp2) * F.sqrt(1 / n1 + 1 / n0))
    dof = n1 + n0 - 2
    s = s.select("n1", "n0", "mean1", "mean0", F.when(ok, t).alias("t"),
                 F.when(ok, dof).alias("df"))
    return s.withColumn("p", t_two_sided_p_udf(F.col("t"), F.col("df")))


def ttest_welch(df: DataFrame, group_col: str, x: str) -> DataFrame:
    s = two_group_stats(df, group_col, x)
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    v1, v0 = F.col("var1") / n1, F.col("var0") / n0
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((v1 + v0) > 0)
    t = (F.col("mean1") - F.col("mean0")) / F.sqrt(v1 + v0)
    dof = (v1 + v0) ** 2 / (v1 ** 2 / (n1 - 1) + v0 ** 2 / (n0 - 1))
    s = s.select("n1", "n0", F.when(ok, t).alias("t"), F.when(ok, dof).alias("df"))
    return s.withColumn("p", t_two_sided_p_udf(F.col("t"), F.col("df")))


def normality_test(df: DataFrame, group_cols: Sequence[str], x: str) -> DataFrame:
    """Omnibus test of normality from population skewness and excess kurtosis.

    Each is turned into a standard normal score; the sum of both squares is
    ``k2``, and ``p`` its chi-square tail with two degrees of freedom.  Groups
    of fewer than 8 values, or of equal values, have neither.
    """
    values = F.col(x).cast("double")
    shape = df.filter(values.isNotNull()).groupBy(*group_cols).agg(
        F.count(values).alias("n"), F.skewness(values).alias("skewness"), F.kurtosis(values).alias("kurtosis"),
        (F.var_pop(values) > 0).alias("__varies"))
    size = F.col("n").cast("double")
    k2 = F.pow(skewness_score(F.col("skewness"), size), 2) + F.pow(kurtosis_score(F.col("kurtosis"), size), 2)
    tested = shape.withColumn("k2", F.when((F.col("n") >= 8) & F.col("__varies"), k2))
    return tested.select(
        *group_cols, "n", *[F.when(F.col("__varies"), F.col(c)).alias(c) for c in ("skewness", "kurtosis")],
        "k2", F.exp(-F.col("k2") / 2).alias("p"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], x: str,
                    probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1)), one row per
    (group, p), exact with bounded memory per task (see ``quantiles``)."""
    from quarry.operators.quantiles import quantile_table
    return quantile_table(df, group_cols, x, probs)


def zscores(df: DataFrame, key_cols: Sequence[str], x: str) -> DataFrame:
    """Standard score and both normal tails for every row (mean and sample SD
    over all rows are one scalar-subquery aggregate)."""
    base = df.filter(F.col(x).isNotNull())
    stats = base.select(F.struct(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"))).scalar()
    sd = stats.getField("s")
    z = F.when(sd.isNotNull() & (sd != 0), (F.col(x) - stats.getField("m")) / sd)
    out = base.select(*key_cols, z.alias("z"))
    return out.select(*key_cols, "z", normal_upper_tail(-F.col("z")).alias("lower"),
                      normal_upper_tail(F.col("z")).alias("upper"))


def gaussian_kde(df: DataFrame, x: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid (Scott bandwidth
    s * n^(-1/5)).

    Values are first reduced to (value, multiplicity), then each value adds
    its kernel to the grid points -- values x points work, spread over all
    tasks, followed by one small aggregate per grid point.
    """
    base = df.filter(F.col(x).isNotNull()).select(F.col(x).cast("double").alias("__x"))
    stats = base.select(F.struct(F.count("__x").alias("n"), F.stddev_samp("__x").alias("s"),
                                 F.min("__x").alias("lo"), F.max("__x").alias("hi"))).scalar()
    n, s, lo, hi = (stats.getField(k) for k in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    counted = base.groupBy("__x").agg(F.count(F.lit(1)).alias("__w"))
    step = F.when(F.lit(points) > 1, (hi - lo) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid = counted.select("__x", "__w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    point = lo + F.col("grid_index") * step
    kern = F.exp(-((point - F.col("__x")) ** 2) / F.nullif(2 * h * h, F.lit(0.0))) * F.col("__w")
    dens = grid.groupBy("grid_index").agg(F.sum(kern).alias("__k"))
    valid = h.isNotNull() & (h > 0)
    return dens.select(F.col("grid_index").cast("int"), point.alias("point"),
                       F.when(valid, F.col("__k") / (n * h * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))


# --- bootstrap ------------------------------------------------------------------

def block_summaries(df: DataFrame, group_cols: Sequence[str], key_col: str, x: str,
                    blocks: int, seed: int) -> DataFrame:
    """Each group's rows dealt over ``blocks`` blocks, whose sizes differ by one
    at most, and reduced to (count, sum, sum of squares)."""
    rows = df.filter(F.col(x).isNotNull()).select(
        *group_cols, F.col(x).cast("double").alias("__v"),
        F.concat_ws(":", F.col(key_col), F.col(x)).alias("__key"))
    v = F.col("__v")
    # A struct of the group's columns is a key even where one of them is null.
    return seeded_rank(rows.withColumn("__group", F.struct(*group_cols)), "__key", seed, ["__group"]) \
        .groupBy(*group_cols, (F.col("rank0") % blocks).cast("int").alias("block")).agg(
            F.count(v).cast("double").alias("bn"), F.sum(v).alias("bs"), F.sum(v * v).alias("bq"))


def block_bootstrap(summaries: DataFrame, group_cols: Sequence[str], replicates: int,
                    seed: int, chunk: int = 500) -> DataFrame:
    """Per (group, replicate): n, sum and sum of squares of the drawn blocks.

    Each group's block summaries (at most the block count) travel as arrays
    with every chunk of replicates; a task draws the chunk's blocks with a
    generator seeded by (seed, group, chunk).  Chunks are independent tasks, so
    replicates spread over the cluster and the result does not depend on
    partitioning.
    """
    groups = list(group_cols)
    gkey = F.xxhash64(*[F.col(c) for c in groups]) if groups else F.lit(0).cast("bigint")
    packed = summaries.groupBy(*groups).agg(
        F.collect_list(F.struct("block", "bn", "bs", "bq")).alias("__b"))
    packed = packed.select(*groups, gkey.alias("q_gkey"), F.array_sort("__b").alias("q_blocks"))
    n_chunks = -(-replicates // chunk)
    tasks = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("q_chunk"))
    tasks = tasks.repartition(max(1, n_chunks), "q_chunk", "q_gkey")
    out_schema = T.StructType([summaries.schema[c] for c in groups] + [
        T.StructField("replicate", T.IntegerType()), T.StructField("rn", T.DoubleType()),
        T.StructField("rs", T.DoubleType()), T.StructField("rq", T.DoubleType())])

    def draw(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                stats = np.array([[b["bn"], b["bs"], b["bq"]] for b in row["q_blocks"]], dtype=float)
                size, first = len(stats), int(row["q_chunk"]) * chunk
                count = min(chunk, replicates - first)
                g = int(row["q_gkey"])
                rng = np.random.default_rng([seed, g & 0xFFFFFFFF, (g >> 32) & 0xFFFFFFFF,
                                             int(row["q_chunk"])])
                drawn = rng.integers(0, size, (count, size)) + size * np.arange(count)[:, None]
                sums = np.bincount(drawn.ravel(), minlength=count * size).reshape(count, size) @ stats
                yield pd.DataFrame({
                    **{c: [row[c]] * count for c in groups},
                    "replicate": np.arange(first, first + count, dtype=np.int32),
                    "rn": sums[:, 0], "rs": sums[:, 1], "rq": sums[:, 2]})

    return tasks.mapInPandas(draw, out_schema)


def replicate_mean(rn="rn", rs="rs") -> Column:
    return F.col(rs) / F.col(rn)


def replicate_sd_pop(rn="rn", rs="rs", rq="rq") -> Column:
    m = F.col(rs) / F.col(rn)
    return F.sqrt(F.greatest(F.col(rq) / F.col(rn) - m * m, F.lit(0.0)))


def percentiles(values: DataFrame, group_cols: Sequence[str], col: str,
                probs: Sequence[float]) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs])).alias("__p"))
