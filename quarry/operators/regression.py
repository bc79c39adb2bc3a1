"""Least squares from sufficient statistics.

One aggregate pass builds the centred Gram matrix (means come from a scalar
subquery, so the products are centred inside the same pass, which keeps the
numerics stable).  The k x k solve and the coefficient table are model-sized
and done on the driver; fitted values and residuals are column expressions
with literal coefficients, so they stay in whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import t_ppf, t_two_sided_p
from quarry.operators.wrangle import global_stats


@dataclass
class Gram:
    n: int
    names: list
    means: np.ndarray        # feature means
    ymean: float
    xx: np.ndarray           # centred X'X
    xy: np.ndarray           # centred X'y
    yy: float                # centred y'y (total sum of squares)

    def subset(self, names: Sequence[str]) -> "Gram":
        idx = [self.names.index(n) for n in names]
        return Gram(self.n, list(names), self.means[idx], self.ymean,
                    self.xx[np.ix_(idx, idx)], self.xy[idx], self.yy)


def gram(df: DataFrame, y: str, xs: Sequence[str]) -> Gram:
    xs = list(xs)
    cols = [F.col(c).cast("double") for c in xs]
    yc = F.col(y).cast("double")
    m = global_stats(df, **{f"m{i}": F.avg(c) for i, c in enumerate(cols)}, my=F.avg(yc))
    cx = [c - m.getField(f"m{i}") for i, c in enumerate(cols)]
    cy = yc - m.getField("my")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(yc).alias("my"), F.sum(cy * cy).alias("yy")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(cx[i] * cy).alias(f"xy{i}") for i in range(len(xs))]
    aggs += [F.sum(cx[i] * cx[j]).alias(f"xx{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    r = df.agg(*aggs).first()
    k = len(xs)
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
    return Gram(r["n"], xs, np.array([r[f"m{i}"] or 0.0 for i in range(k)]), r["my"] or 0.0,
                xx, np.array([r[f"xy{i}"] or 0.0 for i in range(k)]), r["yy"] or 0.0)


@dataclass
class Fit:
    names: list
    beta: np.ndarray
    intercept: float
    n: int
    rss: float
    tss: float
    cov_beta: np.ndarray | None
    var_intercept: float | None

    @property
    def k(self):
        return len(self.names)

    @property
    def ess(self):
        return self.tss - self.rss

    def stats(self) -> dict:
        n, k = self.n, self.k
        r2 = self.ess / self.tss if self.tss > 0 else None
        adj = 1 - (1 - r2) * (n - 1) / (n - k - 1) if r2 is not None and n - k - 1 > 0 else None
        f = ((self.ess / k) / (self.rss / (n - k - 1))
             if self.rss > 0 and n - k - 1 > 0 and k > 0 else None)
        ll = -n / 2 * (math.log(2 * math.pi) + math.log(self.rss / n) + 1) if self.rss > 0 else None
        aic = -2 * ll + 2 * (k + 1) if ll is not None else None
        return {"n": n, "rss": self.rss, "ess": self.ess, "tss": self.tss, "r2": r2,
                "adj_r2": adj, "f": f, "log_likelihood": ll, "aic": aic}


def ols(g: Gram) -> Fit:
    """OLS with an intercept from a centred Gram; raises on a singular design."""
    if np.linalg.matrix_rank(g.xx) < len(g.names):
        raise ValueError("singular design")
    inv = np.linalg.inv(g.xx)
    beta = inv @ g.xy
    intercept = g.ymean - float(beta @ g.means)
    rss = max(g.yy - float(beta @ g.xy), 0.0)
    p = len(g.names) + 1
    if g.n > p:
        s2 = rss / (g.n - p)
        cov = s2 * inv
        var_b0 = s2 * (1.0 / g.n + float(g.means @ inv @ g.means))
    else:
        cov, var_b0 = None, None
    return Fit(list(g.names), beta, intercept, g.n, rss, g.yy, cov, var_b0)


def coefficient_rows(fit: Fit, level: float = 0.95) -> list[tuple]:
    dof = fit.n - fit.k - 1
    q = t_ppf(1 - (1 - level) / 2, dof) if dof > 0 else None
    out = []
    terms = [("intercept", fit.intercept, fit.var_intercept)] + [
        (name, float(fit.beta[i]), None if fit.cov_beta is None else float(fit.cov_beta[i, i]))
        for i, name in enumerate(fit.names)]
    for name, est, var in terms:
        se = math.sqrt(var) if var is not None and var >= 0 else None
        t = est / se if se else None
        p = t_two_sided_p(t, dof) if t is not None else None
        lo = est - q * se if se is not None and q is not None else None
        hi = est + q * se if se is not None and q is not None else None
        out.append((name, float(est), se, t, p, lo, hi))
    return out


def prediction(fit: Fit) -> Column:
    expr = F.lit(float(fit.intercept))
    for i, c in enumerate(fit.names):
        expr = expr + F.lit(float(fit.beta[i])) * F.col(c).cast("double")
    return expr


def simple_regression(df: DataFrame, y: str, x: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """n, slope, intercept and R^2 (squared correlation) per group."""
    yv, xv = F.col(y).cast("double"), F.col(x).cast("double")
    g = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(xv).alias("__vx"), F.var_pop(yv).alias("__vy"),
        F.covar_pop(xv, yv).alias("__cxy"), F.avg(xv).alias("__mx"), F.avg(yv).alias("__my"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0)
    slope = F.when(ok, F.col("__cxy") / F.col("__vx"))
    r2 = F.when(ok & (F.col("__vy") > 0), F.col("__cxy") ** 2 / (F.col("__vx") * F.col("__vy")))
    return g.select(*group_cols, "n", slope.alias("slope"),
                    F.when(ok, F.col("__my") - slope * F.col("__mx")).alias("intercept"),
                    F.when(ok, F.coalesce(r2, F.lit(1.0))).alias("r2"))


def through_origin(df: DataFrame, y: str, x: str) -> DataFrame:
    yv, xv = F.col(y).cast("double"), F.col(x).cast("double")
    g = df.agg(F.count(F.lit(1)).alias("n"), F.sum(xv * yv).alias("sxy"),
               F.sum(xv * xv).alias("sxx"), F.sum(yv * yv).alias("syy"))
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    rss = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return g.select("n", slope.alias("slope"),
                    F.when(ok & (F.col("syy") > 0), 1 - rss / F.col("syy")).alias("r2"),
                    F.when(ok & (F.col("n") > 1), F.sqrt(rss / (F.col("n") - 1) / F.col("sxx")))
                    .alias("se"))


def tukey_filter(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose every non-null value lies within its column's fences
    Q1 - 1.5 IQR and Q3 + 1.5 IQR (inclusive)."""
    from quarry.operators.quantiles import quantile_table
    long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("__c"), F.col(c).cast("double").alias("__v"))
                                        for i, c in enumerate(cols)])))
    qt = quantile_table(long, ["__c"], "__v", [0.25, 0.75])
    fences = qt.agg(*[F.max(F.when((F.col("__c") == i) & (F.col("p") == p), F.col("value"))).alias(f"q{i}_{k}")
                      for i in range(len(cols)) for k, p in ((1, 0.25), (3, 0.75))])
    q = fences.select(F.struct(*fences.columns)).scalar()
    cond = F.lit(True)
    for i, c in enumerate(cols):
        q1, q3 = q.getField(f"q{i}_1"), q.getField(f"q{i}_3")
        iqr = q3 - q1
        v = F.col(c).cast("double")
        cond = cond & (v.isNull() | ((v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)))
    return df.filter(cond)


def gradient_descent_path(df: DataFrame, y: str, x: str, rate: float,
                          checkpoints: Sequence[int]) -> DataFrame:
    """Full-batch gradient descent on mean squared error from w = b = 0.

    The gradient and the cost depend on the data only through n, sum x,
    sum y, sum x^2, sum xy and sum y^2, so one aggregate pass replaces a pass
    per step; the steps run as a SQL ``aggregate`` over ``sequence`` on the
    one-row statistics.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    s = df.agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(xv).alias("sx"),
               F.sum(yv).alias("sy"), F.sum(xv * xv).alias("sxx"), F.sum(xv * yv).alias("sxy"),
               F.sum(yv * yv).alias("syy"))
    steps = F.explode(F.array(*[F.lit(int(c)) for c in checkpoints])).alias("iterations")
    s = s.select("*", steps)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    start = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("b"))

    def step(acc, _i):
        w, b = acc.getField("w"), acc.getField("b")
        gw = F.lit(-2.0) / n * (sxy - w * sxx - b * sx)
        gb = F.lit(-2.0) / n * (sy - w * sx - b * n)
        return F.struct((w - F.lit(rate) * gw).alias("w"), (b - F.lit(rate) * gb).alias("b"))

    idx = F.filter(F.sequence(F.lit(0), F.col("iterations")), lambda i: i > 0)
    s = s.withColumn("__wb", F.aggregate(idx, start, step))
    w, b = F.col("__wb.w"), F.col("__wb.b")
    cost = (F.col("syy") - 2 * w * sxy - 2 * b * sy + w * w * sxx + 2 * w * b * sx + b * b * n) / n
    return s.select(F.col("iterations").cast("int"), w.alias("w"), b.alias("b"), cost.alias("cost"))
