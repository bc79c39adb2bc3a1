"""Distribution functions that Spark SQL lacks.

The normal tail is a column expression, fit for every row of a table.  Student t
and quantiles are plain Python on scalars (standard library ``math``) wrapped in
Arrow-batched pandas UDFs, for statistics already reduced to one row per group or
per model term.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STD_NORMAL = NormalDist()
# Terms of the expansions of the normal tail, and where the second takes over:
# both are exact to about 1e-13 there.
_TAIL_TERMS = 44
_TAIL_START = 3.0


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_sf(z: float) -> float:
    """Upper tail, computed with ``erfc`` so tiny tails keep relative accuracy."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 20000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """P(T >= t) for Student t with real ``df`` degrees of freedom."""
    if math.isinf(df) or df > 1e9:
        return normal_sf(t)
    x = df / (df + t * t)
    tail = 0.5 * incomplete_beta(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def t_cdf(t: float, df: float) -> float:
    return t_sf(-t, df)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|)."""
    if math.isinf(df) or df > 1e9:
        return math.erfc(abs(t) / math.sqrt(2.0))
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student t by bisection on the cdf (one call per group)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must be in (0, 1)")
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    lo, hi = 0.0, max(10.0, 2.0 * normal_ppf(p))
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def _nullable(fn):
    def apply(*cols):
        out = []
        for values in zip(*cols):
            if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
                out.append(None)
            else:
                try:
                    out.append(float(fn(*[float(v) for v in values])))
                except (ValueError, ZeroDivisionError, OverflowError):
                    out.append(None)
        return pd.Series(out, dtype="float64")
    return apply


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(t_ppf)(p, df)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(t_two_sided_p)(t, df)


def normal_upper_tail(z: Column) -> Column:
    """P(Z >= z) as a column expression, with full relative accuracy in both
    tails: the power series of the distribution function near 0, and the
    continued fraction of the tail beyond."""
    x = F.abs(z)
    series, fraction = F.lit(1.0), x + 1
    for k in range(_TAIL_TERMS, 0, -1):
        series = 1 + series * x * x / (2 * k + 1)
        fraction = x + k / fraction
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    tail = F.when(x < _TAIL_START, 0.5 - density * x * series).otherwise(density / fraction)
    return F.when(z < 0, 1 - tail).otherwise(tail)


@F.pandas_udf(T.DoubleType())
def normal_quantile_udf(p: pd.Series) -> pd.Series:
    return _nullable(normal_ppf)(p)


def skewness_score(skewness: Column, n: Column) -> Column:
    """Standard normal score of the skewness of ``n`` normal values.

    The skewness of normal samples follows an inverse hyperbolic sine curve
    whose variance and excess kurtosis are known for each size (D'Agostino 1970).
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = 36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = F.sqrt(2 * excess + 4) - 1
    return F.asinh(skewness * F.sqrt((spread - 1) / (2 * variance))) * F.sqrt(2 / F.log(spread))


def kurtosis_score(excess: Column, n: Column) -> Column:
    """Standard normal score of the excess kurtosis of ``n`` normal values.

    The standardised kurtosis is matched by its skewness to a scaled inverse
    chi-square variable, whose cube root is nearly normal (Anscombe and Glynn
    1983).
    """
    mean = -6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / (F.pow(n + 1, 2) * (n + 3) * (n + 5))
    asymmetry = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(
        6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / asymmetry * (2 / asymmetry + F.sqrt(1 + 4 / F.pow(asymmetry, 2)))
    scaled = F.try_divide(1 - 2 / freedom, 1 + (excess - mean) * F.sqrt(2 / (variance * (freedom - 4))))
    return (1 - 2 / (9 * freedom) - F.cbrt(scaled)) * F.sqrt(9 * freedom / 2)
