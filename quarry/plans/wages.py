"""Wage regressions on the census extract.

Rows: records with ``wageperhour > 0`` (repeats kept); y = hourly wage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import normal_ppf
from quarry.operators import regression as reg
from quarry.sources.tables import Tables

Y = "wageperhour"
FEATURES = ["age", "weeksworked", "numberofemployee"]
NESTED = [["age"], ["age", "weeksworked"], ["age", "weeksworked", "numberofemployee"]]
CHECKPOINTS = [0, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 70, 80, 100]


def wage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).census_records.filter(F.col(Y) > 0) \
        .select(*FEATURES, Y)


WAGE_ROWS_SQL = "SELECT age, weeksworked, numberofemployee, wageperhour FROM census_records WHERE wageperhour > 0"


def _fit(spark, tables_dir, xs=FEATURES):
    rows = wage_rows(spark, tables_dir)
    return rows, reg.ols(reg.gram(rows, Y, xs))


def ols_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of hourly wage on age."""
    return reg.simple_regression(wage_rows(spark, tables_dir), Y, "age")


OLS_SIMPLE_SQL = f"""
WITH t AS ({WAGE_ROWS_SQL})
SELECT count(*) AS n, regr_slope(wageperhour, age) AS slope, regr_intercept(wageperhour, age) AS intercept,
       CASE WHEN var_pop(age) > 0 THEN coalesce(regr_r2(wageperhour, age), 1.0) END AS r2
FROM t
"""


def ols_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient table of wage on age, weeks worked and employer size."""
    _, fit = _fit(spark, tables_dir)
    return spark.createDataFrame(
        reg.coefficient_rows(fit),
        "term string, estimate double, se double, t double, p_value double, lower double, upper double")


def ols_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted values and residuals of the multiple regression for every row."""
    rows, fit = _fit(spark, tables_dir)
    fitted = reg.prediction(fit)
    return rows.select(*FEATURES, Y, fitted.alias("fitted"), (F.col(Y) - fitted).alias("residual"))


def ols_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of squares, R^2, adjusted R^2, F, log-likelihood and AIC."""
    _, fit = _fit(spark, tables_dir)
    s = fit.stats()
    cols = ["n", "rss", "ess", "tss", "r2", "adj_r2", "f", "log_likelihood", "aic"]
    return spark.createDataFrame([tuple(s[c] for c in cols)],
                                 "n bigint, rss double, ess double, tss double, r2 double, "
                                 "adj_r2 double, f double, log_likelihood double, aic double")


def ols_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested wage models ranked by AIC (ties by fewer features), from one
    Gram aggregate shared by all of them."""
    rows = wage_rows(spark, tables_dir)
    g = reg.gram(rows, Y, FEATURES)
    out = []
    for names in NESTED:
        s = reg.ols(g.subset(names)).stats()
        out.append([" + ".join(names), len(names), s["r2"], s["adj_r2"], s["f"], s["aic"]])
    order = sorted(range(len(out)), key=lambda i: (out[i][5] if out[i][5] is not None else float("inf"),
                                                   out[i][1]))
    for rank, i in enumerate(order, start=1):
        out[i].append(rank)
    return spark.createDataFrame([tuple(r) for r in out],
                                 "model string, k int, r2 double, adj_r2 double, f double, aic double, rank int")


def residual_outliers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten records with the largest squared residuals."""
    res = ols_residuals(spark, tables_dir).withColumn("residual_sq", F.col("residual") ** 2)
    picked = res.orderBy(F.col("residual_sq").desc(), F.col(Y).desc(), *[F.col(c) for c in FEATURES]) \
                .limit(top)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("residual_sq").desc(), F.col(Y).desc(), *[F.col(c) for c in FEATURES])
    return picked.select(F.row_number().over(w).cast("int").alias("rank"), *FEATURES, Y,
                         "residual", "residual_sq")


def residual_qq(spark: SparkSession, tables_dir: str, points: int = 99) -> DataFrame:
    """Residual quantiles against standard normal quantiles."""
    res = ols_residuals(spark, tables_dir)
    probs = [i / (points + 1) for i in range(1, points + 1)]
    from quarry.operators.quantiles import quantile_table
    q = quantile_table(res, [], "residual", probs)
    theory = F.array(*[F.lit(normal_ppf(p)) for p in probs])
    idx = F.round(F.col("p") * (points + 1)).cast("int")
    return q.select(idx.alias("i"), "p", F.element_at(theory, idx).alias("theoretical"),
                    F.col("value").alias("sample"))


def ols_no_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wage on weeks worked through the origin, uncentred R^2."""
    return reg.through_origin(wage_rows(spark, tables_dir), Y, "weeksworked")


OLS_NO_INTERCEPT_SQL = f"""
WITH t AS ({WAGE_ROWS_SQL}),
s AS (SELECT count(*) AS n, sum(weeksworked * wageperhour)::DOUBLE AS sxy,
             sum(weeksworked * weeksworked)::DOUBLE AS sxx, sum(wageperhour * wageperhour)::DOUBLE AS syy FROM t)
SELECT n, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 AND syy > 0 THEN 1 - greatest(syy - sxy * sxy / sxx, 0) / syy END AS r2,
       CASE WHEN sxx > 0 AND n > 1 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 1) / sxx) END AS se
FROM s
"""


def iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose regression columns all lie within their Tukey fences."""
    return reg.tukey_filter(wage_rows(spark, tables_dir), [Y] + FEATURES) \
              .select(*FEATURES, Y)


_FENCES = ", ".join(
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
    for c in [Y] + FEATURES)

IQR_FILTER_SQL = f"""
WITH t AS ({WAGE_ROWS_SQL}), f AS (SELECT {_FENCES} FROM t)
SELECT age, weeksworked, numberofemployee, wageperhour FROM t, f
WHERE """ + " AND ".join(f"({c} IS NULL OR ({c} >= lo_{c} AND {c} <= hi_{c}))" for c in [Y] + FEATURES)


def ols_trimmed_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple wage-on-age fit on all rows and on the Tukey-filtered rows."""
    all_fit = reg.simple_regression(wage_rows(spark, tables_dir), Y, "age") \
                 .select(F.lit("all").alias("fit"), "*")
    trimmed = reg.simple_regression(iqr_filter(spark, tables_dir), Y, "age") \
                 .select(F.lit("trimmed").alias("fit"), "*")
    return all_fit.unionByName(trimmed)


OLS_TRIMMED_REFIT_SQL = f"""
WITH a AS ({WAGE_ROWS_SQL}), b AS ({IQR_FILTER_SQL})
SELECT 'all' AS fit, count(*) AS n, regr_slope(wageperhour, age) AS slope,
       regr_intercept(wageperhour, age) AS intercept,
       CASE WHEN var_pop(age) > 0 THEN coalesce(regr_r2(wageperhour, age), 1.0) END AS r2 FROM a
UNION ALL
SELECT 'trimmed', count(*), regr_slope(wageperhour, age), regr_intercept(wageperhour, age),
       CASE WHEN var_pop(age) > 0 THEN coalesce(regr_r2(wageperhour, age), 1.0) END FROM b
"""


def gradient_descent(spark: SparkSession, tables_dir: str, rate: float = 1e-5,
                     checkpoints=tuple(CHECKPOINTS)) -> DataFrame:
    """Slope, intercept and cost of gradient descent at fixed checkpoints."""
    return reg.gradient_descent_path(wage_rows(spark, tables_dir), Y, "age", rate, checkpoints)


GRADIENT_DESCENT_SQL = f"""
WITH RECURSIVE t AS ({WAGE_ROWS_SQL}),
s AS (SELECT count(*)::DOUBLE AS n, sum(age)::DOUBLE AS sx, sum(wageperhour)::DOUBLE AS sy,
             sum(age * age)::DOUBLE AS sxx, sum(age * wageperhour)::DOUBLE AS sxy,
             sum(wageperhour::DOUBLE * wageperhour) AS syy FROM t),
g(i, w, b) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT i + 1,
         w - 1e-5 * (-2.0 / n * (sxy - w * sxx - b * sx)),
         b - 1e-5 * (-2.0 / n * (sy - w * sx - b * n))
  FROM g, s WHERE i < 100)
SELECT i::INT AS iterations, w, b,
       (syy - 2 * w * sxy - 2 * b * sy + w * w * sxx + 2 * w * b * sx + b * b * n) / n AS cost
FROM g, s WHERE i IN ({", ".join(str(c) for c in CHECKPOINTS)})
"""
