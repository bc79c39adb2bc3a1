import math

import numpy as np
import pytest

from quarry.functions.distributions import t_ppf, t_two_sided_p
from quarry.plans import wages
from tests.oracle_check import assert_same

CASES = [
    (wages.ols_simple, wages.OLS_SIMPLE_SQL),
    (wages.ols_no_intercept, wages.OLS_NO_INTERCEPT_SQL),
    (wages.iqr_filter, wages.IQR_FILTER_SQL),
    (wages.ols_trimmed_refit, wages.OLS_TRIMMED_REFIT_SQL),
    (wages.gradient_descent, wages.GRADIENT_DESCENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(fn(spark, tables), sql, tables)


@pytest.fixture(scope="module")
def design(spark, sf001):
    pdf = wages.wage_rows(spark, sf001).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in wages.FEATURES])
    y = pdf[wages.Y].to_numpy(float)
    return X, y


def test_ols_multiple_matches_numpy(spark, sf001, design):
    X, y = design
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in wages.ols_multiple(spark, sf001).collect()}
    q = t_ppf(0.975, n - p)
    for i, term in enumerate(["intercept"] + wages.FEATURES):
        r = got[term]
        assert math.isclose(r.estimate, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.se, se[i], rel_tol=1e-6)
        assert math.isclose(r.p_value, t_two_sided_p(beta[i] / se[i], n - p), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r.lower, beta[i] - q * se[i], rel_tol=1e-6, abs_tol=1e-9)


def test_residual_laws(spark, sf001, design):
    X, y = design
    res = wages.ols_residuals(spark, sf001).toPandas()
    assert abs(res.residual.sum()) < 1e-6 * max(1.0, abs(y).sum())
    st = wages.ols_fit_statistics(spark, sf001).first()
    assert math.isclose(st.tss, st.ess + st.rss, rel_tol=1e-9)
    assert math.isclose(st.rss, (res.residual ** 2).sum(), rel_tol=1e-6)
    n, k = len(y), 3
    assert math.isclose(st.aic, -2 * st.log_likelihood + 2 * (k + 1), rel_tol=1e-12)
    top = wages.residual_outliers(spark, sf001).toPandas()
    assert list(top["rank"]) == list(range(1, 11))
    assert np.isclose(top.residual_sq.iloc[0], (res.residual ** 2).max())


def test_compare_and_qq(spark, sf001):
    cmp = wages.ols_compare(spark, sf001).toPandas()
    assert sorted(cmp["rank"]) == [1, 2, 3]
    best = cmp.sort_values("rank").iloc[0]
    assert best.aic == cmp.aic.min()
    full = wages.ols_fit_statistics(spark, sf001).first()
    row = cmp[cmp.k == 3].iloc[0]
    assert math.isclose(row.aic, full.aic, rel_tol=1e-9)
    qq = wages.residual_qq(spark, sf001).toPandas().sort_values("i").reset_index(drop=True)
    res = wages.ols_residuals(spark, sf001).toPandas().residual.to_numpy()
    assert len(qq) == 99
    assert np.allclose(qq["sample"], np.quantile(res, qq["p"]), atol=1e-9)
    assert math.isclose(qq.theoretical.iloc[49], 0.0, abs_tol=1e-12)
