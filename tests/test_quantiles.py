import numpy as np
import pytest

from quarry.operators.quantiles import quantile_table


@pytest.mark.parametrize("n", [1, 2, 7, 500])
def test_matches_numpy_linear(spark, n):
    # Made-up values with heavy ties, a null group and null values.
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 50, size=n).astype(float)
    groups = rng.choice(["a", "b", None], size=n)
    rows = [(g, float(v)) for g, v in zip(groups, vals)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in quantile_table(df, ["g"], "x", probs).collect()}
    for g in set(groups):
        sel = np.sort(vals[groups == g]) if g is not None else np.sort(vals[[x is None for x in groups]])
        if len(sel) == 0:
            continue
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(sel, p), abs=1e-12)


def test_column_of_mostly_zeros(spark):
    # Made-up values: 95% are zero, and there are no groups.
    rng = np.random.default_rng(7)
    vals = np.where(rng.random(20000) < 0.95, 0.0, rng.normal(size=20000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [i / 100 for i in range(1, 100)]
    got = {r.p: r.value for r in quantile_table(df, [], "x", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(np.quantile(vals, p), abs=1e-12)
