"""Made-up rows at the edges of the statistical and parsing operators."""

import datetime

import pytest

from quarry.operators import inference


def test_constant_values_have_no_density(spark):
    rows = inference.gaussian_kde(spark.createDataFrame([(2.0,)] * 5, "x double"), "x", points=3).collect()
    assert len(rows) == 3 and all(r.density is None for r in rows)


def test_symmetric_sample_is_not_skewed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    row = inference.normality_test(df, [], "x").first()
    assert row.skewness == pytest.approx(0, abs=1e-12)
    assert row.k2 == pytest.approx(0.98, abs=0.01)
