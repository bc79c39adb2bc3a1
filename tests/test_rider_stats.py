import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.operators import inference


def test_known_moments(spark):
    vals = [-0.84800948, 1.30590636, 0.92420797, 0.6404118, -1.05473698]
    df = spark.createDataFrame([(1, v, True) for v in vals], "rider_id long, avg_dist double, g boolean")
    from quarry.operators.inference import moments
    r = moments(df, ["g"], "avg_dist").first()
    assert math.isclose(r.mean, 0.1935559, abs_tol=1e-7)
    assert math.isclose(r.sd_pop, 0.9606196, abs_tol=1e-7)
    assert math.isclose(r.sd_samp, 1.0740053, abs_tol=1e-7)


def test_distribution_helpers():
    assert math.isclose(dist.normal_cdf((177 - 172) / 5), 0.8413447, abs_tol=1e-6)
    assert math.isclose(dist.normal_sf((200 - 172) / 5), 1.071759e-08, rel_tol=1e-5)
    assert math.isclose(dist.t_ppf(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(dist.t_ppf(0.95, 5), 2.015048373, rel_tol=1e-8)
    assert math.isclose(dist.t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(dist.t_two_sided_p(1.5, 3.7), 0.2138, abs_tol=2e-3)


def test_normal_tail_keeps_relative_accuracy(spark):
    z = [k / 8 for k in range(-80, 161)]
    got = spark.createDataFrame([(v,) for v in z], "z double").select(
        "z", dist.normal_upper_tail(F.col("z")).alias("tail")).collect()
    assert all(math.isclose(r.tail, dist.normal_sf(r.z), rel_tol=1e-11) for r in got)


def test_normality_statistic(spark):
    # Made-up skewed sample; expected moments computed with numpy below.
    vals = [float(v) for v in [1, 2, 2, 3, 3, 3, 4, 4, 5, 9, 12, 20]]
    df = spark.createDataFrame([(i, v, "c") for i, v in enumerate(vals)],
                               "rider_id long, avg_dist double, city string")
    from quarry.operators.inference import normality_test
    r = normality_test(df, ["city"], "avg_dist").first()
    x = np.array(vals)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    assert math.isclose(r.skewness, m3 / m2 ** 1.5, rel_tol=1e-9)
    assert math.isclose(r.kurtosis, m4 / m2 ** 2 - 3, rel_tol=1e-9)
    assert math.isclose(r.k2, 12.8718124, rel_tol=1e-8) and math.isclose(r.p, math.exp(-r.k2 / 2), rel_tol=1e-9)


def _ideal_sd(values, stat):
    x = np.asarray(values)
    return x.std() / math.sqrt(len(x)) if stat == "mean" else None


@pytest.mark.parametrize("rows", [10, 20_000])
def test_block_bootstrap_matches_resampled_rows(spark, rows):
    random = np.random.default_rng(3)
    x = random.gamma(2.0, 3.0, rows)
    df = spark.createDataFrame([(None, i, float(v)) for i, v in enumerate(x)], "g string, k long, x double")
    sums = inference.block_summaries(df, ["g"], "k", "x", 4000, 1)
    reps = inference.block_bootstrap(sums, ["g"], 40000, 1).select(
        "rn", inference.replicate_mean().alias("mean"), inference.replicate_sd_pop().alias("sd")).toPandas()
    drawn = np.concatenate([x[random.integers(0, rows, (500, rows))] for _ in range(8)]) if rows > 1000 \
        else x[random.integers(0, rows, (200_000, rows))]
    assert len(reps) == 40000 and (reps.rn == rows).all()
    for name, plain in (("mean", drawn.mean(axis=1)), ("sd", drawn.std(axis=1))):
        # 4,000 plain replicates leave an error of their own in the large group
        within = 0.1 if rows <= 1000 else 0.15
        for p in (0.025, 0.05, 0.975):
            assert abs(reps[name].quantile(p) - np.quantile(plain, p)) < within * plain.std()
