import pytest

from quarry.plans import census
from tests.oracle_check import assert_same

CASES = [
    (census.census_column_profile, census.CENSUS_COLUMN_PROFILE_SQL),
    (census.census_describe, census.CENSUS_DESCRIBE_SQL),
    (census.census_corr_matrix, census.CENSUS_CORR_MATRIX_SQL),
    (census.class_balance, census.CLASS_BALANCE_SQL),
    (census.top_category_crosstab, census.TOP_CATEGORY_CROSSTAB_SQL),
    (census.derived_measure_filter, census.DERIVED_MEASURE_FILTER_SQL),
    (census.gain_box_stats, census.GAIN_BOX_STATS_SQL),
    (census.age_histogram, census.AGE_HISTOGRAM_SQL),
    (census.group_rate_having, census.GROUP_RATE_HAVING_SQL),
    (census.one_hot_aligned, census.ONE_HOT_ALIGNED_SQL),
    (census.gaussian_nb, census.GAUSSIAN_NB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(fn(spark, tables), sql, tables)


def test_distinct_counts(spark, sf001):
    import duckdb
    got = {r.column: r for r in census.census_distinct_counts(spark, sf001).collect()}
    con = duckdb.connect()
    path = f"{sf001}/census_records.parquet"
    n = con.execute(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
    for col in ["age", "education", "income", "instanceweight"]:
        d, nulls = con.execute(
            f"SELECT count(DISTINCT {col}), count(*) - count({col}) FROM '{path}'").fetchall()[0]
        assert (got[col].rows, got[col].distinct, got[col].nulls) == (n, d, nulls)
    whole = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchall()[0][0]
    assert got["*"].distinct == whole and got["*"].nulls == 0


def test_oversample_counts(spark, sf001):
    import duckdb
    rows = {r.label: r.rows for r in census.oversample_minority(spark, sf001).collect()}
    path = f"{sf001}/census_records.parquet"
    pos, neg = duckdb.connect().execute(
        f"SELECT count(*) FILTER (WHERE income = ' 50000+.'), count(*) FILTER (WHERE income IS DISTINCT FROM ' 50000+.') "
        f"FROM '{path}' WHERE year = 23").fetchall()[0]
    major, minor = (True, False) if pos > neg else (False, True)
    n_major = max(pos, neg)
    assert rows[major] == n_major and rows[minor] == int(n_major / 8)


def test_oversample_draws_are_minority_rows(spark):
    # Made-up rows: 6 majority, 2 minority.
    rows = [(i, i < 6) for i in range(8)]
    df = spark.createDataFrame(rows, "k long, label boolean")
    out = census.oversample(df, "label", "k", 2).collect()
    drawn = [r.k for r in out if not r.label]
    assert len([r for r in out if r.label]) == 6 and len(drawn) == 3
    assert set(drawn) <= {6, 7}
