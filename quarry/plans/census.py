"""Census extract: profiling, class balance, categorical crosstabs, encodings
and resampling over ``census_records``.

Wide profiles are built as one aggregate over all columns and then unpivoted
(one pass over the table, one output row per column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hashing import md5_uniform
from quarry.operators import ranking
from quarry.operators.wrangle import global_stats
from quarry.sources.tables import Tables

POSITIVE_LABEL = " 50000+."
TRAIN_YEAR, TEST_YEAR = 23, 24
# integer-coded columns that are nominal
NOMINAL_CODES = ["industrycode", "occupationcode", "employmenttype"]
NUMERIC_PROFILE = ["age", "wageperhour", "capttaingain", "capitalloss", "stockdivdend",
                   "instanceweight", "numberofemployee", "vetranbenifits", "weeksworked", "year"]
SEED = 42


def income_label(col: str = "income") -> Column:
    """True iff the label equals the positive value exactly; null is false."""
    return F.col(col).eqNullSafe(F.lit(POSITIVE_LABEL))


def string_columns(df: DataFrame, exclude=("income",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def nominal_columns(df: DataFrame) -> list[str]:
    """Nominal features in file order: strings except the label, plus the
    integer-coded nominal columns."""
    return [f.name for f in df.schema.fields
            if (isinstance(f.dataType, T.StringType) and f.name != "income")
            or f.name in NOMINAL_CODES]


def _census(spark, tables_dir):
    return Tables(spark, tables_dir).census_records


def _stack(entries, names) -> Column:
    """Unpivot: an array of same-shaped structs, exploded with ``inline``."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(e, names)]) for e in entries]))


# --- profiles ------------------------------------------------------------------------

def census_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every column, plus the row count."""
    df = _census(spark, tables_dir)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(df.schema.fields)])
    entries = [(F.lit(i), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"__nn{i}"),
                F.col("__rows")) for i, f in enumerate(df.schema.fields)]
    return agg.select(_stack(entries, ["position", "column", "type", "non_null", "rows"]))


def _census_column_profile_sql():
    from quarry.plans._census_schema import CENSUS_COLUMNS
    parts = [f"SELECT {i} AS position, '{n}' AS column, '{t}' AS type, count({n}) AS non_null, "
             f"count(*) AS rows FROM census_records" for i, (n, t) in enumerate(CENSUS_COLUMNS)]
    return "\nUNION ALL\n".join(parts)


def census_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, exact distinct non-null values and nulls per column, and a '*' row
    for distinct whole records."""
    df = _census(spark, tables_dir)
    # Adding zero makes both zeros one value.
    texts = {f.name: (F.col(f.name) + 0.0 if f.dataType == T.DoubleType() else F.col(f.name)).cast("string")
             for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), text.alias("value")) for c, text in texts.items()])
    # Equal cells meet inside each task, before anything moves.
    values = df.select(F.explode(cells).alias("cell")).groupBy("cell.column", "cell.value").agg(
        F.count(F.lit(1)).alias("n"))
    no_rows = spark.createDataFrame([(c, None, 0) for c in df.columns], "column string, value string, n long")
    per_col = values.unionByName(no_rows).groupBy("column").agg(
        F.sum("n").alias("rows"), F.count("value").alias("distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"))
    whole = df.distinct().agg(F.count(F.lit(1)).alias("distinct"))
    rows = df.select(F.count(F.lit(1))).scalar()
    star = whole.select(F.lit("*").alias("column"), rows.alias("rows"), "distinct",
                        F.lit(0).cast("bigint").alias("nulls"))
    return per_col.unionByName(star)


def census_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample SD, min, exact quartiles and max per numeric column."""
    from quarry.operators.quantiles import quantile_table
    df = _census(spark, tables_dir)
    aggs = []
    for i, c in enumerate(NUMERIC_PROFILE):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.when(F.count(v) >= 2, F.stddev_samp(v)).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    entries = [(F.lit(c), F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"),
                F.col(f"hi{i}")) for i, c in enumerate(NUMERIC_PROFILE)]
    summary = df.agg(*aggs).select(_stack(entries, ["column", "count", "mean", "std", "min", "max"]))
    long = df.select(_stack([(F.lit(c), F.col(c).cast("double")) for c in NUMERIC_PROFILE],
                            ["column", "__v"]))
    q = quantile_table(long, ["column"], "__v", [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return summary.join(q, "column", "left").select("column", "count", "mean", "std", "min", "q25",
                                                    "q50", "q75", "max")


CENSUS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM census_records"
    for c in NUMERIC_PROFILE)


def census_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric columns (rows where both are
    non-null), null when undefined; computed in one aggregate pass."""
    df = _census(spark, tables_dir)
    cols = NUMERIC_PROFILE
    aggs, entries = [], []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            vx, vy = F.col(x).cast("double"), F.col(y).cast("double")
            both = vx.isNotNull() & vy.isNotNull()
            px, py = F.when(both, vx), F.when(both, vy)
            aggs += [F.count(px).alias(f"n{i}_{j}"), F.covar_samp(px, py).alias(f"c{i}_{j}"),
                     F.var_samp(px).alias(f"vx{i}_{j}"), F.var_samp(py).alias(f"vy{i}_{j}")]
    agg = df.agg(*aggs)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            vx, vy = F.col(f"vx{a}_{b}"), F.col(f"vy{a}_{b}")
            ok = (F.col(f"n{a}_{b}") >= 2) & (vx > 0) & (vy > 0)
            corr = F.when(ok, F.col(f"c{a}_{b}") / F.sqrt(vx * vy))
            if i == j:
                corr = F.when(ok, F.lit(1.0))
            entries.append((F.lit(x), F.lit(y), corr))
    return agg.select(_stack(entries, ["x", "y", "corr"]))


def _corr_sql():
    parts = []
    for x in NUMERIC_PROFILE:
        for y in NUMERIC_PROFILE:
            cond = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            ok = (f"count(*) FILTER (WHERE {cond}) >= 2 AND var_samp({x}) FILTER (WHERE {cond}) > 0 "
                  f"AND var_samp({y}) FILTER (WHERE {cond}) > 0")
            val = "1.0" if x == y else f"corr({y}, {x}) FILTER (WHERE {cond})"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {ok} THEN {val} END AS corr "
                         f"FROM census_records")
    return "\nUNION ALL\n".join(parts)


CENSUS_CORR_MATRIX_SQL = _corr_sql()


# --- label views ---------------------------------------------------------------------

def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and percentage per income value (null its own row)."""
    df = _census(spark, tables_dir)
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy("income").agg(F.count(F.lit(1)).alias("n")) \
             .select("income", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


CLASS_BALANCE_SQL = """
SELECT income, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM census_records GROUP BY income
"""


def top_category_crosstab(spark: SparkSession, tables_dir: str, top: int = 10,
                          within_positive: bool = False) -> DataFrame:
    """Label counts for the ten most frequent values of every string column.

    All string columns are unpivoted into (feature, value, label) and counted
    in one grouped aggregate; ranking runs per feature over the counts.
    """
    df = _census(spark, tables_dir)
    feats = string_columns(df)
    long = df.select(income_label().alias("label"),
                     _stack([(F.lit(c), F.col(c)) for c in feats], ["feature", "value"]))
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("label")).alias("__pos"), F.count_if(~F.col("label")).alias("__neg"))
    score = F.col("__pos") if within_positive else F.col("__pos") + F.col("__neg")
    order = Window.partitionBy("feature").orderBy(score.desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")) \
                   .filter(F.col("rank") <= top)
    return ranked.select("feature", "value", "rank", _stack(
        [(F.lit(True), F.col("__pos")), (F.lit(False), F.col("__neg"))], ["label", "n"]))


def _crosstab_sql():
    import quarry.plans._census_schema as cs
    feats = [n for n, t in cs.CENSUS_COLUMNS if t == "string" and n != "income"]
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {c} AS value, income = ' 50000+.' AND income IS NOT NULL AS label "
        f"FROM census_records" for c in feats)
    return f"""
WITH long AS ({unions}),
c AS (SELECT feature, value, count(*) FILTER (WHERE label) AS pos,
             count(*) FILTER (WHERE NOT label) AS neg FROM long GROUP BY feature, value),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY pos + neg DESC, value ASC NULLS LAST)::INT
             AS rank FROM c)
SELECT feature, value, rank, true AS label, pos AS n FROM r WHERE rank <= 10
UNION ALL
SELECT feature, value, rank, false AS label, neg AS n FROM r WHERE rank <= 10
"""


def derived_measure_filter(spark: SparkSession, tables_dir: str, positive_min: int = 10000,
                           negative_min: int = 1000) -> DataFrame:
    """Net capital amount per record above a per-class threshold."""
    df = _census(spark, tables_dir)
    total = (F.col("capttaingain").cast("bigint") + F.col("stockdivdend").cast("bigint")
             - F.col("capitalloss").cast("bigint"))
    out = df.select(income_label().alias("label"), total.alias("total"), "age", "education")
    return out.filter(F.when(F.col("label"), F.col("total") > positive_min)
                      .otherwise(F.col("total") > negative_min))


DERIVED_MEASURE_FILTER_SQL = """
WITH t AS (SELECT coalesce(income = ' 50000+.', false) AS label,
                  capttaingain::BIGINT + stockdivdend::BIGINT - capitalloss::BIGINT AS total, age, education
           FROM census_records)
SELECT label, total, age, education FROM t
WHERE (label AND total > 10000) OR (NOT label AND total > 1000)
"""


def gain_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of net capital amount per label."""
    from quarry.operators.quantiles import quantile_table
    rows = derived_measure_filter(spark, tables_dir)
    quart = quantile_table(rows, ["label"], "total", [0.25, 0.5, 0.75]).groupBy("label").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    q = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg("total").alias("mean")) \
            .join(quart, "label")
    fences = q.select("label", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    # one row per label: a broadcast bounded by the number of labels
    marked = rows.join(F.broadcast(fences), "label")
    t = F.col("total")
    w = marked.groupBy("label").agg(
        F.min(F.when(t >= F.col("__lo"), t)).cast("double").alias("whisker_low"),
        F.max(F.when(t <= F.col("__hi"), t)).cast("double").alias("whisker_high"),
        F.count_if((t < F.col("__lo")) | (t > F.col("__hi"))).alias("outliers"))
    return q.join(w, "label").select("label", "n", "mean", "q1", "median", "q3",
                                     "whisker_low", "whisker_high", "outliers")


GAIN_BOX_STATS_SQL = """
WITH t AS (""" + DERIVED_MEASURE_FILTER_SQL + """),
q AS (SELECT label, count(*) AS n, avg(total) AS mean, quantile_cont(total, 0.25) AS q1,
             quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3 FROM t GROUP BY label)
SELECT q.label, n, mean, q1, median, q3,
       min(total) FILTER (WHERE total >= q1 - 1.5 * (q3 - q1))::DOUBLE AS whisker_low,
       max(total) FILTER (WHERE total <= q3 + 1.5 * (q3 - q1))::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN t USING (label) GROUP BY q.label, n, mean, q1, median, q3
"""


def age_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width age histogram per label, as counts and densities."""
    df = _census(spark, tables_dir).select(income_label().alias("label"), F.col("age").cast("double"))
    ages = df.filter(F.col("age").isNotNull())
    st = global_stats(ages, lo=F.min("age"), hi=F.max("age"))
    lo, hi = st.getField("lo"), st.getField("hi")
    width = (hi - lo) / F.lit(bins)
    nbins = F.when(width > 0, F.lit(bins)).otherwise(F.lit(1))
    b = F.when(width > 0, F.least(F.floor((F.col("age") - lo) / width).cast("int"), F.lit(bins - 1))) \
         .otherwise(F.lit(0))
    counts = ages.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = ages.groupBy("label").agg(F.count(F.lit(1)).alias("__total"))
    spine = totals.select("label", "__total",
                          F.explode(F.sequence(F.lit(0), nbins - 1)).alias("bin"))
    out = spine.join(counts, ["label", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    lower = lo + F.col("bin") * width
    upper = F.when(width > 0, lo + (F.col("bin") + 1) * width).otherwise(hi)
    return out.select("label", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                      F.col("n").cast("bigint"),
                      F.when(width > 0, F.col("n") / (F.col("__total") * width)).alias("density"))


AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT coalesce(income = ' 50000+.', false) AS label, age::DOUBLE AS age
           FROM census_records WHERE age IS NOT NULL),
s AS (SELECT min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 10 AS w FROM a),
t AS (SELECT label, count(*) AS total FROM a GROUP BY label),
b AS (SELECT label, least(floor((age - lo) / w), 9)::INT AS bin FROM a, s),
c AS (SELECT label, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT label, total, range::INT AS bin FROM t, range(10))
SELECT g.label, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / (total * w) AS density
FROM g CROSS JOIN s LEFT JOIN c ON c.label = g.label AND c.bin = g.bin
"""


def group_rate_having(spark: SparkSession, tables_dir: str, min_records: int = 100) -> DataFrame:
    """High-income rate per occupation code with more than ``min_records``."""
    df = _census(spark, tables_dir)
    return df.groupBy("occupationcode").agg(
        F.count(F.lit(1)).alias("n"), F.avg(income_label().cast("double")).alias("rate")) \
        .filter(F.col("n") > min_records)


GROUP_RATE_HAVING_SQL = """
SELECT occupationcode, count(*) AS n, avg(coalesce(income = ' 50000+.', false)::DOUBLE) AS rate
FROM census_records GROUP BY occupationcode HAVING count(*) > 100
"""


# --- encodings and resampling ------------------------------------------------------------

def with_side(df: DataFrame) -> DataFrame:
    """Survey year 23 plays the training file and 24 the test file."""
    return df.withColumn("side", F.when(F.col("year") == TRAIN_YEAR, "train")
                         .when(F.col("year") == TEST_YEAR, "test"))


def level_dictionary(df: DataFrame, nominal: list[str]) -> DataFrame:
    """Joint level dictionary of the nominal columns over both sides.

    The dictionary has one row per (feature, level); its size is the total
    cardinality of the nominal columns, independent of the row count, so the
    global index over it is cheap.
    """
    positions = {c: i for i, c in enumerate(df.columns)}
    sided = with_side(df)
    long = sided.select("side", _stack(
        [(F.lit(positions[c]), F.lit(c), F.col(c).cast("string")) for c in nominal],
        ["__pos", "feature", "level"])).filter(F.col("level").isNotNull())
    levels = long.groupBy("__pos", "feature", "level").agg(
        F.max((F.col("side") == "train").cast("int")).cast("boolean").alias("in_train"),
        F.max((F.col("side") == "test").cast("int")).cast("boolean").alias("in_test"))
    numbered = ranking.row_numbers(levels, [F.col("__pos"), F.col("level")], "__idx")
    return numbered.select("feature", "level",
                           F.concat(F.col("feature"), F.lit("__"), F.col("level")).alias("column_name"),
                           F.col("__idx").cast("int").alias("column_index"),
                           F.coalesce("in_train", F.lit(False)).alias("in_train"),
                           F.coalesce("in_test", F.lit(False)).alias("in_test"))


def one_hot_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dummy-column dictionary for train and test together."""
    df = _census(spark, tables_dir)
    return level_dictionary(df, nominal_columns(df))


def _one_hot_aligned_sql():
    import quarry.plans._census_schema as cs
    nominal = [(i, n) for i, (n, t) in enumerate(cs.CENSUS_COLUMNS)
               if (t == "string" and n != "income") or n in NOMINAL_CODES]
    unions = "\nUNION ALL\n".join(
        f"SELECT {i} AS pos, '{n}' AS feature, CAST({n} AS VARCHAR) AS level, year FROM census_records"
        for i, n in nominal)
    return f"""
WITH long AS ({unions}),
lv AS (SELECT pos, feature, level, bool_or(year = 23) AS in_train, bool_or(year = 24) AS in_test
       FROM long WHERE level IS NOT NULL GROUP BY pos, feature, level)
SELECT feature, level, feature || '__' || level AS column_name,
       (row_number() OVER (ORDER BY pos, level) - 1)::INT AS column_index,
       coalesce(in_train, false) AS in_train, coalesce(in_test, false) AS in_test
FROM lv
"""


def oversample(df: DataFrame, label_col: str, key_col: str, alpha: float,
               seed: int = SEED) -> DataFrame:
    """Majority rows once, plus int(n_majority / alpha) draws with replacement
    from the minority (the original minority rows are replaced).

    Minority rows get a distributed rank; draw j takes the row whose rank is
    floor(n_minority * u_j).  Draws are generated with ``spark.range`` and
    equi-joined to the ranks, so no group is collected anywhere.
    """
    spark = df.sparkSession
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    by = {r[label_col]: r["n"] for r in counts}
    n_true, n_false = by.get(True, 0), by.get(False, 0)
    majority = True if n_true > n_false else False
    n_major, n_minor = (n_true, n_false) if majority else (n_false, n_true)
    draws = int(n_major / alpha)
    major_rows = df.filter(F.col(label_col) == F.lit(majority))
    if n_minor == 0 or draws == 0:
        return major_rows
    minor = df.filter(F.col(label_col) == F.lit(not majority))
    ranked = ranking.seeded_rank(minor, key_col, seed).drop("u")
    picks = spark.range(draws).select(
        F.floor(F.lit(n_minor) * md5_uniform(seed, F.lit("draw"), F.col("id"))).cast("bigint")
        .alias("rank0"))
    drawn = picks.join(ranked, "rank0").drop("rank0")
    return major_rows.unionByName(drawn.select(*major_rows.columns))


def census_with_row_key(df: DataFrame) -> DataFrame:
    """Records have no id; a content hash serves as a stable key for seeded
    ranks (exact repeats share a key and are ordered arbitrarily among
    themselves, which does not change any count)."""
    return df.withColumn("__row_key", F.xxhash64(*[F.col(c) for c in df.columns]))


def oversample_minority(spark: SparkSession, tables_dir: str, alpha: float = 8) -> DataFrame:
    """Label counts of the training side after oversampling the minority."""
    df = with_side(_census(spark, tables_dir)).filter(F.col("side") == "train") \
        .withColumn("label", income_label())
    out = oversample(census_with_row_key(df), "label", "__row_key", alpha)
    return out.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


GAUSSIAN_FEATURES = ["age", "wageperhour", "capttaingain", "capitalloss", "stockdivdend",
                     "numberofemployee", "vetranbenifits", "weeksworked"]


def gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class priors, means and smoothed variances of the numeric columns."""
    df = with_side(_census(spark, tables_dir)).filter(F.col("side") == "train") \
        .withColumn("label", income_label())
    feats = GAUSSIAN_FEATURES
    total = df.select(F.count(F.lit(1))).scalar()
    eps = df.select(F.greatest(*[F.var_pop(F.col(c).cast("double")) for c in feats])).scalar() * 1e-9
    per = df.groupBy("label").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in feats],
        *[F.var_pop(F.col(c).cast("double")).alias(f"v_{c}") for c in feats])
    return per.select("label", (F.col("__n") / total).alias("prior"), _stack(
        [(F.lit(c), F.col(f"m_{c}"), F.col(f"v_{c}") + eps) for c in feats],
        ["feature", "mean", "variance"])).select("label", "feature", "prior", "mean", "variance")


GAUSSIAN_NB_SQL = """
WITH t AS (SELECT *, coalesce(income = ' 50000+.', false) AS label FROM census_records WHERE year = 23),
e AS (SELECT 1e-9 * greatest(""" + ", ".join(f"var_pop({c})" for c in GAUSSIAN_FEATURES) + """) AS eps,
             count(*) AS total FROM t)
""" + "\nUNION ALL\n".join(
    f"SELECT label, '{c}' AS feature, count(*) / any_value(total) AS prior, avg({c}) AS mean, "
    f"var_pop({c}) + any_value(eps) AS variance FROM t, e GROUP BY label" for c in GAUSSIAN_FEATURES)


CENSUS_COLUMN_PROFILE_SQL = _census_column_profile_sql()
TOP_CATEGORY_CROSSTAB_SQL = _crosstab_sql()
ONE_HOT_ALIGNED_SQL = _one_hot_aligned_sql()
