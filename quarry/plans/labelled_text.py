"""Text features and naive Bayes sentiment models over ``labelled_tweets``.

Documents are labelled posts (non-null text).  The binary label is 1 for
positive posts (codes 2 and 3, the second batch's code for positive), else 0.
Train/test sides and folds come from a seeded MD5 uniform of the post id, so
they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_uniform
from quarry.functions.stemming import porter_stem
from quarry.functions.text import ENGLISH_STOP_WORDS, clean_tokens, word_tokens
from quarry.operators import classify, evaluate
from quarry.operators import naive_bayes as nb
from quarry.operators import text as tx
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import Tables

SEED = 42
ALPHAS = [0.1, 1.0, 5.0, 10.0, 50.0]
FOLDS = [0, 1, 2, 3, 4]


def _tweets(spark, tables_dir):
    return Tables(spark, tables_dir).labelled_tweets


# --- cleaning and token features ------------------------------------------------------

def clean_text(spark: SparkSession, tables_dir: str, stop_words=tuple(ENGLISH_STOP_WORDS)) -> DataFrame:
    """Lower-case word tokens of each post without links, digits,
    punctuation or stop words."""
    t = _tweets(spark, tables_dir)
    tokens = clean_tokens(F.col("tweet"), list(stop_words))
    return t.select("tweet_id", F.array_join(tokens, " ").alias("clean"), tokens.alias("tokens"))


def _stop_sql():
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


CLEAN_TEXT_SQL = f"""
WITH t AS (SELECT tweet_id,
  list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(coalesce(tweet, ''),
              'https?://\\S*', '', 'g'), '[0-9]', '', 'g')), '[^\\p{{L}}\\p{{N}}_]+'),
              lambda w: length(w) > 0 AND NOT list_contains({_stop_sql()}, w)) AS tokens
  FROM labelled_tweets)
SELECT tweet_id, array_to_string(tokens, ' ') AS clean, tokens FROM t
"""


def word_frequencies(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The 100 most frequent cleaned tokens (the table behind a word cloud)."""
    t = _tweets(spark, tables_dir)
    return tx.top_terms(t, clean_tokens(F.col("tweet")), top, "token")


WORD_FREQUENCIES_SQL = f"""
WITH c AS ({CLEAN_TEXT_SQL}),
n AS (SELECT tok AS token, count(*) AS n FROM (SELECT unnest(tokens) AS tok FROM c) GROUP BY tok)
SELECT token, n, rank::INT AS rank FROM (
  SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM n) WHERE rank <= 100
"""


def _vectors(spark, tables_dir):
    return Tables(spark, tables_dir).word_vectors


def token_id_table(tweets: DataFrame, vectors: DataFrame, length: int = 10, pad_id: int = 0,
                   unknown_id=None) -> DataFrame:
    """(tweet_id, ids, n_tokens, n_unknown) for cleaned tokens."""
    unk = F.lit(unknown_id) if unknown_id is not None else vectors.select(F.max("word_id")).scalar()
    docs = tweets.select("tweet_id", clean_tokens(F.col("tweet")).alias("__tokens"))
    return tx.lookup_ids(docs, "tweet_id", F.col("__tokens"), vectors, length, pad_id, unk)


def token_ids(spark: SparkSession, tables_dir: str, length: int = 10, pad_id: int = 0) -> DataFrame:
    """First ten cleaned tokens as vocabulary ids, unknown words as the last id,
    right-padded."""
    return token_id_table(_tweets(spark, tables_dir), _vectors(spark, tables_dir), length, pad_id)


TOKEN_IDS_SQL = f"""
WITH c AS ({CLEAN_TEXT_SQL}),
v AS (SELECT word, min(word_id) AS wid FROM word_vectors GROUP BY word),
u AS (SELECT max(word_id) AS unk FROM word_vectors),
p AS (SELECT tweet_id, unnest(tokens[1:10]) AS tok, generate_subscripts(tokens[1:10], 1) AS pos FROM c),
m AS (SELECT p.tweet_id, list(coalesce(v.wid, u.unk) ORDER BY pos) AS ids,
             count(*)::INT AS n_tokens, count(*) FILTER (WHERE v.wid IS NULL)::INT AS n_unknown
      FROM p LEFT JOIN v ON v.word = p.tok CROSS JOIN u GROUP BY p.tweet_id)
SELECT c.tweet_id,
       CAST(list_concat(coalesce(m.ids, []), list_transform(range(10 - coalesce(m.n_tokens, 0)), lambda x: 0))
            AS INT[]) AS ids,
       coalesce(m.n_tokens, 0) AS n_tokens, coalesce(m.n_unknown, 0) AS n_unknown
FROM c LEFT JOIN m USING (tweet_id)
"""


def unknown_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the truncated percentage of unknown tokens per post."""
    ids = token_ids(spark, tables_dir)
    pct = F.when(F.col("n_tokens") > 0,
                 F.floor(F.lit(100) * F.col("n_unknown") / F.col("n_tokens")).cast("int"))
    per = ids.select(pct.alias("unknown_pct"))
    total = per.select(F.count(F.lit(1))).scalar()
    return per.groupBy("unknown_pct").agg(F.count(F.lit(1)).alias("posts")).select(
        "unknown_pct", "posts", (F.col("posts") / total).alias("share"),
        (F.col("unknown_pct") < 10).alias("under_10"))


UNKNOWN_RATE_SQL = f"""
WITH t AS ({TOKEN_IDS_SQL}),
p AS (SELECT CASE WHEN n_tokens > 0 THEN floor(100 * n_unknown / n_tokens)::INT END AS unknown_pct FROM t)
SELECT unknown_pct, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share, unknown_pct < 10 AS under_10
FROM p GROUP BY unknown_pct
"""


def embed_sequence(spark: SparkSession, tables_dir: str, dim: int = 50) -> DataFrame:
    """Each post's ten token ids as one 500-float vector of word vectors."""
    vectors = _vectors(spark, tables_dir)
    ids = token_id_table(_tweets(spark, tables_dir), vectors)
    return tx.embed_ids(ids, "tweet_id", vectors, dim)


# --- bag of words ---------------------------------------------------------------------------

def _docs(spark, tables_dir):
    return _tweets(spark, tables_dir).filter(F.col("tweet").isNotNull())


def bag_of_words(spark: SparkSession, tables_dir: str, min_df=1) -> DataFrame:
    """Term counts per post over an alphabetical vocabulary with min_df."""
    docs = _docs(spark, tables_dir)
    counts = tx.term_counts(docs, "tweet_id", word_tokens(F.col("tweet")))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    vocab = tx.vocabulary(counts, n_docs, min_df)
    return counts.join(vocab.select("term", "term_index"), "term") \
                 .select("tweet_id", "term", "term_index", "n")


WORD_TOKENS_SQL = ("SELECT tweet_id, unnest(regexp_extract_all(lower(tweet), '[\\p{L}\\p{N}_]{2,}')) AS term "
                   "FROM labelled_tweets WHERE tweet IS NOT NULL")

BAG_OF_WORDS_SQL = f"""
WITH tok AS ({WORD_TOKENS_SQL}),
c AS (SELECT tweet_id, term, count(*) AS n FROM tok GROUP BY ALL),
v AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
      FROM (SELECT DISTINCT term FROM c))
SELECT tweet_id, term, term_index, n FROM c JOIN v USING (term)
"""


def ngram_counts(spark: SparkSession, tables_dir: str, max_n: int = 2) -> DataFrame:
    """Counts of all 1..N-grams in each post."""
    docs = _docs(spark, tables_dir)
    return tx.ngram_counts(docs, "tweet_id", word_tokens(F.col("tweet")), max_n) \
             .select("tweet_id", "ngram", F.col("size").cast("int"), "n")


NGRAM_COUNTS_SQL = """
WITH d AS (SELECT tweet_id, regexp_extract_all(lower(tweet), '[\\p{L}\\p{N}_]{2,}') AS toks
           FROM labelled_tweets WHERE tweet IS NOT NULL),
g AS (SELECT tweet_id, unnest(toks) AS ngram, 1 AS size FROM d
      UNION ALL
      SELECT tweet_id, toks[i] || ' ' || toks[i + 1], 2 FROM d, range(1, 100000) r(i) WHERE i < len(toks))
SELECT tweet_id, ngram, size::INT AS size, count(*) AS n FROM g GROUP BY ALL
"""


def doc_frequency_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative distribution of term document frequencies."""
    docs = _docs(spark, tables_dir)
    return tx.frequency_cdf(tx.term_counts(docs, "tweet_id", word_tokens(F.col("tweet"))))


DOC_FREQUENCY_CDF_SQL = f"""
WITH tok AS ({WORD_TOKENS_SQL}),
df AS (SELECT term, count(DISTINCT tweet_id) AS df FROM tok GROUP BY term),
g AS (SELECT df, count(*) AS terms FROM df GROUP BY df)
SELECT df, terms, CASE WHEN sum(terms) OVER () = 1 THEN 1.0
       ELSE (sum(terms) OVER (ORDER BY df) - 1) / (sum(terms) OVER () - 1) END AS cdf
FROM g
"""


def tfidf(spark: SparkSession, tables_dir: str, stop_words=tuple(ENGLISH_STOP_WORDS)) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights per post and term."""
    docs = _docs(spark, tables_dir)
    stop = list(stop_words)
    tokens = F.filter(word_tokens(F.col("tweet")), lambda w: ~w.isin(stop)) if stop \
        else word_tokens(F.col("tweet"))
    counts = tx.term_counts(docs, "tweet_id", tokens)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return tx.tfidf_weights(counts, "tweet_id", n_docs)


TFIDF_SQL = f"""
WITH tok AS (SELECT * FROM ({WORD_TOKENS_SQL}) WHERE NOT list_contains({_stop_sql()}, term)),
c AS (SELECT tweet_id, term, count(*) AS tf FROM tok GROUP BY ALL),
n AS (SELECT count(*) AS n FROM labelled_tweets WHERE tweet IS NOT NULL),
df AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT tweet_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM c JOIN df USING (term), n)
SELECT tweet_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY tweet_id)) AS tfidf FROM w
"""


def labelled_distinct_counts(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    """Rows, distinct texts and labels, and null texts of the labelled posts."""
    t = _tweets(spark, tables_dir)
    distinct = F.approx_count_distinct if approximate else F.count_distinct
    return t.agg(F.count(F.lit(1)).alias("rows"), distinct("tweet").alias("texts"),
                 distinct("sentiment").alias("labels"),
                 F.count_if(F.col("tweet").isNull()).alias("null_texts"))


LABELLED_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT tweet) AS texts, count(DISTINCT sentiment) AS labels,
       count(*) FILTER (WHERE tweet IS NULL) AS null_texts FROM labelled_tweets
"""


# --- naive Bayes ------------------------------------------------------------------------------

def labelled_docs(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Non-null posts with label, seeded uniform, side and fold."""
    t = _docs(spark, tables_dir)
    u = md5_uniform(seed, F.col("tweet_id"))
    return t.select("tweet_id", "tweet",
                    F.when(F.col("sentiment").isin(2, 3), 1).otherwise(0).alias("label"),
                    u.alias("u")) \
            .withColumn("is_train", F.col("u") < 0.7) \
            .withColumn("fold", F.when(F.col("is_train"), F.floor(F.col("u") / 0.14).cast("int")))


def _doc_terms(docs: DataFrame, max_n: int = 1) -> DataFrame:
    toks = word_tokens(F.col("tweet"))
    if max_n == 1:
        counts = tx.term_counts(docs, "tweet_id", toks)
    else:
        counts = tx.ngram_counts(docs, "tweet_id", toks, max_n).withColumnRenamed("ngram", "term")
    return counts.join(docs.select("tweet_id", "label", "is_train", "fold"), "tweet_id")


def _fit_and_score(spark, tables_dir, alpha, min_df):
    docs = labelled_docs(spark, tables_dir)
    terms = _doc_terms(docs)
    train_terms = terms.filter("is_train")
    model, priors = nb.fit(train_terms, docs.filter("is_train"), [], alpha, min_df)
    scored = nb.nb_score(terms.select("tweet_id", "term", "n"),
                         docs.select("tweet_id", "tweet", "label", "is_train"),
                         model, priors, [], "tweet_id")
    return docs, terms, model, priors, scored


def naive_bayes_text(spark: SparkSession, tables_dir: str, alpha: float = 1.0,
                     min_df: int = 1) -> DataFrame:
    """Multinomial naive Bayes fitted on training posts; every post scored."""
    *_, scored = _fit_and_score(spark, tables_dir, alpha, min_df)
    return scored.select("tweet_id", "is_train", "label", "p_positive", "prediction")


NB_BASE_SQL = """
WITH d AS (SELECT tweet_id, tweet, CASE WHEN sentiment IN (2, 3) THEN 1 ELSE 0 END AS label,
                  (('0x' || substr(md5('42:' || CAST(tweet_id AS VARCHAR)), 1, 8))::UBIGINT::DOUBLE
                   / 4294967296.0) AS u
           FROM labelled_tweets WHERE tweet IS NOT NULL),
docs AS (SELECT *, u < 0.7 AS is_train FROM d),
tok AS (SELECT tweet_id, unnest(regexp_extract_all(lower(tweet), '[\\p{L}\\p{N}_]{2,}')) AS term FROM docs),
c AS (SELECT tweet_id, term, count(*) AS n FROM tok GROUP BY ALL),
ct AS (SELECT c.*, docs.label, docs.is_train FROM c JOIN docs USING (tweet_id)),
st AS (SELECT term, sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS c0,
              sum(CASE WHEN label = 1 THEN n ELSE 0 END) AS c1
       FROM ct WHERE is_train GROUP BY term),
tot AS (SELECT sum(c0) AS t0, sum(c1) AS t1, count(*) AS v FROM st),
pr AS (SELECT ln(count(*) FILTER (WHERE label = 0) / count(*)) AS lpr0,
              ln(count(*) FILTER (WHERE label = 1) / count(*)) AS lpr1 FROM docs WHERE is_train),
m AS (SELECT term, ln((c0 + 1.0) / (t0 + 1.0 * v)) AS lp0, ln((c1 + 1.0) / (t1 + 1.0 * v)) AS lp1 FROM st, tot),
s AS (SELECT tweet_id, sum(n * lp0) AS s0, sum(n * lp1) AS s1 FROM c JOIN m USING (term) GROUP BY tweet_id),
sc AS (SELECT docs.tweet_id, docs.tweet, docs.is_train, docs.label, lpr0 + coalesce(s0, 0) AS sc0,
              lpr1 + coalesce(s1, 0) AS sc1
       FROM docs LEFT JOIN s USING (tweet_id), pr),
p AS (SELECT *, 1.0 / (1.0 + exp(sc0 - sc1)) AS p_positive,
             CASE WHEN label = 1 THEN sc1 ELSE sc0 END
               - (greatest(sc0, sc1) + ln(exp(sc0 - greatest(sc0, sc1)) + exp(sc1 - greatest(sc0, sc1)))) AS loglik
      FROM sc)
"""

NAIVE_BAYES_TEXT_SQL = NB_BASE_SQL + """
SELECT tweet_id, is_train, label, p_positive, CASE WHEN p_positive > 0.5 THEN 1 ELSE 0 END AS prediction FROM p
"""


def nb_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed log-probability of the true class on the train and test sides."""
    *_, scored = _fit_and_score(spark, tables_dir, 1.0, 1)
    return scored.groupBy(F.when(F.col("is_train"), "train").otherwise("test").alias("side")) \
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("loglik").alias("log_likelihood"))


NB_LOG_LIKELIHOOD_SQL = NB_BASE_SQL + """
SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS side, count(*) AS rows, sum(loglik) AS log_likelihood
FROM p GROUP BY 1
"""


def predictive_terms(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Vocabulary terms most and least indicative of a positive post."""
    _, _, model, priors, _ = _fit_and_score(spark, tables_dir, 1.0, 1)
    pri = priors.drop("V")
    scored = model.join(F.broadcast(pri), "__model").select(
        "term", (F.col("lpr0") + F.col("lp0")).alias("__a"), (F.col("lpr1") + F.col("lp1")).alias("__b"))
    scored = scored.withColumn("p_positive", 1 / (1 + F.exp(F.col("__a") - F.col("__b"))))
    pos = scored.orderBy(F.col("p_positive").desc(), "term").limit(top).withColumn("side", F.lit("positive"))
    neg = scored.orderBy(F.col("p_positive").asc(), "term").limit(top).withColumn("side", F.lit("negative"))
    both = pos.unionByName(neg)
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "positive", -F.col("p_positive")).otherwise(F.col("p_positive")), "term")
    return both.select("side", F.row_number().over(w).cast("int").alias("rank"), "term", "p_positive")


PREDICTIVE_TERMS_SQL = NB_BASE_SQL + """,
tp AS (SELECT term, 1.0 / (1.0 + exp((lpr0 + lp0) - (lpr1 + lp1))) AS p_positive FROM m, pr),
r AS (SELECT 'positive' AS side, row_number() OVER (ORDER BY p_positive DESC, term)::INT AS rank, term, p_positive FROM tp
      UNION ALL
      SELECT 'negative', row_number() OVER (ORDER BY p_positive ASC, term)::INT, term, p_positive FROM tp)
SELECT * FROM r WHERE rank <= 10
"""


def worst_mispredictions(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per true class, the five test posts predicted most confidently wrong."""
    *_, scored = _fit_and_score(spark, tables_dir, 1.0, 1)
    wrong = scored.filter((~F.col("is_train")) & (F.col("prediction") != F.col("label")))
    key = F.when(F.col("label") == 1, F.col("p_positive")).otherwise(-F.col("p_positive"))
    w = Window.partitionBy("label").orderBy(key, "tweet_id")
    return wrong.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top) \
                .select("label", "rank", "tweet_id", "p_positive", "tweet")


WORST_MISPREDICTIONS_SQL = NB_BASE_SQL + """,
w AS (SELECT *, CASE WHEN p_positive > 0.5 THEN 1 ELSE 0 END AS prediction FROM p WHERE NOT is_train),
r AS (SELECT label, row_number() OVER (PARTITION BY label ORDER BY
             CASE WHEN label = 1 THEN p_positive ELSE -p_positive END, tweet_id)::INT AS rank,
             tweet_id, p_positive, tweet FROM w WHERE prediction <> label)
SELECT * FROM r WHERE rank <= 5
"""


def _cv_scores(spark, tables_dir, alphas, min_df):
    docs = labelled_docs(spark, tables_dir)
    train_docs = docs.filter("is_train")
    terms = _doc_terms(docs).filter("is_train")
    stats, priors = nb.held_out_stats(terms, train_docs, FOLDS, "fold", min_df)
    al = F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    stats = stats.select("*", al)
    priors = priors.select("*", al)
    model, pri = nb.nb_model(stats, priors, ["alpha", "held_out"], F.col("alpha"))
    held = terms.select(F.col("fold").alias("held_out"), "tweet_id", "term", "n") \
                .select("*", al)
    held_docs = train_docs.select(F.col("fold").alias("held_out"), "tweet_id", "label").select("*", al)
    return nb.nb_score(held, held_docs, model, pri, ["alpha", "held_out"], "tweet_id")


def nb_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy and log-likelihood on the training side."""
    scored = _cv_scores(spark, tables_dir, [1.0], 1)
    per = scored.groupBy(F.col("held_out").alias("fold")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.sum("loglik").alias("log_likelihood"))
    overall = per.agg(F.lit(-1).alias("fold"), F.sum("rows").alias("rows"),
                      F.avg("accuracy").alias("accuracy"), F.avg("log_likelihood").alias("log_likelihood"))
    return per.select(F.col("fold").cast("int"), "rows", "accuracy", "log_likelihood") \
              .unionByName(overall.select(F.col("fold").cast("int"), "rows", "accuracy", "log_likelihood"))


def nb_alpha_search(spark: SparkSession, tables_dir: str, alphas=tuple(ALPHAS), min_df: int = 3) -> DataFrame:
    """Smoothing chosen by five-fold log-likelihood, with train and test
    accuracy of each smoothing refitted on all training rows."""
    cv = _cv_scores(spark, tables_dir, list(alphas), min_df) \
        .groupBy("alpha").agg(F.sum("loglik").alias("cv_log_likelihood"))
    docs = labelled_docs(spark, tables_dir)
    terms = _doc_terms(docs)
    al = F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    train_terms = terms.filter("is_train").select("*", al)
    model, priors = nb.fit(train_terms, docs.filter("is_train").select("*", al), ["alpha"],
                           F.col("alpha"), min_df)
    scored = nb.nb_score(terms.select("tweet_id", "term", "n", al),
                         docs.select("tweet_id", "label", "is_train", al), model, priors,
                         ["alpha"], "tweet_id")
    correct = (F.col("prediction") == F.col("label")).cast("double")
    acc = scored.groupBy("alpha").agg(
        F.avg(F.when(F.col("is_train"), correct)).alias("train_accuracy"),
        F.avg(F.when(~F.col("is_train"), correct)).alias("test_accuracy"))
    out = cv.join(acc, "alpha")
    best = Window.orderBy(F.col("cv_log_likelihood").desc(), F.col("alpha"))
    return out.withColumn("is_best", F.row_number().over(best) == 1) \
              .select("alpha", "cv_log_likelihood", "train_accuracy", "test_accuracy", "is_best")


def ngram_sweep(spark: SparkSession, tables_dir: str, max_n: int = 6) -> DataFrame:
    """Train and test accuracy of naive Bayes as the n-gram range grows."""
    docs = labelled_docs(spark, tables_dir)
    grams = _doc_terms(docs, max_n)
    # a k-gram belongs to every model with range n >= k
    models = F.explode(F.sequence(F.col("size"), F.lit(max_n))).alias("ngram_n")
    keyed = grams.select("*", models)
    # Counted over all posts first, so that terms and not posts are copied per model.
    totals = grams.filter("is_train").groupBy("term", "size", "label").agg(F.sum("n").alias("n")).select("*", models)
    ns = F.explode(F.sequence(F.lit(1), F.lit(max_n))).alias("ngram_n")
    model, priors = nb.fit(totals, docs.filter("is_train").select("*", ns),
                           ["ngram_n"], 1.0, 1)
    scored = nb.nb_score(keyed.select("ngram_n", "tweet_id", "term", "n"),
                         docs.select("tweet_id", "label", "is_train", ns), model, priors,
                         ["ngram_n"], "tweet_id")
    correct = (F.col("prediction") == F.col("label")).cast("double")
    acc = scored.groupBy("ngram_n").agg(
        F.avg(F.when(F.col("is_train"), correct)).alias("train_accuracy"),
        F.avg(F.when(~F.col("is_train"), correct)).alias("test_accuracy"))
    return acc.join(priors.select("ngram_n", F.col("V").cast("bigint").alias("vocabulary")), "ngram_n") \
              .select(F.col("ngram_n").cast("int").alias("n"), "vocabulary", "train_accuracy",
                      "test_accuracy")


def tweet_text_classifier(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          min_df: int = 3) -> DataFrame:
    """Whole text job: choose smoothing by cross-validation, refit on the
    training rows, write the model's term table and the test predictions,
    and report test quality."""
    out_dir = output_dir or scratch_path(spark, "tweet-text-classifier")
    search = nb_alpha_search(spark, tables_dir, min_df=min_df)
    best_alpha = search.filter("is_best").select("alpha").first()["alpha"]
    docs, terms, _, _, _ = _fit_and_score(spark, tables_dir, best_alpha, min_df)
    model, priors = nb.fit(terms.filter("is_train"), docs.filter("is_train"), [], best_alpha, min_df)
    model.drop("__model").write.mode("overwrite").parquet(f"{out_dir}/term_table")
    scored = nb.nb_score(terms.select("tweet_id", "term", "n"),
                         docs.select("tweet_id", "label", "is_train"), model, priors, [], "tweet_id")
    scored.filter(~F.col("is_train")).select("tweet_id", "label", "p_positive", "prediction") \
          .write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    correct = (F.col("prediction") == F.col("label")).cast("double")
    acc = scored.agg(F.avg(F.when(F.col("is_train"), correct)).alias("train_accuracy"),
                     F.avg(F.when(~F.col("is_train"), correct)).alias("test_accuracy"))
    m = evaluate.classification_metrics(scored.filter(~F.col("is_train")), "label", "prediction")
    vocab = priors.select(F.col("V").cast("bigint")).scalar()
    return acc.join(m, how="left").select(
        F.lit(float(best_alpha)).alias("best_alpha"), vocab.alias("vocabulary"),
        "train_accuracy", "test_accuracy", "precision", "recall", "f1")


def normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tokens of each labelled post, reduced to light stems."""
    t = _tweets(spark, tables_dir)
    return tx.normalize_tokens(t, "tweet_id", clean_tokens(F.col("tweet")))


def lemmatized_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cleaned word with its uses, its stem, and the dictionary
    form of the stem.  Words are counted first, so each is stemmed once."""
    tokens = _tweets(spark, tables_dir).select(F.explode(clean_tokens(F.col("tweet"))).alias("token"))
    stems = tokens.groupBy("token").agg(F.count("*").alias("n")).withColumn("stem", porter_stem(F.col("token")))
    forms = tx.dictionary_forms(_vectors(spark, tables_dir)).withColumnRenamed("word", "stem")
    return stems.join(forms, "stem", "left").select("token", "n", "stem", F.coalesce("lemma", "stem").alias("lemma"))


def text_weight_classifiers(spark: SparkSession, tables_dir: str, trees: int = 10, max_depth: int = 30,
                            seed: int = SEED) -> DataFrame:
    """Naive Bayes and a random forest on TF-IDF weights: their accuracy on the
    training and test posts.  Terms and weights come from training posts only."""
    docs = labelled_docs(spark, tables_dir).select("tweet_id", "tweet", "label", "is_train")
    tokens = F.filter(word_tokens(F.col("tweet")), lambda w: ~w.isin(ENGLISH_STOP_WORDS))
    sides = docs.drop("tweet")
    counts = tx.term_counts(docs, "tweet_id", tokens).join(sides, "tweet_id")
    training = sides.where("is_train")
    n_docs = F.lit(training.count())
    terms = cut_lineage(tx.vocabulary(counts.where("is_train"), n_docs))
    weights = cut_lineage(tx.tfidf_weights(counts.select("tweet_id", "term", "n"), "tweet_id", n_docs,
                                           known=terms.select("term", "df")).withColumnRenamed("tfidf", "n"))
    bayes = nb.nb_score(weights, sides, *nb.fit(weights.join(training, "tweet_id"), training, [], 1.0), [], "tweet_id")

    placed = weights.join(terms.select("term", "term_index"), "term").select(
        "tweet_id", "term_index", F.col("n").alias("weight"))
    rows = cut_lineage(tx.sparse_features(sides, "tweet_id", placed, max(1, terms.count()), classify.FEATURES)
                       .withColumn(classify.LABEL, F.col("label").cast("double")))
    forest = classify.random_forest(trees, max_depth, seed).fit(rows.where("is_train")).transform(rows)

    columns = ["model", F.when(F.col("is_train"), "train").otherwise("test").alias("side"), "label", "prediction"]
    scored = bayes.withColumn("model", F.lit("naive_bayes")).select(*columns).unionByName(
        forest.withColumn("model", F.lit("random_forest")).select(*columns))
    return scored.groupBy("model", "side").agg(
        F.count("*").alias("posts"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
