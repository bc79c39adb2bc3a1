import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.functions.text import clean_tokens, word_tokens
from quarry.operators import text as tx
from quarry.plans import labelled_text as lt
from tests.oracle_check import assert_same

CASES = [
    (lt.clean_text, lt.CLEAN_TEXT_SQL),
    (lt.word_frequencies, lt.WORD_FREQUENCIES_SQL),
    (lt.token_ids, lt.TOKEN_IDS_SQL),
    (lt.unknown_rate, lt.UNKNOWN_RATE_SQL),
    (lt.bag_of_words, lt.BAG_OF_WORDS_SQL),
    (lt.ngram_counts, lt.NGRAM_COUNTS_SQL),
    (lt.doc_frequency_cdf, lt.DOC_FREQUENCY_CDF_SQL),
    (lt.tfidf, lt.TFIDF_SQL),
    (lt.labelled_distinct_counts, lt.LABELLED_DISTINCT_COUNTS_SQL),
    (lt.naive_bayes_text, lt.NAIVE_BAYES_TEXT_SQL),
    (lt.nb_log_likelihood, lt.NB_LOG_LIKELIHOOD_SQL),
    (lt.predictive_terms, lt.PREDICTIVE_TERMS_SQL),
    (lt.worst_mispredictions, lt.WORST_MISPREDICTIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(fn(spark, tables), sql, tables, rel=1e-6, abs_tol=1e-7)


def test_clean_tokens_edges(spark):
    # Made-up posts covering links, digits, accents, stop words and blanks.
    rows = [(1, "The café\tis GREAT!!  https://x.io/a?b=1 2024 rocks"), (2, None), (3, ""),
            (4, "http://only.link"), (5, "emoji😀split under_score")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r.id: r.tok for r in df.select("id", clean_tokens(df.t).alias("tok")).collect()}
    assert got[1] == ["café", "great", "rocks"]
    assert got[2] == [] and got[3] == [] and got[4] == []
    assert got[5] == ["emoji", "split", "under_score"]


def test_bag_of_words_example(spark):
    # The worked example: 'Hop on pop', 'Hop off pop', 'Hop Hop hop'.
    df = spark.createDataFrame([(1, "Hop on pop"), (2, "Hop off pop"), (3, "Hop Hop hop")], "d long, t string")
    from quarry.operators import text as tx
    counts = tx.term_counts(df, "d", word_tokens(df.t))
    vocab = tx.vocabulary(counts, 3).collect()
    assert [(r.term, r.term_index) for r in sorted(vocab, key=lambda r: r.term_index)] == \
        [("hop", 0), ("off", 1), ("on", 2), ("pop", 3)]
    got = {(r.d, r.term): r.n for r in counts.collect()}
    assert got == {(1, "hop"): 1, (1, "on"): 1, (1, "pop"): 1, (2, "hop"): 1, (2, "off"): 1,
                   (2, "pop"): 1, (3, "hop"): 3}


def _brute_nb(train, test_docs, alpha, min_df=1):
    from collections import Counter
    df = Counter(t for toks in train.toks for t in set(toks))
    vocab = sorted(t for t, c in df.items() if c >= min_df)
    idx = {t: i for i, t in enumerate(vocab)}
    counts = np.zeros((2, len(vocab)))
    for toks, y in zip(train.toks, train.label):
        for t in toks:
            if t in idx:
                counts[y, idx[t]] += 1
    prior = np.array([(train.label == c).mean() for c in (0, 1)])
    logp = np.log((counts + alpha) / (counts.sum(1, keepdims=True) + alpha * len(vocab)))
    out = []
    for toks in test_docs:
        s = np.log(prior).copy()
        for t in toks:
            if t in idx:
                s += logp[:, idx[t]]
        out.append(s)
    return np.array(out)


def test_cross_validation_matches_brute_force(spark, sf001):
    docs = lt.labelled_docs(spark, sf001).toPandas()
    docs["toks"] = [__import__("re").findall(r"[^\W]{2,}", (t or "").lower()) for t in docs.tweet]
    train = docs[docs.is_train]
    cv = {r.fold: r for r in lt.nb_cross_validate(spark, sf001).collect()}
    accs = []
    for f in range(5):
        fit_rows, held = train[train.fold != f], train[train.fold == f]
        s = _brute_nb(fit_rows, held.toks, 1.0)
        pred = (s[:, 1] > s[:, 0]).astype(int)
        lse = np.logaddexp(s[:, 0], s[:, 1])
        ll = np.where(held.label == 1, s[:, 1], s[:, 0]) - lse
        accs.append((pred == held.label).mean())
        assert cv[f].rows == len(held)
        assert math.isclose(cv[f].accuracy, accs[-1], rel_tol=1e-9)
        assert math.isclose(cv[f].log_likelihood, ll.sum(), rel_tol=1e-6)
    assert math.isclose(cv[-1].accuracy, np.mean(accs), rel_tol=1e-9)


def test_alpha_search_and_sweep(spark, sf001):
    search = lt.nb_alpha_search(spark, sf001).toPandas()
    assert sorted(search.alpha) == lt.ALPHAS and search.is_best.sum() == 1
    best = search[search.is_best].iloc[0]
    assert best.cv_log_likelihood == search.cv_log_likelihood.max()
    sweep = lt.ngram_sweep(spark, sf001, max_n=3).toPandas().sort_values("n")
    assert list(sweep.n) == [1, 2, 3] and sweep.vocabulary.is_monotonic_increasing
    assert sweep.train_accuracy.between(0, 1).all()


def test_text_classifier(spark, sf001, scratch_dir):
    r = lt.tweet_text_classifier(spark, sf001, output_dir=scratch_dir).first()
    assert r.best_alpha in lt.ALPHAS and r.vocabulary > 0
    assert 0 <= r.test_accuracy <= 1
    assert spark.read.parquet(f"{scratch_dir}/term_table").count() == r.vocabulary


def test_embed_sequence(spark, sf001):
    emb = lt.embed_sequence(spark, sf001).limit(50).toPandas()
    ids = lt.token_ids(spark, sf001).toPandas().set_index("tweet_id")
    vec = lt._vectors(spark, sf001).toPandas().set_index("word_id")
    for row in emb.itertuples():
        want = np.concatenate([np.asarray(vec.vector[i], dtype=np.float32) if i in vec.index
                               else np.zeros(50, np.float32) for i in ids.ids[row.tweet_id]])
        assert np.array_equal(np.asarray(row.features, dtype=np.float32), want)


def _py_stem(w):
    import re
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]

    def fix(s):
        if re.search(r"(at|bl|iz)$", s):
            return s + "e"
        if re.search(r"([^aeioulsz])\1$", s):
            return s[:-1]
        return s
    if w.endswith("eed"):
        return w[:-1] if re.search(r"[aeiou][^aeiou].*eed$", w) else w
    m = re.match(r"^(.*[aeiou].*)ed$", w)
    if m:
        return fix(m.group(1))
    m = re.match(r"^(.*[aeiou].*)ing$", w)
    if m:
        return fix(m.group(1))
    return w


def test_light_stem_examples(spark):
    from quarry.functions.text import light_stem
    # Made-up word list covering each rule.
    words = ["caresses", "ponies", "caress", "cats", "feed", "agreed", "plastered", "bled",
             "motoring", "sing", "conflated", "troubled", "sized", "hopping", "falling", "hissing"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(light_stem(F.col("w"))).collect()]
    assert got == ["caress", "poni", "caress", "cat", "feed", "agree", "plaster", "bled",
                   "motor", "sing", "conflate", "trouble", "size", "hop", "fall", "hiss"]
    assert got == [_py_stem(w) for w in words]


def test_normalized_tokens_match_python(spark, sf001):
    got = {r.tweet_id: r.tokens for r in lt.normalized_tokens(spark, sf001).collect()}
    clean = {r.tweet_id: r.tokens for r in lt.clean_text(spark, sf001).collect()}
    assert got.keys() == clean.keys()
    for k, toks in clean.items():
        assert got[k] == [_py_stem(w) for w in toks]


def test_lemma_table_keeps_order(spark):
    from quarry.operators.text import normalize_tokens
    # Made-up documents and lemma table.
    docs = spark.createDataFrame([(1, ["mice", "running", "cats"]), (2, [])], "d long, toks array<string>")
    lemmas = spark.createDataFrame([("mice", "mouse"), ("run", "run")], "word string, lemma string")
    got = {r.d: r.tokens for r in normalize_tokens(docs, "d", F.col("toks"), lemmas).collect()}
    assert got == {1: ["mouse", "run", "cat"], 2: []}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lemmatized_vocabulary(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = lt.lemmatized_vocabulary(spark, tables).collect()
    tokens = [t for r in lt.clean_text(spark, tables).collect() for t in r.tokens]
    assert {r.token: r.n for r in rows} == Counter(tokens) and len(rows) == len(set(tokens))
    words = {r.word for r in spark.read.parquet(f"{tables}/word_vectors.parquet").collect()}
    for row in rows:
        starts = [row.stem[:k] for k in range(4, len(row.stem)) if row.stem[:k] in words]
        assert row.lemma == (starts[0] if row.stem in words and starts else row.stem)


def test_weights_know_training_terms_only(spark):
    # Made-up counts; "new" is in no training document.
    counts = spark.createDataFrame([(1, "a", 1), (1, "new", 5), (2, "new", 1)], "doc long, term string, n long")
    known = spark.createDataFrame([("a", 3), ("b", 1)], "term string, df long")
    weights = tx.tfidf_weights(counts, "doc", F.lit(4), known=known)
    assert [tuple(r) for r in weights.collect()] == [(1, "a", 1.0)]
    placed = weights.select("doc", F.lit(7).alias("term_index"), F.col("tfidf").alias("weight"))
    found = dict(tx.sparse_features(counts.select("doc").distinct(), "doc", placed, 9).collect())
    assert found == {1: Vectors.sparse(9, {7: 1.0}), 2: Vectors.sparse(9, {})}


def test_ngrams_split_each_text_once(spark):
    docs = spark.createDataFrame([(1, "to be or not to be")], "tweet_id long, tweet string")
    counts = tx.ngram_counts(docs, "tweet_id", word_tokens(F.col("tweet")), 3)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert {r.ngram: r.n for r in counts.where("size = 2").collect()} == {
        "to be": 2, "be or": 1, "or not": 1, "not to": 1}
