import numpy as np
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from quarry.functions.text import clean_tokens
from quarry.operators import text as tx
from quarry.operators.sentiment_model import SentimentModel
from quarry.plans import sentiment as se
from quarry.sources.tables import Tables


def test_model_round_trip_is_identical(spark, data_dir, scratch_dir):
    out = se.sentiment_model_roundtrip(spark, f"{data_dir}/sf0.01", model_dir=f"{scratch_dir}/m")
    assert out.count() > 0
    assert out.filter(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_embedding_classifier_laws(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.1"
    out = se.sentiment_embedding_classifier(spark, tables, output_dir=scratch_dir).toPandas()
    probs = out[["p0", "p1", "p2"]].to_numpy()
    assert ((probs >= 0) & (probs <= 1)).all()
    assert np.allclose(probs.sum(axis=1), 1.0)
    assert (out.prediction == probs.argmax(axis=1)).all()
    train = se.labelled_three_class(spark, tables).filter("is_train").toPandas()
    majority = train.label.value_counts().idxmax()
    baseline = (out.label == majority).mean()
    assert (out.prediction == out.label).mean() > baseline + 0.05
    losses = spark.read.parquet(f"{scratch_dir}/loss_history").orderBy("iteration").toPandas().loss
    assert losses.iloc[-1] <= losses.iloc[0]


def test_contagion_report_shape(spark, data_dir):
    rep = se.sentiment_contagion_report(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(rep) > 0
    assert (rep.total > 0).all() and (rep.p_total > 0).all()
    for c in ("sent_avg", "p_sent_avg", "lex_avg", "p_lex_avg"):
        assert rep[c].between(0, 2).all()


def test_features_without_moving_texts(spark, data_dir):
    """The features are those of joins with the word vectors, but no row is shuffled."""
    vectors = Tables(spark, f"{data_dir}/sf0.001").word_vectors
    params = {"length": 10, "pad_id": 0, "dim": 50, "stop_words": [],
              "unknown_id": vectors.agg(F.max("word_id")).first()[0]}
    docs = Tables(spark, f"{data_dir}/sf0.001").labelled_tweets.select("tweet_id", "tweet").where("tweet IS NOT NULL")
    found = SentimentModel.features(docs, "tweet", vectors, params)
    assert "Exchange" not in found._jdf.queryExecution().toString()
    ids = tx.lookup_ids(docs, "tweet_id", clean_tokens(F.col("tweet"), []), vectors, 10, 0, F.lit(params["unknown_id"]))
    joined = tx.embed_ids(ids, "tweet_id", vectors, 50).withColumnRenamed("features", "expected")
    both = found.select("tweet_id", vector_to_array("features", "float32").alias("features")).join(joined, "tweet_id")
    assert both.count() == docs.count() > 0 and both.where("features != expected").count() == 0
