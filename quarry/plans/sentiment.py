"""Sentiment model jobs: training on labelled posts, save/reload round trip,
and the contagion report that compares friends' and profiles' moods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_uniform
from quarry.operators import social as so
from quarry.operators.sentiment_model import SentimentModel
from quarry.plans import social
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import Tables

SEED = 42


def labelled_three_class(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Non-null labelled posts, label with 3 recoded to 2, seeded side."""
    t = Tables(spark, tables_dir).labelled_tweets.filter(F.col("tweet").isNotNull())
    return t.select("tweet_id", "tweet",
                    F.when(F.col("sentiment") == 3, 2).otherwise(F.col("sentiment")).cast("int")
                    .alias("label"),
                    (md5_uniform(seed, F.col("tweet_id")) < 0.7).alias("is_train"))


def train_sentiment_model(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> SentimentModel:
    docs = labelled_three_class(spark, tables_dir)
    vectors = Tables(spark, tables_dir).word_vectors
    return SentimentModel.fit(docs.filter("is_train"), "tweet", "label", vectors,
                              max_iter=max_iter)


def sentiment_embedding_classifier(spark: SparkSession, tables_dir: str,
                                   output_dir: str | None = None) -> DataFrame:
    """Train the word-vector sentiment classifier; write its loss per
    iteration, validation accuracy and the saved model; return test predictions."""
    out = output_dir or scratch_path(spark, "sentiment-classifier")
    docs = labelled_three_class(spark, tables_dir)
    model = train_sentiment_model(spark, tables_dir)
    spark.createDataFrame(list(enumerate(model.loss_history)), "iteration int, loss double") \
         .write.mode("overwrite").parquet(f"{out}/loss_history")
    test = model.transform(docs.filter(~F.col("is_train")), "tweet")
    test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("validation_accuracy")) \
        .write.mode("overwrite").parquet(f"{out}/validation")
    model.save(f"{out}/model")
    return test.select("tweet_id", "label", "prediction", "p0", "p1", "p2")


def sentiment_model_roundtrip(spark: SparkSession, tables_dir: str,
                              model_dir: str | None = None) -> DataFrame:
    """Predictions before saving and after reloading in a new session."""
    path = model_dir or scratch_path(spark, "sentiment-model")
    docs = labelled_three_class(spark, tables_dir).select("tweet_id", "tweet")
    model = train_sentiment_model(spark, tables_dir)
    before = model.transform(docs, "tweet") \
                  .select("tweet_id", F.col("prediction").alias("prediction_before"))
    model.save(path)
    fresh = spark.newSession()
    reloaded = SentimentModel.load(fresh, path)
    fresh_docs = labelled_three_class(fresh, tables_dir).select("tweet_id", "tweet")
    after = reloaded.transform(fresh_docs, "tweet") \
                    .select("tweet_id", F.col("prediction").alias("prediction_after"))
    # bring the reloaded predictions back as data of the first session
    after_path = f"{path}-predictions"
    after.write.mode("overwrite").parquet(after_path)
    return before.join(spark.read.parquet(after_path), "tweet_id")


def model_scored_posts(spark: SparkSession, tables_dir: str, model: SentimentModel | None = None) -> DataFrame:
    """Each post's day, author, profile and mood, by the lexicon and by the model.

    The model needs nothing but the text, so it scores the posts where they are;
    only their classes go on.  The lexicon reads the posts twice, so they are
    checkpointed first and the message log is parsed once.
    """
    posts = social.posts(spark, tables_dir).select(
        F.struct("id", "friend_of").alias("post"), "sent_by", so.post_day(F.col("date")).alias("day"), "full_text")
    m = model or train_sentiment_model(spark, tables_dir)
    posts = cut_lineage(m.transform(posts, "full_text").drop("p0", "p1", "p2", "scored")
                        .withColumnRenamed("prediction", "model_sentiment"))
    return so.lexicon_scores(posts, Tables(spark, tables_dir).sentiment_lexicon, ["post"]).select(
        "post.id", "post.friend_of", "sent_by", "day", "lex_sentiment", "model_sentiment")


def sentiment_contagion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile and day: friends' mean moods (each friend weighs the same)
    beside the profile's own moods, by the trained model and by the lexicon."""
    authors = model_scored_posts(spark, tables_dir).filter(
        F.col("day").isNotNull() & F.col("sent_by").isNotNull() & F.col("friend_of").isNotNull()) \
        .groupBy("day", "friend_of", "sent_by").agg(
            F.count(F.lit(1)).alias("posts"), F.avg("model_sentiment").alias("model"),
            F.avg("lex_sentiment").alias("lexicon"))
    own = F.col("sent_by") == F.col("friend_of")
    # The profile itself is one author, so its average over authors is its own.
    return authors.groupBy(F.col("day").alias("date"), F.col("friend_of").alias("profilename")).agg(
        F.sum(F.when(~own, F.col("posts"))).alias("total"), F.sum(F.when(own, F.col("posts"))).alias("p_total"),
        F.avg(F.when(~own, F.col("model"))).alias("sent_avg"), F.avg(F.when(own, F.col("model"))).alias("p_sent_avg"),
        F.avg(F.when(~own, F.col("lexicon"))).alias("lex_avg"), F.avg(F.when(own, F.col("lexicon"))).alias("p_lex_avg")) \
        .filter(F.col("total").isNotNull() & F.col("p_total").isNotNull())
