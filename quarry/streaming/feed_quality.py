"""Daily quality figures of the message log, kept up to date as a stream.

A streaming query sums up each micro-batch per post and day, with the post's
first place in the log, and writes that exactly once: a restarted job neither
loses nor repeats any message.  Of all messages of a post, every one but the
first in the log is a repeat.  Which is first shows when the figures are read,
in whatever order the messages arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import social as so
from quarry.streaming.posts import read_feed_stream

COUNTS = ["messages", "unreadable", "no_id", "no_text", "no_likes", "bad_date", "late"]


def _messages(feed: DataFrame) -> DataFrame:
    created = so.created_time(F.col("date"))
    return so.parse_messages(feed, keep=["published_at"]).select(
        "feed_offset", F.when(F.col("is_object"), F.col("id")).alias("id"), "friend_of",
        F.col("published_at").cast("date").alias("day"), "is_object", F.lit(True).alias("messages"),
        (~F.col("is_object")).alias("unreadable"), F.col("id").isNull().alias("no_id"),
        F.col("full_text").isNull().alias("no_text"), F.col("likes").isNull().alias("no_likes"),
        created.isNull().alias("bad_date"),
        (F.col("published_at") > created + F.expr("INTERVAL 24 HOURS")).alias("late"))


def _post_days(messages: DataFrame) -> DataFrame:
    """Messages per post and day with each flaw; only readable ones have the later flaws."""
    return messages.groupBy("id", "friend_of", "day").agg(F.min("feed_offset").alias("feed_offset"), *[
        F.count_if(F.col(name) if name in ("messages", "unreadable") else F.col(name) & F.col("is_object")).alias(name)
        for name in COUNTS])


def run_feed_quality(spark: SparkSession, output_path: str, checkpoint_path: str, source: str = "parquet",
                     source_path: str | None = None, topic: str | None = None, source_options: dict | None = None,
                     available_now: bool = True, processing_time: str = "1 minute"):
    """Start (and with ``available_now`` run to the log's end) the query.

    Later runs with the same paths go on where the last one stopped.  The
    output has one small row per post and day of a micro-batch.
    """
    messages = _messages(read_feed_stream(spark, source, source_path, topic, source_options))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own folder.
        _post_days(batch).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_feed_quality(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per day of publishing, from all messages read so far."""
    found = spark.read.parquet(output_path)
    is_post = F.col("id").isNotNull()
    counts = found.groupBy("day").agg(*[F.sum(name).alias(name) for name in COUNTS],
                                      F.sum(F.when(is_post, F.col("messages"))).alias("posted"))
    firsts = found.where(is_post).groupBy("id", "friend_of").agg(F.min_by("day", "feed_offset").alias("day")) \
        .groupBy("day").agg(F.count("*").alias("first")).withColumnRenamed("day", "first_day")
    republished = F.coalesce("posted", F.lit(0)) - F.coalesce("first", F.lit(0))
    return counts.join(firsts, F.col("day").eqNullSafe(F.col("first_day")), "left").select(
        "day", *COUNTS[:5], republished.alias("republished"), *COUNTS[5:])
