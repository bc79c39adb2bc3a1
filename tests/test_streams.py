import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.streaming import feed_quality


def test_feed_quality_counts_repeats_of_readable_posts_only(spark, scratch_dir):
    # Made-up payloads; the last two are unreadable.
    payloads = ['{"id":1}', '{"id":1}', '{"id":2}', '{"id":2} x', '{"id":2} x']
    rows = [(i, 0, p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "feed_offset long, feed_partition int, payload string").withColumn(
        "published_at", F.expr("TIMESTAMP_NTZ '2020-01-01 10:00:00'")).write.parquet(f"{scratch_dir}/log")
    query = feed_quality.run_feed_quality(spark, f"{scratch_dir}/out", f"{scratch_dir}/ck", source_path=f"{scratch_dir}/log")
    day = feed_quality.read_feed_quality(spark, f"{scratch_dir}/out").first()
    assert (day.messages, day.unreadable, day.republished) == (5, 2, 1)
    # Posts need no state of their own between batches.
    assert not query.lastProgress["stateOperators"]
