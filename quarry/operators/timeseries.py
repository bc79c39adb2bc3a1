"""Time bucketing with zero-filled spines.

Bucket labels are computed from the wall-clock fields of zone-less timestamps
(no session time zone involved).  The spine of every bucket between the first
and the last occupied one is generated from a one-row min/max aggregate; its
length depends on the time range, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.calendar import week_ending_sunday


def fixed_bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the left-closed bucket of ``width_seconds`` aligned to midnight."""
    # Zone-less throughout: a session's clock changes must not move a bucket.
    ts = ts.cast("timestamp_ntz")
    day = ts.cast("date").cast("timestamp_ntz")
    if width_seconds == 86400:
        return day
    time = ts - day
    sod = (F.date_part(F.lit("HOUR"), time) * 3600 + F.date_part(F.lit("MINUTE"), time) * 60
           + F.floor(F.date_part(F.lit("SECOND"), time)).cast("int"))
    start = F.floor(sod / F.lit(width_seconds)).cast("int") * F.lit(width_seconds)
    return (day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), start)).cast("timestamp_ntz")


def resample_counts(df: DataFrame, ts_col: str, width_seconds: int,
                    label: str = "bucket_start", count_name: str = "n") -> DataFrame:
    """Counts per fixed bucket, every bucket from first to last present (0 if empty)."""
    bucketed = df.select(fixed_bucket_start(F.col(ts_col), width_seconds).alias(label))
    counts = bucketed.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    bounds = counts.agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(width_seconds))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", step)).alias(label))
    return (spine.join(counts, label, "left")
                 .select(label, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
                         .alias(count_name)))


def weekly_counts(df: DataFrame, ts_col: str, label: str = "week_end",
                  count_name: str = "n") -> DataFrame:
    """Counts per Monday-to-Sunday week labelled by the closing Sunday, zero-filled."""
    weeks = df.select(week_ending_sunday(F.col(ts_col)).alias(label))
    counts = weeks.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    bounds = counts.agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")))
                          .alias(label))
    return (spine.join(counts, label, "left")
                 .select(label, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
                         .alias(count_name)))
