"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read
    it back.  Later stages then start from files that outlive any executor."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
