"""Projection, filtering, cleaning and join helpers.

Thin, composable DataFrame -> DataFrame functions.  They never collect data:
everything stays a lazy plan so Catalyst can push filters into the scan and
prune columns.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_equal_keep_nulls(col: str | Column, value) -> Column:
    """pandas-style ``!=``: a missing value is kept (it is "not equal")."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(value))


def threshold_label(col: str, threshold: float, above: str, otherwise: str) -> Column:
    """``above`` when col > threshold, else ``otherwise`` (null gives otherwise)."""
    return F.when(F.col(col) > F.lit(threshold), F.lit(above)).otherwise(F.lit(otherwise))


def global_stats(df: DataFrame, **aggs: Column) -> Column:
    """One-row aggregate of ``df`` as a scalar-subquery struct column.

    Spark runs the aggregate once (partial then final), then inlines the single
    struct into every row of the outer plan -- no join, no shuffle of the outer
    side.  Read fields with ``.getField(name)``.
    """
    return df.select(F.struct(*[c.alias(n) for n, c in aggs.items()])).scalar()


def rows_at_max(df: DataFrame, order_col: str) -> DataFrame:
    """All rows whose ``order_col`` equals its maximum; ties kept, no LIMIT."""
    top = df.select(F.max(order_col)).scalar()
    return df.filter(F.col(order_col) == top)


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share, each shared column once."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("no shared columns to join on")
    return left.join(right, on=shared, how=how)


def drop_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_mean(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in numeric columns with the column mean over non-null values.

    The means are one aggregate row inlined as a scalar subquery.
    """
    columns = list(columns)
    means = global_stats(df, **{c: F.avg(c) for c in columns})
    return df.withColumns({c: F.coalesce(F.col(c), means.getField(c)) for c in columns})


def union_tagged(frames: dict, tag_col: str = "origin") -> DataFrame:
    """Bag union by column name, tagging each row with its origin."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))
