"""Running totals over an order that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one slice of the order holds on average, however large the table.
_ROWS_PER_SLICE = 50_000


def with_running_total(df: DataFrame, amount: str, order: str, name: str, groups: Sequence[str] = (),
                       ties: Sequence[str] = (), rows: int = 0) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come before a row.

    ``order`` is a uniform 64-bit hash, ``ties`` break equal hashes, ``groups``
    have totals of their own and may be null.  ``rows`` is about how many rows
    there are.  The order is cut into slices of equal hash ranges; each slice
    starts from the summed slices before it, so a group of any size spreads
    over many tasks.
    """
    bits = max(8, (rows // _ROWS_PER_SLICE).bit_length())
    # The order of signed hashes is kept by an arithmetic shift.
    sliced = df.withColumn("_slice", F.shiftright(order, 64 - bits))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups) if groups else Window.partitionBy()
    starts = (sliced.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
              .withColumn("_start", _earlier("_sum", before.orderBy("_slice")))
              .select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_start"))
    within = Window.partitionBy(*keys).orderBy(order, *ties)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return (sliced.join(starts, same).withColumn(name, F.col("_start") + _earlier(amount, within))
            .drop("_slice", "_start", *[f"_of_{k}" for k in keys]))


def _earlier(amount: str, window) -> Column:
    return F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
