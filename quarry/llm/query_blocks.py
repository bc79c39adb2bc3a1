"""Query sets of any size, answered one bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import written

# Bytes of queries that are sent to all tasks at once.
BLOCK_BYTES = 32 << 20


def answered(queries: DataFrame, size: Column, answer: Callable[[pa.Table], DataFrame],
             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The union of ``answer(block)`` over blocks of the queries.

    ``size`` is a query's size in bytes.  Queries are dealt to blocks by a hash
    of all their columns, so blocks hold about ``block_bytes`` each; only one
    is in memory at a time, and its answer is written before the next starts.
    """
    queries = written(queries, "queries")
    blocks = -(-(queries.agg(F.sum(size)).first()[0] or 1) // block_bytes)
    block = F.pmod(F.xxhash64(*queries.columns), F.lit(blocks))
    return reduce(DataFrame.unionByName,
                  [written(answer(queries.where(block == k).toArrow()), "answers") for k in range(blocks)])


def sampled(rows: DataFrame, key: str, count: int, total: int) -> DataFrame:
    """``count`` of about ``total`` rows, those with the smallest hashes of
    ``key``; all rows if there are fewer.  Rows that cannot be among them are
    dropped before anything is sorted."""
    place = F.xxhash64(key)
    if total > 8 * count:
        # Four times the rows needed, so that chance never leaves too few.
        rows = rows.where(place < int(-2**63 + 2**64 * (4 * count + 64) / total))
    return rows.orderBy(place, key).limit(count)
