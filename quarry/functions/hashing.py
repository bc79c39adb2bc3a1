"""Reproducible pseudo-random numbers as column expressions.

``rand(seed)`` depends on partitioning, so seeded sampling, splits and folds
use a uniform derived from a hash of the seed and the row key instead: the
first 8 hex digits of ``md5('SEED:key')`` read as an integer over 2^32.  The
same rule is easy to state in SQL, so results do not depend on how the data is
partitioned and can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def md5_uniform(seed, *parts) -> Column:
    """Uniform in [0, 1) from ``md5(seed:part1:part2...)``."""
    pieces = [F.lit(str(seed))] + [
        p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[p.cast("string") for p in pieces])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(TWO_32)


def md5_uniform_sql(seed: int, key_sql: str) -> str:
    """DuckDB text of the same rule, for oracles and documentation."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))"
            f"::UBIGINT::DOUBLE / 4294967296.0)")
