"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``, one row per undirected link;
    repeated links and loops do no harm.  Returns ``id, component`` for each
    node that has a link to another node.

    Nodes are rehung alternately from their larger and their smaller
    neighbours onto the smallest neighbour until every component is a star,
    which takes a logarithmic number of passes even on long chains.  Each pass
    is written to shared storage, so a lost executor costs one pass at most.
    """
    edges = written(_downward(links.where("a <> b"), "a", "b"), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = written(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _downward(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour or itself."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    return (edges.join(smallest, edges.low == smallest.node, "left")
            .select("high", F.coalesce("root", "low").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    hung = edges.join(smallest, edges.high == smallest.node)
    return _downward(
        hung.select(F.explode(F.array("high", "low")).alias("node"), "root").where("node <> root"),
        "node", "root")
