"""Nearest vectors through a permutation index.

A vector is represented by the order in which it meets a fixed set of pivots,
nearest first.  Vectors that see the pivots in a similar order are near each
other, so a query compares orders first and vectors only for the best.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.query_blocks import answered, sampled
from quarry.llm.storage import written

# Pivots drawn from the vectors; how many of them each vector lists, nearest
# first; and how many of its own a query looks up.
PIVOTS = 256
LISTED = 127
ASKED = 64
SHARD_BYTES = 32 << 20
LEAST_SHARDS = 8
# Share of a shard whose vectors are compared at first, the share of the
# audited queries' neighbours that must be found, and how many are audited.
COMPARED = 0.04
RECALL = 0.95
AUDITED = 24

_INDEX = "shard int, ids binary, vectors binary, files binary"
_FOUND = "query_id long, vec_id long, score double"


def _matrix(lists: pa.ChunkedArray, count: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(count, -1)


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with one more component that gives all of them the length 1, so
    that a larger inner product with a query always means a smaller angle."""
    scaled = vectors / reach
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def _indexed(pivots: np.ndarray, reach: float) -> Callable[[pa.Table], pa.Table]:
    """One shard's index row."""
    def index(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = _matrix(table["vector"], len(ids))[order]
        seen = np.argsort(-(_lifted(vectors, reach) @ pivots.T), axis=1, kind="stable")[:, :LISTED]
        # A pivot's inverted file holds its place in each vector's order.  Half
        # of all vectors list a pivot, so the file is dense; the others have
        # the place after the last.
        files = np.full((len(pivots), len(ids)), LISTED, np.int8)
        files[seen, np.arange(len(ids))[:, None]] = np.arange(seen.shape[1], dtype=np.int8)
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "ids": [ids[order].tobytes()],
                         "vectors": [pickle.dumps(vectors)], "files": [pickle.dumps(files)]})
    return index


class _Shard:
    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors, self.files = pickle.loads(row["vectors"]), pickle.loads(row["files"])

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's places of the query's pivots are from the
        query's own, in total."""
        places = np.arange(len(order), dtype=np.int8)[:, None]
        return np.abs(self.files[order] - places).sum(axis=0, dtype=np.int32)

    def nearest(self, query: np.ndarray, own: int, some: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of ``some`` vectors, ties by id, without the query's own."""
        some = some[self.ids[some] != own]
        scores = np.einsum("nd,d->n", self.vectors[some], query)
        best = np.lexsort((self.ids[some], -scores))[:count]
        return some[best], scores[best]

    def likely(self, order: np.ndarray, compared: int) -> np.ndarray:
        """The vectors with the smallest footrule distance, ties by id."""
        if compared >= len(self.ids):
            return np.arange(len(self.ids))
        ranks = self.footrule(order).astype(np.int64) * len(self.ids) + np.arange(len(self.ids))
        return np.argpartition(ranks, compared)[:compared]


def _search(ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, count: int) -> Callable:
    """Find each query's nearest vectors in every shard that a task reads."""
    def found(shard: _Shard) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        orders = np.argsort(-(queries.astype(np.float32) @ pivots[:, :-1].T), axis=1, kind="stable")[:, :ASKED]
        every = np.arange(len(shard.ids))
        compared = max(2 * count, int(COMPARED * len(every)))
        audited = np.unique(np.linspace(0, len(ids) - 1, AUDITED).astype(int))
        truth = [shard.nearest(queries[k], ids[k], every, count)[0] for k in audited]
        while compared < len(every):
            hits = sum(np.isin(near, shard.likely(orders[k], compared)).sum() for k, near in zip(audited, truth))
            if hits >= RECALL * sum(map(len, truth)):
                break
            compared = compared * 3 // 2
        for k, order in enumerate(orders):
            near, scores = shard.nearest(queries[k], ids[k], shard.likely(order, compared), count)
            yield ids[k], shard.ids[near], scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows if len(ids) else 0):
                rows = list(found(_Shard(batch.slice(k, 1).to_pylist()[0])))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]),
                    "vec_id": np.concatenate([r[1] for r in rows]), "score": np.concatenate([r[2] for r in rows])})
    return run


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector, length`` of the distinct rows that can be compared: with
    an id and finite components that are not all zero."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .distinct().withColumn("length", F.size("vector")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                    vector_column: str = "embedding", neighbours: int = 20,
                    shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each query's nearest vectors by inner product.

    ``queries`` has the columns of ``vectors``.  Returns ``query_id, rank,
    vec_id, score``: up to ``neighbours`` rows per query, nearest first, equal
    scores by id, never the query's own id.  Vectors that are null, empty, zero
    or hold a null or non-finite component take no part on either side, nor do
    those of another length than most.  Repeated rows count once; other columns
    are ignored; an empty table gives no rows.

    The pivots are a sample of ``PIVOTS`` vectors; every vector is indexed.
    Shards are sized by bytes.  Queries go to all shards in blocks.  In each
    shard, ``AUDITED`` queries are also compared with all vectors, and more
    candidates are compared until ``RECALL`` of those neighbours are found.
    """
    rows = written(usable_vectors(vectors, id_column, vector_column), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    most = (rows.groupBy("length").agg(F.count("*").alias("total"), F.sqrt(F.max(squares)).alias("reach"))
            .orderBy(F.desc("total"), "length").first())
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total, reach = most
    rows = rows.where(F.col("length") == length).drop("length")
    chosen = sampled(rows, "id", PIVOTS, total).toArrow()
    pivots = _lifted(_matrix(chosen["vector"], len(chosen)), reach)

    # Of equal vectors, only those with the smallest ids can be among the
    # nearest, one more than asked for because a query leaves itself out.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    reachable = rows.withColumn("copy", copies).where(F.col("copy") <= neighbours + 1)
    shards = max(LEAST_SHARDS, -(-total * length * 8 // shard_bytes))
    index = written(
        reachable.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
        .groupBy("shard").applyInArrow(_indexed(pivots, reach), _INDEX)
        .repartitionByRange(shards, "shard"), "pivot-files")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answer(block: pa.Table) -> DataFrame:
        wanted = _matrix(block["vector"], len(block)) if len(block) else np.empty((0, length))
        return (index.mapInArrow(_search(block["id"].to_numpy(), wanted, pivots, neighbours), _FOUND)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
                .select("query_id", "rank", "vec_id", "score"))

    asked = usable_vectors(queries, id_column, vector_column).where(F.col("length") == length).drop("length")
    return answered(asked, F.lit(length * 8 + 8), answer)
