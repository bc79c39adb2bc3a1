"""Near-duplicate vectors: a small-world graph per shard, searched by all."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.small_world import BATCH, build_graph, search_graph
from quarry.llm.storage import written

# Bytes of vectors in a shard: 49,000 vectors of 64 components.
SHARD_BYTES = 24 << 20
LEAST_SHARDS = 4
FIRST_WIDTH = 24
# Vectors of each shard whose links are also found by comparing with all.
AUDITED = 64
# Cosines held together when vectors are compared with a whole shard.
_COMPARED = 1 << 21
# Cosines this close to the threshold are taken again in double precision.
_MARGIN = 1e-5

_INDEX = "shard int, ids binary, copies binary, vectors binary, graph binary"
_FOUND = "id long, links long, root long"


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaled first, so that no square over- or underflows.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _indexed(table: pa.Table) -> pa.Table:
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    order = np.argsort(ids)
    lists = table["embedding"].combine_chunks()
    vectors = lists.flatten().to_numpy().reshape(len(ids), -1)[order]
    graph = build_graph(_units(vectors).astype(np.float32))
    return pa.table({
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()), "ids": [ids[order].tobytes()],
        "copies": [copies[order].tobytes()], "vectors": [pickle.dumps(vectors)], "graph": [pickle.dumps(graph)]})


class _Forest:
    """Smallest known member of each node's group, joined link by link."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.roots[a], self.roots[b]), np.maximum(self.roots[a], self.roots[b])
            apart = low < high
            a, b = a[apart], b[apart]
            np.minimum.at(self.roots, high[apart], low[apart])
            while (self.roots != self.roots[self.roots]).any():
                self.roots = self.roots[self.roots]


def _linked(threshold: float) -> Callable:
    """Search one shard's graph for all vectors of another."""
    def hits(queries: np.ndarray, vectors: np.ndarray, near: np.ndarray, rows: np.ndarray,
             found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doubtful = np.abs(near - threshold) < _MARGIN
        sure = near >= threshold
        exact = np.einsum("nd,nd->n", queries[rows[doubtful]], vectors[found[doubtful]])
        sure[doubtful] = exact >= threshold
        return rows[sure], found[sure]

    def search(row: dict) -> Iterator[dict]:
        ids, others = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
        copies = np.frombuffer(row["copies"], np.int64)
        exact, wanted = _units(pickle.loads(row["vectors"])), _units(pickle.loads(row["query_vectors"]))
        vectors, queries, graph = exact.astype(np.float32), wanted.astype(np.float32), pickle.loads(row["graph"])

        def scan(part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Links of some queries by comparing them with the whole shard."""
            step = max(1, _COMPARED // len(vectors))
            for some in (part[start:start + step] for start in range(0, len(part), step)):
                near = queries[some] @ vectors.T
                rows, found = np.nonzero(near >= threshold - _MARGIN)
                yield hits(wanted, exact, near[rows, found], some[rows], found)

        def beam(part: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Links by search, and the queries whose beam held nothing but links."""
            found, near = search_graph(vectors, graph, queries[part], width)
            rows, places = np.nonzero(near >= threshold - _MARGIN)
            full = near[:, -1] >= threshold - _MARGIN
            keep = ~full[rows]
            rows, places = rows[keep], places[keep]
            return *hits(wanted, exact, near[rows, places], part[rows], found[rows, places]), part[full]

        # Widen the beam until it finds every link of the audited vectors.
        audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        expected, width = sum(len(rows) for rows, _ in scan(audited)), FIRST_WIDTH
        while width < len(vectors):
            rows, _, full = beam(audited, width)
            if len(rows) + sum(len(more) for more, _ in scan(full)) >= expected:
                break
            width *= 2

        names = np.union1d(ids, others)
        own, theirs = np.searchsorted(names, ids), np.searchsorted(names, others)
        links, forest = np.zeros(len(names), np.int64), _Forest(len(names))
        for start in range(0, len(queries), BATCH):
            rows, found, full = beam(np.arange(start, min(len(queries), start + BATCH)), width)
            for rows, found in chain([(rows, found)], scan(full)):
                apart = others[rows] != ids[found]
                rows, found = rows[apart], found[apart]
                np.add.at(links, theirs[rows], copies[found])
                forest.join(theirs[rows], own[found])
        told = np.flatnonzero((links > 0) | (forest.roots != np.arange(len(names))))
        yield {"id": names[told], "links": links[told], "root": names[forest.roots[told]]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                for found in search(batch.slice(k, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pydict(found)
    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           threshold: float = 0.95, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Link vectors by cosine and group them.

    Returns one row per input row: ``id_column``, ``n_links`` (other vectors
    with a cosine of ``threshold`` or more), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether the row's id is that id).

    Equal vectors are merged first.  Shards are sized by bytes.  Each gets a
    navigable small-world graph, and every vector searches every shard: a task
    holds one shard's graph and the vectors of one other.  Beams are widened until they
    find all links of audited vectors; a vector whose beam holds nothing but
    links is compared with its whole shard.  Tasks return link counts and a
    spanning forest, never all pairs of a dense group.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of another length than most.  Rows
    without an id get a null component and stay.  Rows that repeat an id and
    vector are one vector.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("row_id"),
                          F.col(vector_column).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("row_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("embedding") == (length["length"] if length else 0)).distinct()
    distinct = written(usable.groupBy("embedding").agg(F.min("row_id").alias("id"), F.count("*").alias("copies")),
                       "distinct-vectors")
    shards = max(LEAST_SHARDS, -(-distinct.count() * (length["length"] if length else 0) * 8 // shard_bytes))
    index = written(
        distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(_indexed, _INDEX), "vector-index")
    # One shard per partition, so that each pair of shards is a task of its own
    # and no pair is ever stored.
    index = index.repartitionByRange(shards, "shard")
    queries = index.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    found = written(queries.crossJoin(index.hint("shuffle_replicate_nl"))
                    .mapInArrow(_linked(threshold), _FOUND), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(links, "id", "left").join(components, "id", "left").select(
        F.col("embedding").alias("of"), F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    placed = rows.join(groups, (F.col("embedding") == F.col("of")) & F.col("row_id").isNotNull(), "left")
    component = F.coalesce("component", "row_id")
    return placed.select(F.col("row_id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("row_id") == component, F.lit(True)).alias("kept"))
