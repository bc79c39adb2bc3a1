"""Ranked search for words, over an inverted index in shards.

Rare words of a query have short posting lists: their scores are summed for all
documents at once.  The sums then act as one more list, with an upper bound,
beside the long lists, through which the search skips document by document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.query_blocks import answered
from quarry.llm.shingles import byte_hashes, byte_table
from quarry.llm.storage import written

# Distinct terms of documents that a shard of the index holds before it is closed.
SHARD_POSTINGS = 3_000_000
# Lists are short while all of them together are at most this share of the
# shard's documents.
SHORT = 0.25

_BETWEEN_TERMS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
# Documents that the search looks at between two checks of what it can skip.
_WINDOW = 2048
_INDEX = ("documents long, terms_in_all long, ids binary, lengths binary, terms binary, starts binary, "
          "places binary, times binary")
_FOUND = "query int, item_id long, doc_id long, score long"


def term_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's terms in order: runs of ASCII letters, digits
    and all characters beyond ASCII, with A-Z in lower case."""
    values, _, starts = byte_hashes((text or "").encode().lower(), _BETWEEN_TERMS)
    return np.add.reduceat(values, starts).view(np.int64) if len(starts) else np.empty(0, np.int64)


def _shard(ids: list[int], lengths: list[int], terms: list[np.ndarray], times: list[np.ndarray]) -> dict:
    """An index row: documents by id, and for each term its places among them."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int32)
    rank[order] = np.arange(len(ids), dtype=np.int32)
    places, terms, times = np.repeat(rank, [len(t) for t in terms]), np.concatenate(terms), np.concatenate(times)
    listed = np.lexsort((places, terms))
    terms = terms[listed]
    starts = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1))
    return {"documents": len(ids), "terms_in_all": sum(lengths),
            "ids": np.array(ids, np.int64)[order].tobytes(), "lengths": np.array(lengths, np.int64)[order].tobytes(),
            "terms": terms[starts].tobytes(), "starts": np.append(starts, len(terms)).astype(np.int32).tobytes(),
            "places": places[listed].tobytes(), "times": times[listed].astype(np.int32).tobytes()}


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, postings = ([], [], [], []), 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            hashes = term_hashes(text.as_py())
            if not len(hashes):
                continue
            terms, times = np.unique(hashes, return_counts=True)
            for part, value in zip(held, (doc_id.as_py(), len(hashes), terms, times)):
                part.append(value)
            postings += len(terms)
            if postings >= SHARD_POSTINGS:
                yield pa.RecordBatch.from_pylist([_shard(*held)])
                held, postings = ([], [], [], []), 0
    if postings:
        yield pa.RecordBatch.from_pylist([_shard(*held)])


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """An inverted index of whole texts, written as shards to shared storage.

    Each task indexes the documents it reads, so no text is shuffled.  Documents
    without a term are left out, and so are rows without an id, which no result
    could name.  Rows that repeat an id are documents of their own.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return written(rows.where("doc_id is not null and text is not null").mapInArrow(_indexed, _INDEX), "word-index")


class _Shard:
    """One index row, with the scores of a posting before its term's weight."""

    def __init__(self, row: dict, documents: int, terms_in_all: int):
        self.ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        self.norms = 12 * (75 + 25 * lengths * documents // terms_in_all)
        self.terms, self.starts = np.frombuffer(row["terms"], np.int64), np.frombuffer(row["starts"], np.int32)
        self.places, self.times = np.frombuffer(row["places"], np.int32), np.frombuffer(row["times"], np.int32)
        self.read = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.read:
            k = np.searchsorted(self.terms, term)
            found = k < len(self.terms) and self.terms[k] == term
            part = slice(self.starts[k], self.starts[k + 1]) if found else slice(0, 0)
            places, times = self.places[part], self.times[part].astype(np.int64)
            self.read[term] = places, 1_000_000_000 * times // (1000 * times + self.norms[places])
        return self.read[term]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several posting lists as one, with the sum of each document's scores."""
    places, scores = (np.concatenate(part) for part in zip(*lists))
    order = np.argsort(places, kind="stable")
    firsts = np.flatnonzero(np.diff(places[order], prepend=-1))
    return places[order][firsts], np.add.reduceat(scores[order], firsts)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int,
                   count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` documents with the largest sum of scores over ``lists``.

    A list holds places of documents in ascending order and a positive score
    for each.  Returns places and sums, largest first, equal sums by place.
    """
    lists = sorted((pair for pair in lists if len(pair[0])), key=lambda pair: len(pair[0]))
    short = int(np.searchsorted(np.cumsum([len(places) for places, _ in lists]), SHORT * documents, "right"))
    if short > 1:
        lists = [_summed(lists[:short]), *lists[short:]]
    lists.sort(key=lambda pair: pair[1].max())
    # What a document can reach at most that is in the first lists only.
    bounds = np.cumsum([scores.max() for _, scores in lists])
    edges = [np.searchsorted(places, np.arange(0, documents + _WINDOW, _WINDOW)) for places, _ in lists]
    best, sums, floor = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for window, start in enumerate(range(0, documents, _WINDOW)):
        # Later documents lose ties, so they have to exceed the floor.
        needed = int(np.searchsorted(bounds, floor, "right"))
        if needed == len(lists):
            break
        parts = [(places[e[window]:e[window + 1]] - start, scores[e[window]:e[window + 1]])
                 for (places, scores), e in zip(lists, edges)]
        total = np.zeros(_WINDOW, np.int64)
        for places, scores in parts[needed:]:
            total[places] += scores
        hopeful = np.flatnonzero(total)
        for k in reversed(range(needed)):
            hopeful = hopeful[total[hopeful] + bounds[k] > floor]
            places, scores = parts[k]
            at = np.searchsorted(places, hopeful)
            at[at == len(places)] = 0
            hit = places[at] == hopeful if len(places) else np.zeros(len(at), bool)
            total[hopeful[hit]] += scores[at[hit]]
        hopeful = hopeful[total[hopeful] > floor]
        best, sums = np.append(best, hopeful + start), np.append(sums, total[hopeful])
        order = np.lexsort((best, -sums))[:count]
        best, sums = best[order], sums[order]
        if len(best) == count:
            floor = sums[-1]
    return best, sums


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _listed(terms: np.ndarray) -> Callable:
    """How many documents of each shard hold each of some terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own, starts = np.frombuffer(row["terms"], np.int64), np.frombuffer(row["starts"], np.int32)
            _, places, _ = np.intersect1d(own, terms, assume_unique=True, return_indices=True)
            yield pa.RecordBatch.from_pydict(
                {"term": own[places], "documents": (starts[places + 1] - starts[places]).astype(np.int64)})
    return run


def _search(queries: list[tuple[int, int | None, dict[int, int]]], documents: int, terms_in_all: int,
            count: int) -> Callable:
    """Each query's best documents in every shard that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard, found = _Shard(row, documents, terms_in_all), []
            for query, item_id, weights in queries:
                lists = [(places, weight * scores) for term, weight in weights.items()
                         for places, scores in [shard.postings(term)]]
                places, sums = best_documents(lists, len(shard.ids), count)
                found += [(query, item_id, d, s) for d, s in zip(shard.ids[places].tolist(), sums.tolist())]
            if found:
                query, item_id, doc_id, score = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), pa.array(item_id, pa.int64()), pa.array(doc_id, pa.int64()),
                     pa.array(score, pa.int64())], ["query", "item_id", "doc_id", "score"])
    return run


def ranked_documents(index: DataFrame, queries: DataFrame, id_column: str = "item_id", text_column: str = "text",
                     count: int = 20) -> DataFrame:
    """The best ``count`` documents of an index for each query text.

    Returns ``item_id, rank, doc_id, score``, best first, equal scores by
    document id.  A document's score sums over the query's terms, repeats
    included, ``weight * (10^9 t div (1000 t + 12 m))``: t is how often it holds
    the term, m is 75 plus 25 times its length relative to the mean, and the
    weight is ``floor(1000 ln((2 N + 2) / (2 d + 1)))`` for a term that d of N
    documents hold.  Documents that score 0 are not returned.

    Null and empty query texts and an empty index give no rows.  Rows that
    repeat a query's id and text are one query; other texts under the same id,
    null included, are ranked on their own.  Queries are answered in blocks.
    """
    documents, terms_in_all = index.agg(F.sum("documents"), F.sum("terms_in_all")).first()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def answer(block: pa.Table) -> DataFrame:
        terms = [Counter(term_hashes(text).tolist()) for text in block["text"].to_pylist()]
        wanted = np.array(sorted(set().union(*terms)), np.int64)
        # No more rows than the block has terms.
        holding = (index.select("terms", "starts").mapInArrow(_listed(wanted), "term long, documents long")
                   .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())
        weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
                  for term, held in zip(holding["term"].to_pylist(), holding["documents"].to_pylist())}
        asked = [(k, item_id, {t: n * weight[t] for t, n in own.items() if weight.get(t)})
                 for k, (item_id, own) in enumerate(zip(block["item_id"].to_pylist(), terms))]
        return (index.mapInArrow(_search(asked, documents, terms_in_all, count), _FOUND)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
                .select("item_id", "rank", "doc_id", "score"))

    rows = queries.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text"))
    return answered(rows.where("text is not null").distinct(), F.octet_length("text") + 8, answer)
