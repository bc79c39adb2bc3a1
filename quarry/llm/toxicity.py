"""Toxic documents by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.query_blocks import sampled
from quarry.llm.shingles import byte_hashes, byte_table

# Buckets that terms are hashed to.  The model holds every term that this share
# of the training documents has, since two common terms can tell together what
# neither tells alone, and every rarer term whose share differs between the
# labels by so many standard errors.
TERM_BITS = 22
COMMON = 0.1
STANDARD_ERRORS = 4.5
# A word's beginning is a term too, for the forms of one stem.
STEM_BYTES = 5
FACTORS = 8
# Labelled documents that the model is fitted on at most, taken by hash.
TRAINING_ROWS = 20_000
DECISION = 0.3

_STEPS = 2000
_BATCH = 256
_RATE = 0.05
_DECAY = 1e-5
_BETWEEN_WORDS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
_STEM_MARK = np.uint64(0x5851F42D4C957F2D)


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text's words and their beginnings, without
    case and punctuation."""
    values, places, starts = byte_hashes((text or "").lower().encode(), _BETWEEN_WORDS)
    if not len(starts):
        return np.empty(0, np.int32)
    long = np.diff(starts, append=len(values)) > STEM_BYTES
    stems = np.add.reduceat(np.where(places < STEM_BYTES, values, np.uint64(0)), starts)[long] + _STEM_MARK
    terms = np.concatenate([np.add.reduceat(values, starts), stems])
    return np.unique((terms >> np.uint64(64 - TERM_BITS)).astype(np.int32))


@dataclass
class FactorizationMachine:
    """A logistic model with a weight per term and a weight per pair of terms,
    the product of the terms' factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def rows(self, documents: list[np.ndarray]) -> np.ndarray:
        """0/1 matrix of the model's terms in each document."""
        found = np.zeros((len(documents), len(self.terms)), bool)
        if len(self.terms):
            for row, terms in zip(found, documents):
                places = np.searchsorted(self.terms, terms)
                places[places == len(self.terms)] = 0
                row[places[self.terms[places] == terms]] = 1
        return found

    def margins(self, rows: np.ndarray) -> np.ndarray:
        sums = rows @ self.factors
        pairs = (sums ** 2 - rows @ self.factors ** 2).sum(axis=1) / 2
        return self.bias + rows @ self.weights + pairs

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.rows(documents).astype(np.float32)), -30, 30).astype(float)))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Logistic loss with Adam steps over shuffled batches."""
        random = np.random.default_rng(1)
        state = [np.array([self.bias], np.float32), self.weights, self.factors]
        first = [np.zeros_like(s) for s in state]
        second = [np.zeros_like(s) for s in state]
        step = 0
        for _ in range(-(-_STEPS * _BATCH // len(rows))):
            order = random.permutation(len(rows))
            for start in range(0, len(rows), _BATCH):
                x, y = rows[order[start:start + _BATCH]].astype(np.float32), labels[order[start:start + _BATCH]]
                self.bias = float(state[0][0])
                error = ((1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30))) - y) / len(y)).astype(np.float32)
                linear = x.T @ error
                gradients = [np.array([error.sum()]), linear + _DECAY * self.weights,
                             x.T @ (error[:, None] * (x @ self.factors)) - linear[:, None] * self.factors
                             + _DECAY * self.factors]
                step += 1
                # Smaller steps towards the end, so that chance leaves no trace.
                rate = _RATE * max(0.02, 1 - step / _STEPS)
                for value, gradient, m, v in zip(state, gradients, first, second):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient ** 2 - v)
                    value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.bias = float(state[0][0])


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [hashed_terms(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(terms, pa.list_(pa.int32()))], ["label", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from the labelled documents.

    ``labels`` has ``id_column`` and ``label_column`` (0, 1; null rows teach
    nothing).  The machine is fitted on ``training_rows`` labelled documents at
    most; only their ids travel to the texts, and only hashed terms travel
    back.  Without labels of both kinds every document scores the share of
    label 1.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).cast("long").alias("doc_id"))
             .agg(F.max(F.col(label_column).cast("int")).alias("label")))
    chosen = sampled(known, "doc_id", training_rows, known.count())
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # No more rows than the sample has, whatever the size of the tables.
    examples = (texts.join(F.broadcast(chosen), "doc_id").select("label", "text")
                .mapInArrow(_term_lists, "label int, terms array<int>").toArrow())
    label = examples["label"].to_numpy().astype(np.float32)
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = FactorizationMachine(np.empty(0, np.int32), float(np.log(share / (1 - share))),
                                 np.empty(0, np.float32), np.empty((0, FACTORS), np.float32))
    if not 0 < label.sum() < len(label):
        return model
    terms = [row.values.to_numpy() for row in examples["terms"]]
    model.terms = _telling_terms(terms, label)
    model.weights = np.zeros(len(model.terms), np.float32)
    model.factors = np.random.default_rng(0).normal(0, 0.01, (len(model.terms), FACTORS)).astype(np.float32)
    model.fit(model.rows(terms), label)
    return model


def _telling_terms(documents: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """The terms that are common or tell the labels apart."""
    terms, places = np.unique(np.concatenate(documents), return_inverse=True)
    times = np.bincount(places)
    positive = np.bincount(places, np.repeat(label, [len(d) for d in documents]))
    total, toxic = len(label), label.sum()
    share = times / (total + 1)
    difference = positive / toxic - (times - positive) / (total - toxic)
    errors = np.abs(difference) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / (total - toxic)))
    return terms[(times >= COMMON * total) | (errors >= STANDARD_ERRORS)]


def _scored(model: FactorizationMachine, column: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                scores = model.scores([hashed_terms(text.as_py()) for text in part.column(column)])
                yield part, scores
    return score


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.  Null and empty
    texts score the model's bias; repeated rows score alike."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(model, 1)(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(scores), pa.array((scores >= DECISION).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: FactorizationMachine, text_column: str = "text") -> DataFrame:
    """The documents that the model does not call toxic, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(model, column)(batches):
            yield part.filter(pa.array(scores < DECISION))

    column = docs.columns.index(text_column)
    return docs.mapInArrow(keep, docs.schema)


def hash_fold(id_column: str, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
