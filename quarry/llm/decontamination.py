"""Benchmark passages in documents, found by q-gram filtering and confirmed by
banded alignment."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import written

# Texts are compared by their letters and digits: A-Z in lower case, every
# other ASCII character dropped, all else kept as UTF-8 bytes.
_DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())
_IS_DROPPED = np.isin(np.arange(256), np.frombuffer(_DROPPED, np.uint8))

Q = 10
# Edits allowed per character of an item.  Items shorter than ``SHORT`` must
# match exactly and as whole words, as edits would make them too unspecific.
EDIT_RATE = 0.08
SHORT = 40
# Text of benchmark items that one pass over the documents looks for.
BLOCK_BYTES = 4_000_000
# Longer texts are searched in overlapping pieces of this many characters.
PIECE = 100_000
_PORTION = 2_000_000
_TABLE_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_PASSAGES = "doc_id long, item_id long, start long, end long, edits long"


def plain(text: str | None) -> bytes:
    return (text or "").encode().lower().translate(None, _DROPPED)


def _grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters that start at each position."""
    eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    gap = Q - 8
    return (eights[:-gap] * _FACTOR ^ eights[gap:]) * _FACTOR


@dataclass
class BenchmarkBlock:
    """Benchmark items with an index of their q-grams."""

    ids: list[int]
    texts: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.texts])
        # The q-gram lemma needs a shared q-gram left after the last allowed edit.
        self.budgets = np.minimum((self.lengths * EDIT_RATE).astype(int), (self.lengths - Q) // Q)
        self.budgets[self.lengths < SHORT] = 0
        self.least = self.lengths - Q + 1 - Q * self.budgets
        grams = [_grams(t) for t in self.texts]
        all_grams = np.concatenate(grams)
        order = np.argsort(all_grams, kind="stable")
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.firsts, self.counts = np.unique(
            all_grams[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        # An item and its edits lie within one piece of a long text.
        self.overlap = int((self.lengths + self.budgets).max()) + 1
        self.piece = max(PIECE, 4 * self.overlap)

    def passages(self, whole: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of each item found in a text, by
        places in its plain form."""
        text = plain(whole)
        best: dict[int, tuple[int, int, int]] = {}
        borders = None
        for first in range(0, max(1, len(text) - self.overlap), self.piece - self.overlap):
            piece = text[first:first + self.piece]
            for which, low, high in self._candidates(piece):
                length, budget = int(self.lengths[which]), int(self.budgets[which])
                if length >= SHORT:
                    edits, end = banded_edits(self.texts[which], piece, low * (budget + 1),
                                              (high - low + 2) * (budget + 1))
                    if edits <= budget and (which not in best or edits < best[which][2]):
                        best[which] = (max(0, first + end - length), first + end, edits)
                    continue
                for start in range(max(0, low), high + 1):
                    if which in best:
                        break
                    if piece[start:start + length] == self.texts[which]:
                        borders = _word_borders(whole) if borders is None else borders
                        if borders[first + start] and borders[first + start + length]:
                            best[which] = (first + start, first + start + length, 0)
        for which, (start, end, edits) in best.items():
            yield self.ids[which], start, end, edits

    def _candidates(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """``(item, first band, last band)`` of neighbouring diagonal bands that
        share enough q-grams with an item."""
        if len(text) < Q:
            return
        grams = _grams(text)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
        rank = np.searchsorted(self.grams, grams[at])
        known = self.grams[np.minimum(rank, len(self.grams) - 1)] == grams[at]
        at, rank = at[known], rank[known]
        if not len(at):
            return
        offset = int(self.lengths.max()) + 1
        width = len(text) + 2 * offset
        # A repetitive text meets a repetitive item on very many diagonals, so
        # shared q-grams are counted in portions.
        portions = np.cumsum(self.counts[rank]) // _PORTION
        counted = [self._shared(at[part], rank[part], width, offset)
                   for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portions)) + 1)]
        keys, shared = counted[0]
        if len(counted) > 1:
            keys, place = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([c for _, c in counted]))
        keys = keys[shared >= self.least[keys // width]]
        for run in np.split(keys, np.flatnonzero(np.diff(keys) > 1) + 1):
            if len(run):
                low = int(run[0] % width) - offset
                yield int(run[0] // width), low, low + len(run) - 1

    def _shared(self, at: np.ndarray, rank: np.ndarray, width: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Items and bands as one number each, and how many q-grams they share."""
        repeats = self.counts[rank]
        entry = np.repeat(self.firsts[rank] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        item = self.items[entry]
        # Bands of two steps overlap by one step, so the diagonals of any
        # alignment within the budget share a band.
        band = (np.repeat(at, repeats) - self.places[entry]) // (self.budgets[item] + 1)
        keys = item * width + band + offset
        return np.unique(np.concatenate([keys, keys - 1]), return_counts=True)


def banded_edits(item: bytes, text: bytes, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and the end of
    that part, over alignments whose diagonals lie in ``low .. low + width - 1``."""
    size = len(item)
    # A dropped character marks places outside the text: nothing matches it.
    window = np.zeros(size + width, np.uint8)
    start, stop = max(0, low), min(len(text), low + size + width)
    if start < stop:
        window[start - low:stop - low] = np.frombuffer(text[start:stop], np.uint8)
    steps = np.arange(width)
    costs = np.zeros(width, int)
    for k, character in enumerate(item):
        next_costs = costs + (window[k:k + width] != character)
        next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(next_costs - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), min(len(text), max(0, low + size + best))


def _word_borders(text: str) -> np.ndarray:
    """For each place between plain bytes, whether a word starts or ends there."""
    kept = np.flatnonzero(~_IS_DROPPED[np.frombuffer(text.encode(), np.uint8)])
    return np.concatenate([[True], np.diff(kept) > 1, [True]])


def _place_in_text(text: str, place: int, end: bool) -> int:
    """Code point of the ``place``-th plain byte, or the one after it."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kept = np.flatnonzero(~_IS_DROPPED[raw])
    byte = int(kept[place - 1]) + 1 if end else int(kept[place])
    starts = (raw & 0xC0) != 0x80
    return int(starts[:byte].sum())


def benchmark_blocks(benchmark: DataFrame, id_column: str = "item_id",
                     text_column: str = "text") -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of bounded size, so that neither the Spark
    driver nor a task ever holds all of a large one.  Items without an id or
    with fewer than ``Q`` letters and digits are too unspecific to look for."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(F.col(id_column).cast("long"), text_column).toLocalIterator():
        item = plain(text)
        if item_id is None or len(item) < Q:
            continue
        ids.append(item_id)
        texts.append(item)
        size += len(item)
        if size >= BLOCK_BYTES:
            yield BenchmarkBlock(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock(ids, texts)


def _find(block: BenchmarkBlock) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for item_id, start, end, edits in block.passages(text.as_py()):
                    rows.append((doc_id.as_py(), item_id, _place_in_text(text.as_py(), start, False),
                                 _place_in_text(text.as_py(), end, True), edits))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])
    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Every benchmark item that a document contains, with few edits or none.

    One row per document and item: ``doc_id, item_id, start, end, edits``;
    ``start`` and ``end`` are code points of the whole text, near the passage's
    borders where it was edited.  Documents without text contain nothing;
    repeated documents give repeated rows; a null id stays null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], _PASSAGES)
    for block in benchmark_blocks(benchmark):
        found = found.unionByName(texts.mapInArrow(_find(block), _PASSAGES))
    return found


def _clean(block: BenchmarkBlock, column: int) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [next(block.passages(text.as_py()), None) is None for text in batch.column(column)]
            yield batch.filter(pa.array(keep, pa.bool_()))
    return clean


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    column = docs.columns.index(text_column)
    for number, block in enumerate(benchmark_blocks(benchmark)):
        if number:
            docs = written(docs, "decontaminated")
        docs = docs.mapInArrow(_clean(block, column), docs.schema)
    return docs
