"""Personal data in documents, and terms that give it away."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import WordHashes
from quarry.llm.storage import written

KINDS = ("email", "ip", "card", "phone", "term")
# Characters around personal data in which a term is its neighbour.
REACH = 60
# A term gives an entity away if its pointwise mutual information with it
# reaches this share of the entity's own information.
DISCLOSURE = 0.9
# Surroundings without the entity that are added to those seen of each term:
# the fewer were seen, the rarer the entity must be.
UNSEEN_SURROUNDINGS = 1
# Distinct terms that a task counts before it hands the counts on.
_HELD_TERMS = 500_000
# Slots of the tables by which tasks pass over most values that are not sought.
_SLOTS = 1 << 22

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# No match can start inside a run of digits, so none is tried there.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_LONGEST_PART = 4

_FOUND = ("doc_id long, text_key long, spans array<struct<start: int, kind: int, end: int>>, "
          "near array<struct<entity: long, term: long, surrounding: long, start: int>>")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, sought from each @ outwards."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and not _NO_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of e-mail and IP addresses, card and phone
    numbers, in order; ``kind`` is a place in ``KINDS``."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) < _LONGEST_PART and int(p[-3:]) <= 255 for p in match.groups()):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _neighbours(text: str, spans: list[tuple[int, int, int]], hashes: WordHashes) -> list[dict]:
    """Terms around each span, outside all spans."""
    found = []
    starts = [start for start, _, _ in spans]
    # The furthest end of the spans up to each one.
    ends = list(accumulate((end for _, _, end in spans), max))
    for start, _, end in spans:
        entity = np.uint64(hashes[text[start:end].lower().encode()]).astype(np.int64)
        low, high = max(0, start - REACH), end + REACH
        surrounding = np.uint64(hashes[text[low:high].encode()]).astype(np.int64)
        for match in _TERM.finditer(text, low, high):
            before = bisect_left(starts, match.end())
            inside = before > 0 and ends[before - 1] > match.start()
            cut = match.start() == low > 0 or match.end() == high
            if not inside and not cut:
                term = np.uint64(hashes[match[0].lower().encode()]).astype(np.int64)
                found.append({"entity": int(entity), "term": int(term), "surrounding": int(surrounding),
                              "start": match.start()})
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    near = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("surrounding", pa.int64()),
                               ("start", pa.int32())]))
    for batch in batches:
        spans, terms = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            own = base_spans(text)
            spans.append([{"start": s, "kind": k, "end": e} for s, k, e in own])
            terms.append(_neighbours(text, own, hashes))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(spans, span), pa.array(terms, near)],
            ["doc_id", "text_key", "spans", "near"])


def _outside(text: str, spans: list[tuple[int, int, int]]) -> str:
    pieces, last = [], 0
    for start, _, end in spans:
        pieces.append(text[last:start])
        last = max(last, end)
    return " ".join([*pieces, text[last:]])


def _count_terms(repeated: np.ndarray | None) -> Callable:
    """How often each term occurs, summed within the task, in the texts whose
    keys are not in the slots of ``repeated``.  A name within its own address
    does not count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "times": counts})

        for batch in batches:
            if repeated is not None:
                batch = batch.filter(pa.array(~_in_slots(repeated, batch.column(0))))
            for text in batch.column(1):
                text = text.as_py() or ""
                words = _outside(text, base_spans(text)).lower().encode().translate(_TO_BLANK).split()
                held.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                size += len(words)
                if size > 8 * _HELD_TERMS:
                    yield counted()
                    held, size = [], 0
        yield counted()
    return count


def _repeated_texts(repeated: np.ndarray) -> Callable:
    """The texts that ``_count_terms`` leaves out."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_slots(repeated, batch.column(0))))
    return pick


_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_BLANK = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def _slot_table(values: DataFrame, column: str) -> np.ndarray:
    """The slots that a column's values fall into: of one size for any number
    of values."""
    slots = values.select(F.pmod(column, F.lit(_SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    table = np.zeros(_SLOTS, bool)
    table[slots["slot"].to_numpy()] = True
    return table


def _in_slots(table: np.ndarray, values: pa.Array) -> np.ndarray:
    return table[values.to_numpy() % _SLOTS]


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``entity, term`` pairs where the term gives the entity away.

    An entity in a share p of all documents has -log2 p bits of information.  A
    term tells as many of them as its pointwise mutual information with the
    entity: all, if it only occurs beside it, none, if it occurs anywhere.
    Copies of a text count once.  ``texts`` has ``text_key`` and ``text``.
    """
    copies = written(found.groupBy("text_key").agg(F.count("*").alias("copies")), "text-copies")
    documents = copies.count()
    # Only texts that repeat are moved to be counted once.
    repeated = _slot_table(copies.where("copies > 1"), "text_key")
    counts = "term long, times long"
    times = texts.mapInArrow(_count_terms(repeated), counts).unionByName(
        texts.mapInArrow(_repeated_texts(repeated), texts.schema).dropDuplicates(["text_key"])
        .mapInArrow(_count_terms(None), counts))

    near = found.select("text_key", F.explode("near").alias("near")).select("text_key", "near.*")
    # A term between two mentions of an entity occurs once.
    together = (near.groupBy("entity", "term", "text_key", "start").agg(F.min("surrounding").alias("surrounding"))
                .groupBy("entity", "term", "surrounding").agg(F.count("*").alias("times"))
                .groupBy("entity", "term").agg(F.sum("times").alias("together"), F.count("*").alias("surroundings")))
    entities = (near.select("entity", "text_key").distinct().groupBy("entity")
                .agg(F.count("*").alias("entity_times")))
    terms = (times.join(together.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.sum("times").alias("term_times")))
    information = F.log2(F.lit(documents + 1.0) / F.col("entity_times"))
    seen = F.col("surroundings") / (F.col("surroundings") + UNSEEN_SURROUNDINGS)
    shared = information + F.log2(seen * F.col("together") / F.greatest("term_times", "together"))
    return (together.join(entities, "entity").join(terms, "term")
            .where((information > 0) & (shared >= DISCLOSURE * information)).select("entity", "term"))


def _occurrences(table: np.ndarray) -> Callable:
    """Every place of the terms in the slots of ``table``, outside the base
    spans."""
    def places(text: str, hashes: WordHashes) -> Iterator[tuple[int, int, int]]:
        sought = {}
        for word in set(text.encode().translate(_TO_BLANK).split()):
            term = hashes[word.decode().lower().encode()]
            if table[term % _SLOTS]:
                sought[word.decode()] = term
        if sought:
            covered = bytearray(len(text))
            for start, _, end in base_spans(text):
                covered[start:end] = b"\1" * (end - start)
            for match in _TERM.finditer(text):
                if match[0] in sought and 1 not in covered[match.start():match.end()]:
                    yield sought[match[0]], match.start(), match.end()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [(row, *place) for row, text in enumerate(batch.column(1))
                     for place in places(text.as_py() or "", hashes)]
            rows, terms, starts, ends = zip(*found) if found else [()] * 4
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(2).take(rows),
                 pa.array(np.array(terms, np.uint64).view(np.int64)), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())], ["doc_id", "text_key", "term", "start", "end"])
    return find


def _joined(spans: str | Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every row of ``docs``: ``doc_id``, ``text_key`` (a hash
    of the text), ``base`` (e-mail and IP addresses, card and phone numbers) and
    ``spans`` (these and the terms that give them away), both
    ``array<struct<start, kind, end>>`` in code points and in order.

    Terms are weighed by their co-occurrence with each entity over the whole
    corpus, and marked wherever they occur, also far from the entity and in
    documents without it.  Null and empty texts have no spans; repeated rows are searched one
    by one but give no further evidence.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_key"))
    found = written(rows.mapInArrow(_find, _FOUND), "personal-data")
    terms = written(disclosing_terms(found, rows.select("text_key", "text")).select("term").distinct(), "disclosing-terms")
    places = rows.mapInArrow(_occurrences(_slot_table(terms, "term")),
                             "doc_id long, text_key long, term long, start int, end int")
    kind = F.lit(KINDS.index("term"))
    told = (places.join(terms, "term", "left_semi")
            .select("doc_id", "text_key", F.struct("start", kind.alias("kind"), "end").alias("span")).distinct()
            .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
            .agg(F.collect_list("span").alias("more")))
    base = found.select("doc_id", "text_key", F.col("spans").alias("base"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return base.join(written(told, "term-places"), same, "left").select(
        "doc_id", "text_key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.array_sort(F.concat("base", "more"))).alias("spans"))


def span_digests(spans: DataFrame) -> DataFrame:
    """Counts per kind, a SHA-256 digest of the base spans, and all spans as
    ``kind:start:end`` joined by commas."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return spans.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
                        F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def sanitised_text(text: str | None, spans: list | None) -> str | None:
    """Put an entity's kind in its place and leave out the terms that give it
    away."""
    if not text or not spans:
        return text
    pieces, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            pieces += [text[last:start], "" if KINDS[kind] == "term" else f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join([*pieces, text[last:]])


def sanitised_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text`` of every row, without personal data and the terms that
    give it away."""
    @F.udf("string")
    def sanitise(text, spans):
        return sanitised_text(text, spans)

    spans = (personal_spans(docs, id_column, text_column).where(F.size("spans") > 0)
             .groupBy("doc_id", "text_key").agg(F.first("spans").alias("spans"))
             .withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"}))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    return rows.join(spans, same, "left").select("doc_id", sanitise("text", "spans").alias("text"))
