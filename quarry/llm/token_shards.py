"""Token sequences in training order."""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.storage import written

SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern that the vocabulary's ranks were made for.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_FEISTEL_ROUNDS = 6

_SEQUENCES = "part int, place long, tokens binary, documents array<struct<doc_id: long, start: int>>"


class Tokenizer:
    """Token ids of texts as little-endian 16-bit numbers."""

    def __init__(self, ranks: bytes):
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # The id after the last rank marks the end of a document.
        self.end = max(pairs.values()) + 1
        if self.end > np.iinfo(np.uint16).max:
            raise ValueError("the vocabulary does not fit 16-bit token ids")
        self.encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=pairs, special_tokens={})

    def tokens(self, text: str) -> bytes:
        ids = array("H", self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def text(self, tokens: bytes) -> str:
        return self.encoding.decode(np.frombuffer(tokens, "<u2").tolist())


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary's rank file; by default one in the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _packed(ranks: bytes, length: int) -> Callable:
    """Join a partition's documents, each with an end mark, and cut the stream
    into sequences.  Only the last sequence of a partition is filled up."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = Tokenizer(ranks), TaskContext.get().partitionId()
        end, size = np.array([tokenizer.end], "<u2").tobytes(), 2 * length
        stream, starts, place = bytearray(), [], 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal stream, starts, place
            if last and len(stream) % size:
                stream += end * ((size - len(stream) % size) // 2)
            count = len(stream) // size
            inside: list[list[dict]] = [[] for _ in range(count)]
            for doc_id, start in starts:
                if start < count * size:
                    inside[start // size].append({"doc_id": doc_id, "start": start % size // 2})
            starts = [(d, s - count * size) for d, s in starts if s >= count * size]
            tokens = [bytes(stream[k * size:(k + 1) * size]) for k in range(count)]
            stream = stream[count * size:]
            place += count
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(place - count, place), pa.int64()),
                 pa.array(tokens, pa.binary()),
                 pa.array(inside, pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int32())])))],
                ["part", "place", "tokens", "documents"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                starts.append((doc_id.as_py(), len(stream)))
                stream += tokenizer.tokens(text.as_py() or "") + end
                if len(stream) > 500 * size:
                    yield cut(False)
        yield cut(True)
    return pack


def feistel_slots(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """Permute 0 .. count - 1 under a key.

    A Feistel network permutes the smallest power of four that holds all
    places; a value outside the range is permuted again until it falls inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, _FEISTEL_ROUNDS, dtype=np.uint64)
    slots = places.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[outside] = left << half | right
        outside = slots >= count
    return slots.astype(np.int64)


def training_sequences(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                       length: int = SEQUENCE_TOKENS, key: int = 0) -> DataFrame:
    """Tokenise documents and put their sequences in training order.

    Returns ``slot, tokens, documents``: every slot from 0 on once, ``tokens``
    with ``length`` little-endian 16-bit ids, ``documents`` the ids of the
    documents that begin in the sequence and where.  A document runs on in the
    sequence of the next place, and ends with the vocabulary's end mark.

    Partitions hold consecutive slots in order, so each file of a written
    result is a shard of fixed-size records that a reader resumes at any slot.
    Null and empty texts are an end mark alone; repeated rows repeat; a null id
    stays null.  An empty table gives no sequences.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sequences = written(texts.mapInArrow(_packed(ranks, length), _SEQUENCES), "sequences")
    # One row per partition of the documents.
    parts = sequences.groupBy("part").agg(F.count("*").alias("sequences"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("first"))
    count = sequences.count()

    @pandas_udf("long")
    def slot(places):
        return places.__class__(feistel_slots(places.to_numpy(), count, key))

    return (sequences.join(F.broadcast(parts), "part")
            .select((F.col("first") + F.col("place")).alias("place"), "tokens", "documents")
            .select(slot("place").alias("slot"), "place", "tokens", "documents").orderBy("slot"))


def write_shards(sequences: DataFrame, folder: str, per_shard: int = 1024) -> DataFrame:
    """Write sequences as raw binary files of ``per_shard`` records each.

    ``folder`` is on storage that every executor shares, as a path or a URI.
    Slot ``n`` is record ``n % per_shard`` of file ``n // per_shard``.  A task
    that runs again replaces its file by the same one.  Returns ``shard, path,
    sequences`` per file, after all are written.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        attempt = TaskContext.get().taskAttemptId()

        def finish(shard: int, records: list[bytes]) -> pa.RecordBatch:
            path = f"{root}/shard-{shard:08d}.bin"
            with store.open_output_stream(f"{path}.{attempt}") as file:
                for record in records:
                    file.write(record)
            store.move(f"{path}.{attempt}", path)
            return pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "sequences": [len(records)]})

        store.create_dir(root, recursive=True)
        current, records = None, []
        for batch in batches:
            for shard, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shard != current and records:
                    yield finish(current, records)
                    records = []
                current = shard
                records.append(tokens.as_py())
        if records:
            yield finish(current, records)

    sharded = sequences.select(F.floor(F.col("slot") / per_shard).alias("shard"), "slot", "tokens")
    return written(sharded.repartition("shard").sortWithinPartitions("slot").select("shard", "tokens")
                   .mapInArrow(write, "shard long, path string, sequences long"), "shards")
