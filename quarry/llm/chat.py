"""Chat conversations as training text with typed content parts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|line|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED_CONTROL = re.compile(r"<(\\*)\\\|")

# Tokens that a model makes of an attachment: one per square of pixels, per
# stretch of sound, and a fixed number per page.
IMAGE_SQUARE = 28
AUDIO_TOKENS_PER_SECOND = 25
PAGE_TOKENS = 256

PARTS = ("array<struct<kind: string, text: string, reference: string, width: int, height: int, "
         "seconds: double, pages: int>>")
_CONVERSATIONS = ("conv_id long, text string, loss array<struct<start: long, end: long>>, "
                  "attachments array<struct<place: long, kind: string, reference: string, tokens: long>>")
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def escaped(text: str) -> str:
    """Put one more backslash into everything that looks like a control string."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescaped(text: str) -> str:
    return _ESCAPED_CONTROL.sub(r"<\1|", text)


class PartVisitor:
    """Flattens the typed parts of one turn: text as it is, each attachment as
    a placeholder, with its reference and expanded token count on record."""

    def __init__(self):
        self.pieces: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []
        self._text = ""

    def visit(self, part: dict | None) -> None:
        part = part or {}
        kind = part.get("kind") or "text"
        if kind == "text":
            self._text += part.get("text") or ""
        else:
            self._attach(kind, part, getattr(self, f"{kind}_tokens", self.other_tokens)(part))

    def image_tokens(self, part: dict) -> int:
        return ceil((part["width"] or 0) / IMAGE_SQUARE) * ceil((part["height"] or 0) / IMAGE_SQUARE)

    def audio_tokens(self, part: dict) -> int:
        return ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)

    def document_tokens(self, part: dict) -> int:
        return (part["pages"] or 0) * PAGE_TOKENS

    def other_tokens(self, part: dict) -> int:
        return 0

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.close_text()
        self.attachments.append(
            {"place": self.size, "kind": kind, "reference": part.get("reference"), "tokens": tokens})
        self._add(f"<|{re.sub(r'[^a-z]', '', kind)}|>")

    def close_text(self) -> None:
        """Neighbouring texts are escaped as one, as they will be read."""
        self._add(escaped(self._text))
        self._text = ""

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)


class _Conversation:
    def __init__(self, conv_id: int | None):
        self.row = {"conv_id": conv_id, "loss": [], "attachments": []}
        self.pieces: list[str] = []
        self.size = 0

    def add(self, role: str | None, parts: list[dict] | None) -> None:
        head = f"{TURN_START}{escaped(role or '').replace(chr(10), LINE_BREAK)}\n"
        visitor = PartVisitor()
        for part in parts or []:
            visitor.visit(part)
        visitor.close_text()
        start = self.size + len(head)
        if role == "assistant":
            self.row["loss"].append({"start": start, "end": start + visitor.size})
        self.row["attachments"] += [a | {"place": a["place"] + start} for a in visitor.attachments]
        self.pieces += [head, *visitor.pieces, TURN_END]
        self.size = start + visitor.size + len(TURN_END)

    def done(self) -> dict:
        return self.row | {"text": "".join(self.pieces)}


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("place", pa.int64()), ("kind", pa.string()),
                                            ("reference", pa.string()), ("tokens", pa.int64())])))])
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or current.row["conv_id"] != row["conv_id"]:
                if current:
                    done.append(current.done())
                current = _Conversation(row["conv_id"])
            current.add(row["role"], row["parts"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.done()], schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (see ``PARTS``).
    Returns ``conv_id, text``, ``loss`` (the spans of the assistant's words)
    and ``attachments`` (each placeholder's place, kind, reference and token
    count).  Control strings inside texts and roles are escaped reversibly.

    Turns come in the order of ``turn``, null first; turns with one number in
    the order of role and content.  Null texts and roles are empty, unknown
    kinds of parts are attachments without tokens, and turns without a
    conversation id are one conversation.
    """
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role",
                           F.col("parts").cast(PARTS).alias("parts"))
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
            .select("conv_id", "role", "parts").mapInArrow(_formatted, _CONVERSATIONS))


def text_parts(turns: DataFrame, text_column: str = "text") -> DataFrame:
    """Turns with plain text as turns with one text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col(text_column).alias("text"),
                    F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("width"),
                    F.lit(None).cast("int").alias("height"), F.lit(None).cast("double").alias("seconds"),
                    F.lit(None).cast("int").alias("pages"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescaped(role.replace(LINE_BREAK, "\n")), unescaped(content)) for role, content in _TURN.findall(text)]


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, text, loss in zip(*(batch.column(k).to_pylist() for k in range(3))):
            turns = read_turns(text)
            learnt = "".join(unescaped(text[span["start"]:span["end"]]) for span in loss)
            rows.append((conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and learnt text of formatted conversations, read back from their
    text and loss spans and condensed to counts and SHA-256 digests."""
    return conversations.select("conv_id", "text", "loss").mapInArrow(_digested, _DIGESTS)
