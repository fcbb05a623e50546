"""Conversations as training text: turns in marks, attachments as placeholders, a loss mask.

A turn is written as its opening mark, its content and its closing mark. Marks that occur in a
text get a backslash, which reading removes again, so any text survives the round trip.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Opening and closing marks of each role; any other role is written out between [TURN] and [AS].
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[OUT] ", " </s>")}
_OTHER = ("[TURN] ", " [AS] ", " [/TURN]")
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
_CONTROL = "|".join(map(re.escape, ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[OUT]", "[TURN]", "[AS]", "[/TURN]", *PLACEHOLDERS.values()]))
_PLAIN, _ESCAPED = re.compile(rf"(\\*)({_CONTROL})"), re.compile(rf"\\(\\*)({_CONTROL})")
_TURN = re.compile(r"(?s)\[TURN\] (?P<role>.*?) \[AS\] (?P<other>.*) \[/TURN\]|\[SYS\] (?P<system>.*) \[/SYS\]|\[INST\] (?P<user>.*) \[/INST\]|\[OUT\] (?P<assistant>.*) </s>")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass
class PartVisitor:
    """Flattens typed content parts, in order, into text with placeholders.

    A part is a dict with ``type``. Text parts have ``text``; the others ``ref``, the address of
    the attachment, and their size: ``width`` and ``height`` of an image in pixels, ``seconds`` of an
    audio, ``pages`` of a document. ``attachments`` records (type, ref, position, tokens), where
    ``tokens`` is the number of model inputs that will take the placeholder's place.
    """

    patch: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    text: str = ""
    attachments: list[tuple[str, str | None, int, int]] = field(default_factory=list)

    def visit(self, part: dict) -> PartVisitor:
        method = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown content part {part['type']!r}")
        method(part)
        return self

    def visit_text(self, part: dict) -> None:
        self.text += escape(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("width") or 1) / self.patch) * math.ceil((part.get("height") or 1) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 1) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append((part["type"], part.get("ref"), len(self.text), max(1, tokens)))
        self.text += PLACEHOLDERS[part["type"]]


def format_turn(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[tuple]]:
    """(text, start and end of the loss mask, attachments) of a turn; only assistants have a loss."""
    start, end = MARKS.get(role or "", (_OTHER[0] + escape(role or "") + _OTHER[1], _OTHER[2]))
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    text = start + visitor.text + end
    found = [(kind, ref, len(start) + at, tokens) for kind, ref, at, tokens in visitor.attachments]
    return text, *((len(start), len(start) + len(visitor.text)) if role == "assistant" else (0, 0)), found


def read_turn(text: str) -> tuple[str, str]:
    """Role and content of a formatted turn; the reverse of ``format_turn`` for text parts."""
    match = _TURN.fullmatch(text)
    if match is None:
        raise ValueError("this text is not one formatted turn")
    if match["other"] is not None:
        return unescape(match["role"]), unescape(match["other"])
    return match.lastgroup, unescape(match[match.lastgroup])


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                        ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("position", pa.int32()), ("tokens", pa.int32())])))])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            parts = row["content"] if isinstance(row["content"], list) else [{"type": "text", "text": row["content"]}]
            text, start, end, found = format_turn(row["role"], parts)
            rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "formatted": text, "loss_start": start, "loss_end": end,
                         "attachments": [dict(zip(("type", "ref", "position", "tokens"), a)) for a in found]})
        yield pa.RecordBatch.from_pylist(rows, schema=_FORMATTED)


def format_conversations(turns: DataFrame, content: str = "text") -> DataFrame:
    """One formatted row per turn: conv_id, turn, formatted, loss_start, loss_end, attachments.

    ``turns`` has conv_id, turn, role and a content column: a string, or an array of content
    parts as ``PartVisitor`` takes them. The training text of a conversation is its rows joined
    in order of turn with nothing between; no conversation has to fit one task. Positions are
    code points in ``formatted``. NULL content is empty, a NULL role an empty one.
    """
    return turns.select(turns["conv_id"].cast("bigint").alias("conv_id"), turns["turn"].cast("bigint").alias("turn"), "role", turns[content].alias("content")).mapInArrow(
        _format, "conv_id bigint, turn bigint, formatted string, loss_start int, loss_end int, attachments array<struct<type:string,ref:string,position:int,tokens:int>>")


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order of conversation and turn; only running totals are held."""
    at, begun = None, False
    turns = loss = hashlib.sha256()
    counts = [0, 0, 0]

    def closed() -> dict:
        return {"conv_id": at, "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1], "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if not begun or row["conv_id"] != at:
                if begun:
                    out.append(closed())
                at, begun, turns, loss, counts = row["conv_id"], True, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = read_turn(row["formatted"])
            turns.update(f"{role}\n{text}\n".encode())
            learned = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
            loss.update(learned.encode())
            counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(row["formatted"])]
        yield pa.RecordBatch.from_pylist(out, schema=_DIGEST)
    if begun:
        yield pa.RecordBatch.from_pylist([closed()], schema=_DIGEST)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back, as counts and SHA-256 per conversation.

    ``turns_sha256`` is over role, newline, text, newline of each turn; ``loss_sha256`` over all
    text under the loss mask. Turns with the same number are read in order of their text.
    """
    rows = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        _digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
