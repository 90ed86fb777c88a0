"""Format conversations of typed content parts as training text with a loss mask.

A visitor turns each part into text: text parts are escaped, and images, audio
and documents become placeholders whose references and token counts are
recorded in order.  The template marks turns with control strings.  The same
strings inside a text are escaped by a backslash after their first character,
so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
PART = "struct<type: string, text: string, ref: string, tokens: int>"
FORMATTED = ("conv_id long, n_turns long, formatted string, loss_spans array<array<long>>, "
             "attachments array<struct<type: string, ref: string, turn: long, tokens: long>>, attachment_tokens long")

_CONTROL = re.compile(r"<(\\*\|)")
_ESCAPED = re.compile(r"<\\(\\*\|)")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """No control string stands in the result: ``<|`` becomes ``<\\|``, and ``<\\|`` gets one more backslash."""
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


class PartVisitor:
    """Turns parts into text in order and records what the placeholders stand for."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []
        self.turn = 0

    def visit_all(self, parts: list[dict]) -> str:
        """Neighbouring text parts are escaped as one text: a control string may stand across their border."""
        out = []
        for kind, run in groupby(parts, lambda part: part["type"] or "text"):
            if kind == "text":
                out.append(self.visit_text(run))
            elif kind in ("image", "audio", "document"):
                out += [self.visit_attachment(kind, part) for part in run]
            else:
                raise ValueError(f"unknown part type {kind!r}")
        return "".join(out)

    def visit_text(self, parts) -> str:
        return escape("".join(part["text"] or "" for part in parts))

    def visit_attachment(self, kind: str, part: dict) -> str:
        self.attachments.append({"type": kind, "ref": part["ref"], "turn": self.turn, "tokens": part["tokens"] or 0})
        return f"<|{kind}_{len(self.attachments)}|>"


def written_role(role: str | None) -> str:
    """A role on one line: line ends become escapes, and ordinary names stay as they are."""
    return escape(json.dumps(role or "", ensure_ascii=False)[1:-1])


def format_turns(turns: list[dict]) -> dict:
    """The formatted text of one conversation, its loss spans (code points of assistant texts) and attachments."""
    visitor, pieces, loss, length = PartVisitor(), [], [], 0
    for visitor.turn, turn in enumerate(turns):
        head = f"{OPEN}{written_role(turn['role'])}\n"
        body = visitor.visit_all(turn["parts"] or [])
        if turn["role"] == "assistant":
            loss.append([length + len(head), length + len(head) + len(body)])
        pieces += [head, body, CLOSE, "\n"]
        length += len(head) + len(body) + len(CLOSE) + 1
    return {"n_turns": len(turns), "formatted": "".join(pieces), "loss_spans": loss, "attachments": visitor.attachments,
            "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and unescaped texts of a formatted conversation."""
    return [(json.loads(f'"{unescape(role)}"', strict=False), unescape(text)) for role, text in _TURN.findall(formatted)]


def text_parts(rows: DataFrame) -> DataFrame:
    """Rows of plain text (conv_id, turn, role, text) as rows of one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"),
                    F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts array of type, text, ref, tokens).

    Turns are ordered by ``turn``, null first; equal turns by role and parts, and repeated rows stay.  Null roles
    and texts are empty.  A conversation becomes one text, so one task must hold it."""
    turn = F.struct(F.col("turn"), F.col("role"), F.col("parts").cast(f"array<{PART}>").alias("parts"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                out = [{"conv_id": c, **format_turns(t)} for c, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW)
    return whole.mapInArrow(render, FORMATTED)


_ATTACHMENT = pa.struct([("type", pa.string()), ("ref", pa.string()), ("turn", pa.int64()), ("tokens", pa.int64())])
_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int64()))),
                    ("attachments", pa.list_(_ATTACHMENT)), ("attachment_tokens", pa.int64())])


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what is read back from the output.

    turns_sha256 covers role, line end, text, line end of each turn; loss_sha256 and loss_chars cover the
    unescaped text under the loss mask."""
    def digest(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(unescape(row["formatted"][a:b]) for a, b in row["loss_spans"])
                out.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                            "formatted_chars": len(row["formatted"])})
            if out:
                yield pa.RecordBatch.from_pylist(out)
    return (format_conversations(text_parts(rows)).select("conv_id", "formatted", "loss_spans")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
