"""Formatting conversations into training windows with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.tokens import WordEncoder

BEGIN, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")
WINDOW_SCHEMA = "conv_id long, window long, text string, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Breaks up control strings; ``unescape`` restores the text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def turn_text(role: str, text: str) -> str:
    return f"{BEGIN}{escape(role).replace('\n', '\\n')}\n{escape(text)}{END}\n"


class Windows:
    """Windows of one conversation, turn by turn. Holds the turns of the window
    being filled and the history before it, never the whole conversation."""

    def __init__(self, conv_id: object, budget: int, history: int):
        self.conv_id, self.budget, self.history, self.window = conv_id, budget, history, 0
        self.system: list[tuple[str, str, int]] = []
        self.turns: list[tuple[str, str, int]] = []  # role, formatted, tokens
        self.sums = [0]  # tokens before each turn of self.turns, and in all
        self.fresh = 0  # turns before this index were in an earlier window

    def add(self, role: str, formatted: str, tokens: int) -> Iterator[dict]:
        held = sum(t for _, _, t in self.system)
        if len(self.turns) > self.fresh and held + self.sums[-1] + tokens > self.budget:
            yield self.row()
            room = min(self.history, self.budget - held - tokens)
            first = int(np.searchsorted(self.sums, self.sums[-1] - max(room, 0)))
            self.turns = self.turns[first:]
            self.sums = [s - self.sums[first] for s in self.sums[first:]]
            self.fresh = len(self.turns)
        if role == "system" and not self.window and not self.turns and not self.system:
            self.system = [(role, formatted, tokens)]
            return
        self.turns.append((role, formatted, tokens))
        self.sums.append(self.sums[-1] + tokens)

    def row(self) -> dict:
        parts, loss, at = [], [], 0
        for i, (role, formatted, _) in enumerate([*self.system, *self.turns]):
            if role == "assistant" and i - len(self.system) >= self.fresh:
                loss.append({"start": at + formatted.index("\n") + 1, "end": at + len(formatted) - len(END) - 1})
            parts.append(formatted)
            at += len(formatted)
        self.window += 1
        return {"conv_id": self.conv_id, "window": self.window - 1, "text": "".join(parts), "loss": loss,
                "repeated": self.fresh + (len(self.system) if self.window > 1 else 0)}


def format_windows(turns: DataFrame, model: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) into windows of about
    ``budget`` tokens: conv_id, window (from 0), text, repeated (turns at the
    start that earlier windows hold already), loss (code-point spans of ``text``
    to learn from: the assistant's texts, each in one window only).

    Turns are never cut: a window takes turns while they fit, and one longer
    than the budget stands alone. An opening system turn is repeated in every
    window, and so are at most ``history`` tokens of the turns before.
    ``model`` is the JSON text of a byte-level tokenizer, which counts tokens.

    Turns are ordered by turn (null first), then role and text; repeated rows
    are turns of their own. Null roles and texts count as empty. Other columns
    are not read; an empty table gives no windows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_, rows = WordEncoder.shared(model, True), None, []
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                roles = [r or "" for r in part.column("role").to_pylist()]
                formatted = [turn_text(r, t or "") for r, t in zip(roles, part.column("text").to_pylist(), strict=True)]
                raw = [f.encode() for f in formatted]
                bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
                _, at = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), bounds)
                for conv_id, role, text, n in zip(part.column("conv_id").to_pylist(), roles, formatted, np.diff(at).tolist(), strict=True):
                    if open_ is None or open_.conv_id != conv_id:
                        if open_ is not None:
                            rows.append(open_.row())
                        open_ = Windows(conv_id, budget, history)
                    rows += open_.add(role, text, n)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([open_.row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOW_SCHEMA))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def window_digests(windows: DataFrame) -> DataFrame:
    """Reads conversations back from their windows: conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of the text under the loss mask), formatted_chars."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            turns, loss, n, learned, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for r in own:
                for role, text in read_turns(r["text"])[r["repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                for span in r["loss"]:
                    target = unescape(r["text"][span["start"]:span["end"]])
                    loss.update(target.encode())
                    learned += len(target)
                chars += len(r["text"])
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                                               "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
