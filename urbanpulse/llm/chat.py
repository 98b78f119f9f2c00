"""Chat turns as training text that reads back to exactly the same turns.

A turn is written ``<s>[INST] role [/INST]text</s>`` and a line feed.  Every marker
in its content, and everything that already looks like an escaped marker, gets one
more backslash after its opening bracket, so no text can end a turn or start one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>\n", re.S)


def escape(content: str) -> str:
    return MARKER.sub(r"\1\2\\\3", content)


def unescape(content: str) -> str:
    return ESCAPED.sub(r"\1\2\3", content)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation; ValueError if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn; whatever looks like a marker in its role or text is escaped, so only the template's own markers are bare."""
    line = f"<s>[INST] {escape(role)} [/INST]{escape(text)}</s>\n"
    if parse(line) != [(role, text)]:
        raise ValueError("a turn doesn't read back as it was")
    return line


def format_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn and ``formatted``: the turns' texts, to be joined in the order of ``turn``.

    ``role``, ``text_start`` and ``text_end`` say whose text stands at which
    characters of ``formatted``: a loss mask covers those of the trained role.
    Null roles and texts are written as empty ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            roles = b.column(2).to_pylist()
            lines = [render(r, t) for r, t in zip(roles, b.column(3).to_pylist())]
            starts = [len(f"<s>[INST] {escape(r)} [/INST]") for r in roles]
            ends = [len(line) - len("</s>\n") for line in lines]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(lines, pa.string()), b.column(2),
                                              pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                             ["conv_id", "turn", "formatted", "role", "text_start", "text_end"])

    given = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return given.mapInArrow(write, "conv_id long, turn long, formatted string, role string, text_start long, text_end long")


class Reader:
    """Digests of one conversation, fed with its formatted turns."""

    def __init__(self, trained_role: str):
        self.role, self.turns, self.loss = trained_role, hashlib.sha256(), hashlib.sha256()
        self.n = self.loss_chars = self.chars = 0

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.n += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == self.role:
                self.loss.update(text.encode())
                self.loss_chars += len(text)


def read_back(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What formatted turns hold, one row per conversation.

    Turns are read in order of ``turn`` (ties: by their text) and a conversation
    of any length is digested as it streams by, never held whole.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv, r):
            return conv, r.n, r.turns.hexdigest(), r.loss_chars, r.loss.hexdigest(), r.chars

        conv, reader = None, None
        for b in batches:
            done = []
            for now, text in zip(b.column("conv_id").to_pylist(), b.column("formatted").to_pylist()):
                if reader is None or now != conv:
                    if reader:
                        done.append(row(conv, reader))
                    conv, reader = now, Reader(trained_role)
                reader.add(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([c]) if c is not None else pa.array([c], pa.int64())
                                              for c in row(conv, reader)], schema)

    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(digest, ", ".join(f"{n} {'string' if n.endswith('sha256') else 'long'}" for n in names)))
