"""Format conversations for training so that every turn can be read back exactly.

A turn is marked by control strings: ``[INST]``…``[/INST]`` for the user,
``<<SYS>>``…``<</SYS>>`` for the system, ``[ROLE]``name``[/ROLE]``…``</s>`` for any
other role, and plain text up to ``</s>`` for the assistant. Each rendered turn is
parsed again at once. Where the parser does not recover the very same turn, the
text holds control strings of its own (or what looks like escaped ones), and a
backslash is put into each of them; the parser takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("", "</s>")}
ROLE = ("[ROLE]", "[/ROLE]")
_AFTER = r"(/?INST\]|/?ROLE\]|</?SYS>>|/?s>)"
CONTROL = re.compile(r"([\[<])(\\*)" + _AFTER)
ESCAPED = re.compile(r"([\[<])\\(\\*)" + _AFTER)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of ``rendered``; raises ValueError where it is not formatted text."""
    turns, at = [], 0
    while at < len(rendered):
        role = next((r for r, (start, _) in MARKS.items() if start and rendered.startswith(start, at)), "assistant")
        start, end = MARKS[role]
        at += len(start)
        if role == "assistant" and rendered.startswith(ROLE[0], at):
            stop = rendered.index(ROLE[1], at)
            role = unescape(rendered[at + len(ROLE[0]):stop])
            at = stop + len(ROLE[1])
        stop = rendered.index(end, at)
        turns.append((role, unescape(rendered[at:stop])))
        at = stop + len(end)
    return turns


def _recovered(rendered: str, turn: tuple[str, str]) -> bool:
    try:
        return parse(rendered) == [turn]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One formatted turn that ``parse`` turns back into exactly (role, text)."""
    start, end = MARKS.get(role, ("".join((ROLE[0], escape(role), ROLE[1])), "</s>"))
    plain = f"{start}{text}{end}"
    return plain if _recovered(plain, (role, text)) else f"{start}{escape(text)}{end}"


def loss_span(role: str, rendered: str) -> tuple[int, int]:
    """Where the text that the model learns to write starts and ends in a turn; (0, 0) if there is none."""
    if role != "assistant":
        return 0, 0
    start, end = MARKS[role]
    return len(start), len(rendered) - len(end)


def formatted(conversations: DataFrame) -> DataFrame:
    """Each row of ``conv_id, turn, role, text`` as formatted text with its part of the loss mask.

    Returns ``conv_id, turn, rendered, loss_start, loss_end``. A conversation's
    training text is its rows' ``rendered``, in order of turn; of each, the
    characters from ``loss_start`` up to ``loss_end`` are under the loss mask: the
    assistant's texts without their marks. Null roles and texts count as empty;
    repeated rows are turns of their own; other columns are ignored; an empty
    table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [(role or "", render(role or "", text or "")) for role, text in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            spans = [loss_span(*turn) for turn in turns]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([rendered for _, rendered in turns], pa.string()),
                 *(pa.array([span[k] for span in spans], pa.int64()) for k in (0, 1))],
                names=["conv_id", "turn", "rendered", "loss_start", "loss_end"])

    source = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return source.mapInArrow(run, "conv_id long, turn long, rendered string, loss_start long, loss_end long")


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self):
        self.turns = self.loss = self.length = 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, loss_start: int, loss_end: int) -> None:
        self.length += len(rendered)
        for role, text in parse(rendered):
            self.turns += 1
            self.all_text.update(f"{role}\n{text}\n".encode())
        learnt = unescape(rendered[loss_start:loss_end])
        self.loss += len(learnt)
        self.loss_text.update(learnt.encode())


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest what they say, one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of each turn, a line
    end after both), ``loss_chars, loss_sha256`` (what the loss mask cuts out,
    unescaped, nothing between) and ``formatted_chars``. Turns are read in order, one at a time, so
    a conversation of any length needs the memory of one turn. Equal turn
    numbers are ordered by their text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []

        def finished() -> tuple:
            return (current, digest.turns, digest.all_text.hexdigest(), digest.loss,
                    digest.loss_text.hexdigest(), digest.length)

        for batch in batches:
            for conv_id, _, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append(finished())
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            yield _rows(done)
            done = []
        if digest is not None:
            yield _rows([finished()])

    grouped = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return grouped.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")


def _rows(done: list[tuple]) -> pa.RecordBatch:
    number, text = pa.int64(), pa.string()
    types = [number, number, text, number, text, number]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    columns = zip(*done) if done else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
