"""SentencePiece encoding and decoding for vocabularies that were learned by merging.

The symbols of a text start as its characters. An agenda holds every pair of
neighbours whose concatenation is in the vocabulary, best score first and the
leftmost of equals; the best pair is merged, which makes up to two new pairs,
until none is left. The agenda is a heap for long parts and a plain list, in
the order of the text, for short ones. Characters outside the vocabulary become
their bytes.

No merge can cross a place that no vocabulary piece spans, so texts are cut
where white space begins, and each different part of an Arrow batch is encoded
once. Every part is compared with the sentencepiece library before its ids are
used, a batch of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vinrecon.llm.scratch import sliced

#: Stands for a space inside pieces.
SPACE = "▁"
#: Parts remembered by a worker, and the most characters of one that is.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40
#: The most characters of a part whose agenda is a list, which is faster up to there.
LISTED_CHARS = 40


class AgendaEncoder:
    """Encodes normalised text under the vocabulary of ``model``, a sentencepiece processor."""

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        pieces = {model.id_to_piece(k): k for k in plain}
        #: Pieces and their place in the agenda: the lower, the sooner they are merged.
        self.order = {piece: -model.get_score(k) for piece, k in pieces.items()}
        self.ids = {piece: k.to_bytes(4, "little") for piece, k in pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that go on behind a space")

    def merged(self, text: str) -> list[str]:
        """The symbols left when no two neighbours can be merged."""
        return self._merged_by_list(text) if len(text) <= LISTED_CHARS else self._merged_by_heap(text)

    def _merged_by_list(self, text: str) -> list[str]:
        symbols, place = list(text), self.order.get
        agenda = [place(pair, inf) for pair in map(add, text, text[1:])]
        while agenda and (best := min(agenda)) < inf:
            k = agenda.index(best)
            del agenda[k]
            symbols[k] = pair = symbols[k] + symbols.pop(k + 1)
            if k < len(agenda):
                agenda[k] = place(pair + symbols[k + 1], inf)
            if k:
                agenda[k - 1] = place(symbols[k - 1] + pair, inf)
        return symbols

    def _merged_by_heap(self, text: str) -> list[str]:
        symbols, order, size = list(text), self.order, len(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(order[pair], k, k + 1, pair) for k in range(size - 1) if (pair := text[k:k + 2]) in order]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A pair is stale once either symbol was merged with another one.
            if not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            behind = after[left] = after[right]
            if behind < size:
                before[behind] = left
                new = pair + symbols[behind]
                if new in order:
                    heappush(agenda, (order[new], left, behind, new))
            ahead = before[left]
            if ahead >= 0:
                new = symbols[ahead] + pair
                if new in order:
                    heappush(agenda, (order[new], ahead, left, new))
        return [s for s in symbols if s]

    def encode(self, text: str) -> bytes:
        """The text's piece ids as little-endian 32-bit numbers."""
        return b"".join([self.ids.get(s) or b"".join([self.bytes[b] for b in s.encode()]) for s in self.merged(text)])


class _Parts(dict):
    """Ids of parts of text; new parts are listed until checked."""

    shared: dict[str, _Parts] = {}

    def __init__(self, model: SentencePieceProcessor):
        super().__init__()
        self.model, self.encoder, self.unchecked = model, AgendaEncoder(model), []
        self.word = np.array(model.encode("a"), "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.encoder.encode(part)
        self.unchecked.append((part, ids))
        if len(part) <= REMEMBERED_CHARS:
            self[part] = ids
        return ids

    def check(self) -> None:
        """Raise if the library encodes any new part otherwise, behind a word where it begins with white space."""
        behind = [(part, ids) for part, ids in self.unchecked if part[:1] == SPACE]
        first = [(part, ids) for part, ids in self.unchecked if part[:1] != SPACE]
        texts = ["a" + part.replace(SPACE, " ") for part, _ in behind] + [part.replace(SPACE, " ") for part, _ in first]
        word = self.word
        have = b"".join([word + ids for _, ids in behind] + [ids for _, ids in first])
        if have != np.fromiter(chain.from_iterable(self.model.encode(texts, num_threads=1)), "<u4").tobytes():
            raise ValueError("the library encodes these texts otherwise: is the vocabulary one learned by merging?")
        self.unchecked.clear()
        if len(self) > REMEMBERED:
            self.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, whose parts are cut at each white space behind another character."""
        whole = pa.array([self.model.normalize(text) for text in texts], pa.large_string())
        _, offsets, data = whole.buffers()
        ends = np.frombuffer(offsets, "<i8", len(texts) + 1)
        letters = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
        mark = SPACE.encode()
        spaces = np.flatnonzero((letters[:-2] == mark[0]) & (letters[1:-1] == mark[1]) & (letters[2:] == mark[2]))
        behind_space = 1 + np.flatnonzero(np.diff(spaces) == len(mark))
        cut = np.zeros(len(letters) + 1, bool)
        cut[ends] = cut[np.delete(spaces, behind_space)] = True
        starts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters)).dictionary_encode()
        known = [self[part] for part in parts.dictionary.to_pylist()]
        self.check()
        places, first = parts.indices.to_numpy(), np.searchsorted(starts, ends)
        return [b"".join([known[k] for k in places[a:b]]) for a, b in zip(first, first[1:])]


def encoded(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids`` of every row: the whole text's piece ids, begin and end ids included.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts
    have only the begin and end ids; strings of control pieces are ordinary
    text; repeated rows repeat; other columns are ignored; an empty table gives
    no rows.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _Parts.shared:
            _Parts.shared[model_path] = _Parts(SentencePieceProcessor(model_proto=model.value))
        parts = _Parts.shared[model_path]
        begin, end = (k.to_bytes(4, "little") for k in (parts.model.bos_id(), parts.model.eos_id()))
        for batch in sliced(batches):
            found = parts.encode([text or "" for text in batch.column(1).to_pylist()])
            ids = pa.array([begin + inner + end for inner in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "id long, ids binary")


def decoded(pieces: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` of each row stand for, by the sentencepiece library."""
    with open(model_path, "rb") as file:
        model = pieces.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = SentencePieceProcessor(model_proto=model.value).decode
        for batch in sliced(batches):
            texts = [decode(memoryview(ids.as_py()).cast("I").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "ids", "decoded"])

    return pieces.select("id", "ids").mapInArrow(run, "id long, ids binary, decoded string")
