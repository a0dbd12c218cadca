"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Merging the lowest-ranked pair first gives each prefix of a byte string exactly
one encoding, so it is enough to store each prefix's last token.
A token is the last one of a prefix if the vocabulary has it and plain merging
keeps it apart from the last token of what comes before. Appending therefore
never revises earlier work, and after an edit only the neighbourhood changes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import sliced

#: How a text is split before encoding; white space means the Unicode property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces remembered by a worker, and the most characters of one that is.
REMEMBERED, REMEMBERED_CHARS = 500_000, 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings under ``ranks``, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        #: Every ending of a token, and whether it is a token itself.
        self._endings = {t[k:]: t[k:] in ranks for t in ranks for k in range(len(t))}
        self._parts: dict[bytes, list[bytes]] = {}
        self._apart: dict[tuple[bytes, bytes], bool] = {}

    def _merged_last(self, token: bytes) -> list[bytes]:
        """The two parts whose merge completes ``token``; more if merging never does."""
        known = self._parts.get(token)
        if known is None:
            known = [token[k:k + 1] for k in range(len(token))]
            while len(known) > 2:
                rank, k = min((self.ranks.get(known[k] + known[k + 1], len(self.ranks)), k)
                              for k in range(len(known) - 1))
                if rank == len(self.ranks):
                    break
                known[k:k + 2] = [known[k] + known[k + 1]]
            self._parts[token] = known
        return known

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` ends with exactly these two tokens.

        Undoes the merges that made them, latest first. At each moment the
        tokens that touch were free to merge with each other until one of them
        was merged away: if that pair ranks lower, it would have gone first.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        pair, left_until, right_until, known = (left, right), len(self.ranks), len(self.ranks), len(
            self._merged_last(right)) < 3
        while known:
            across = self.ranks.get(left + right) if left else None
            if across is not None and across < left_until and across <= right_until:
                known = False
            left_made, right_made = (self.ranks[t] if len(t) > 1 else -1 for t in (left, right))
            if left_made == right_made == -1:
                break
            if left_made > right_made:
                left_until, left = left_made, self._merged_last(left)[-1]
            else:
                right_until, right = right_made, self._merged_last(right)[0]
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        self._apart[pair] = known
        return known

    def extend(self, data: bytes, last: list[bytes]) -> None:
        """Complete ``last``, the last token of each prefix of ``data``."""
        endings, apart = self._endings, self._apart
        for end in range(len(last) + 1, len(data) + 1):
            start = end
            while start:
                start -= 1
                token = data[start:end]
                whole = endings.get(token)
                if whole is None:
                    break
                if whole:
                    before = last[start - 1] if start else b""
                    fits = apart.get((before, token))
                    if self.apart(before, token) if fits is None else fits:
                        last.append(token)
                        break

    def tokens(self, last: list[bytes]) -> list[int]:
        """Ids of the data that ``last`` belongs to, read from its end."""
        ids, end = [], len(last)
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        last: list[bytes] = []
        self.extend(data, last)
        return self.tokens(last)

    def edit(self, data: bytes, last: list[bytes], start: int, stop: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:stop]`` by ``new``; returns the new data and last tokens.

        Tokens before the edit stay. Behind it they are worked out anew until
        as many in a row as the longest token has bytes are as before and
        clear of the edit: what follows is then unchanged.
        """
        edited, clear, same = data[:start] + new + data[stop:], start + len(new), 0
        tokens = last[:start]
        while len(tokens) < len(edited) and same < self.longest:
            self.extend(edited[:len(tokens) + 1], tokens)
            end = len(tokens)
            same = same + 1 if end - len(tokens[-1]) >= clear and last[end - clear + stop - 1] == tokens[-1] else 0
        return edited, tokens + last[len(tokens) - clear + stop:]


class _Pieces(dict):
    """Encoded ids of pieces of text, as little-endian 32-bit numbers.

    A Python worker serves many tasks; ``shared`` keeps what it has encoded.
    """

    shared: dict[str, _Pieces] = {}

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([rank.to_bytes(4, "little") for rank in self.encoder.encode(piece.encode())])
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = ids
        return ids


def encoded(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids`` of every row: the whole text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens; strings of special tokens are ordinary
    text; repeated rows repeat; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _Pieces.shared:
            _Pieces.shared[ranks_path] = _Pieces(PrefixEncoder(ranks.value))
        pieces, split = _Pieces.shared[ranks_path], regex.compile(PATTERN).findall
        for batch in sliced(batches):
            ids = []
            for text in batch.column(1):
                ids.append(b"".join(map(pieces.__getitem__, split(text.as_py() or ""))))
                if len(pieces) > REMEMBERED:
                    pieces.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "id long, ids binary")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in ranks.value.items()}.__getitem__
        for batch in sliced(batches):
            texts = [b"".join(map(token, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["id", "ids", "decoded"])

    return tokens.select("id", "ids").mapInArrow(run, "id long, ids binary, decoded binary")
