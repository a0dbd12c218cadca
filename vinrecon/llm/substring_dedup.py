"""Remove passages that occur more than once, found by counting hashes of word blocks.

Blocks of ``window`` words start where the words themselves say so, so that
equal passages are cut alike. Blocks found in more than one place are united
into factors; only where a factor begins or ends are the windows hashed and
counted one by one. A word belongs to a duplicate span exactly when some window
over it occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import numbered, sliced, stored

#: Words that decide where a block may start.
ANCHOR_WORDS = 8
OFFSET_BITS = 63
MIX = 0x9E3779B97F4A7C15


class Words:
    """The words of one text: joined by single spaces, with each word's place in it."""

    def __init__(self, text: bytes | None):
        self.words = (text or b"").split()
        self.joined = b" ".join(self.words)
        ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1)
        self.edges = np.concatenate(([0], ends))

    def __len__(self) -> int:
        return len(self.words)

    def window_hashes(self, starts: np.ndarray, window: int) -> list[bytes]:
        """128-bit hash of the ``window`` words from each start."""
        a, b = self.edges[starts].tolist(), (self.edges[starts + window] - 1).tolist()
        return [xxhash.xxh3_128_digest(self.joined[x:y]) for x, y in zip(a, b)]

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Each window's anchor, and the hashes of ``ANCHOR_WORDS`` words from every word.

        The anchor is where the least of those hashes inside the window is, so
        equal windows have equal anchors at equal places.
        """
        span = min(ANCHOR_WORDS, window)
        word = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        runs = len(word) - span + 1
        hashes = np.zeros(runs, np.uint64)
        for k in range(span):
            hashes = hashes * np.uint64(MIX) + word[k:k + runs]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(MIX)
        width = window - span + 1
        inside = np.lib.stride_tricks.sliding_window_view(hashes, width)
        return inside.argmin(axis=1) + np.arange(len(inside)), hashes


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


def _anchored_blocks(texts: DataFrame, window: int) -> DataFrame:
    """``row_id, size, at, anchor, block``: every anchor, and the block that starts there if it is full."""
    schema = {"row_id": pa.int64(), "size": pa.int32(), "at": pa.int32(), "anchor": pa.int64(), "block": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for row, text in zip(*batch.columns):
                words = Words(text.as_py())
                if len(words) < window:
                    continue
                anchor, hashes = words.anchors(window)
                at = np.unique(anchor)
                full = at[at + window <= len(words)]
                blocks = words.window_hashes(full, window) + [None] * (len(at) - len(full))
                rows += zip([row.as_py()] * len(at), [len(words)] * len(at), at.tolist(), hashes[at].view(np.int64).tolist(), blocks)
            yield _table(schema, rows)

    return texts.mapInArrow(run, "row_id long, size int, at int, anchor long, block binary")


def _repeated(places: DataFrame, key: str) -> DataFrame:
    """The keys that occur in more than one place, counted before they travel.

    They are stored, so that the join with their places is a plain one of two
    tables, in which adaptive execution splits a very common key.
    """
    return stored(places.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated")


def _covered(size: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` words lie under a window from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _bit(before: np.ndarray, window: int) -> np.ndarray:
    """Bit for a window that starts ``before`` words ahead of its anchor."""
    return before * OFFSET_BITS // window


def _open_anchors(factors: DataFrame, window: int) -> DataFrame:
    """``row_id, at, anchor, open``: which windows over the anchor reach beyond the factors.

    A bit of ``open`` is set for each distance between the start of such a
    window and the anchor.
    """
    schema = {"row_id": pa.int64(), "at": pa.int32(), "anchor": pa.int64(), "open": pa.int64()}
    before = np.arange(window - min(ANCHOR_WORDS, window) + 1)
    bits = np.int64(1) << _bit(before, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for row, size, at, anchor, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                outside = np.cumsum(~_covered(size, np.array(blocks, np.int64), window))
                sums = np.concatenate(([0], outside))
                start = np.array(at)[:, None] - before
                there = (start >= 0) & (start + window <= size)
                start = np.where(there, start, 0)
                reach = there & (sums[start + window] > sums[start])
                rows += zip([row] * len(at), at, anchor, np.bitwise_or.reduce(reach * bits, axis=1).tolist())
            yield _table(schema, rows)

    return (factors.select("row_id", "size", "anchors.at", "anchors.anchor", "blocks")
            .mapInArrow(run, "row_id long, at int, anchor long, open long"))


def _windows(texts: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """``row_id, at, block``: the windows that are open somewhere, in every place they occur."""
    schema = {"row_id": pa.int64(), "at": pa.int32(), "block": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for row, text, at, wanted in zip(*batch.columns):
                words = Words(text.as_py())
                anchor, _ = words.anchors(window)
                open_at = np.zeros(len(words), np.int64)
                open_at[at.as_py()] = wanted.as_py()
                bits = _bit(anchor - np.arange(len(anchor)), window)
                starts = np.flatnonzero(open_at[anchor] >> bits & 1)
                rows += zip([row.as_py()] * len(starts), starts.tolist(), words.window_hashes(starts, window))
            yield _table(schema, rows)

    return (texts.join(anchors, "row_id").select("row_id", "text", "anchors.at", "anchors.open")
            .mapInArrow(run, "row_id long, at int, block binary"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35,
                    one_line: bool = True) -> DataFrame:
    """Remove every word under a window of ``window`` words that also starts anywhere else.

    Returns one row per input row: ``row_id`` (see ``numbered``), ``id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by
    single spaces; without ``one_line``, texts that lose nothing stay as they are.
    Words are separated by ASCII white space and compared unchanged; repeats
    inside one document count; windows are judged on the input. Null and empty
    texts have no words; repeated rows remove each other; other columns are
    ignored. ``docs`` must be a plain read of stored files.
    """
    texts = numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")))
    plain = texts.select("row_id", "text")
    anchors = stored(_anchored_blocks(plain, window), "anchors")
    known = stored(anchors.join(_repeated(anchors, "anchor"), "anchor"), "anchors")
    found = _repeated(known, "block").withColumn("again", F.lit(True))
    factors = stored(known.join(found, "block", "left").groupBy("row_id", "size").agg(
        F.collect_list(F.struct("at", "anchor")).alias("anchors"),
        F.collect_list(F.when(F.col("again"), F.col("at"))).alias("blocks")), "factors")
    places = stored(_open_anchors(factors, window), "anchors")
    wanted = stored(places.where("open <> 0").groupBy("anchor").agg(F.bit_or("open").alias("open")), "anchors")
    edges = places.drop("open").join(wanted, "anchor").groupBy("row_id").agg(
        F.collect_list(F.struct("at", "open")).alias("anchors"))
    ends = stored(_windows(plain, edges, window), "windows")
    single = ends.join(_repeated(ends, "block"), "block").groupBy("row_id").agg(F.collect_list("at").alias("ends"))
    spans = (factors.select("row_id", "blocks").join(single, "row_id", "left")
             .select("row_id", F.concat("blocks", F.coalesce("ends", F.array().cast("array<int>"))).alias("starts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(2).to_pylist(), batch.column(3)):
                words = (text or b"").split()
                counts.append(len(words))
                if starts.as_py():
                    gone = _covered(len(words), np.array(starts.as_py(), np.int64), window)
                    words = [words[k] for k in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words) if one_line or removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["row_id", "id", "n_words", "n_removed", "kept_text"])

    return (texts.join(spans, "row_id", "left").select("row_id", "id", "text", "starts")
            .mapInArrow(run, "row_id long, id long, n_words long, n_removed long, kept_text string"))
