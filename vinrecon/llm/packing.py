"""Pack tokenised documents into sequences of fixed length by best-two-fit.

Only lengths matter for packing, and there are no more different lengths than
tokens in a sequence. So the plan is made on the counts of each length: a bin
is filled greedily, then its smallest document is replaced by two unpacked ones
that fill the larger gap better, and the finished bin is repeated as often as
the counts allow. The plan stays small however many documents there are; the
documents find their places in it by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.llm.byte_bpe import PATTERN, read_ranks
from vinrecon.llm.scratch import sliced, stored

#: Documents ranked together within one length.
RANKED_TOGETHER = 100_000
PIECE_SCHEMA = "row long, id long, piece int, start long, length long, ids_crc32 long"


def cuts(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, end) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = (n_tokens - 1) % capacity + 1
    edges = [0, *range(first, n_tokens + 1, capacity)]
    return list(zip(edges, edges[1:]))


def _two_that_fit(left: np.ndarray, room: int) -> tuple[int, int]:
    """Two lengths still unpacked whose sum comes closest to ``room``; (0, 0) if none."""
    there = np.flatnonzero(left[:room])
    if not len(there):
        return 0, 0
    partner = np.searchsorted(there, room - there, "right") - 1
    alone = (partner >= 0) & (there[partner] == there) & (left[there] < 2)
    partner = np.where(alone, partner - 1, partner)
    sums = np.where(partner >= 0, there + there[partner], 0)
    best = int(np.argmax(sums))
    return (int(there[best]), int(there[partner[best]])) if sums[best] else (0, 0)


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, Counter]]:
    """Bins for ``counts[length]`` documents: (times repeated, documents by length)."""
    left, bins = counts.copy(), []
    while left.any():
        rest, gap, filled = left.copy(), capacity, []
        while gap and (fits := np.flatnonzero(rest[:gap + 1])).size:
            filled.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            gap -= filled[-1]
        while gap:
            smallest = min(filled)
            pair = _two_that_fit(rest, gap + smallest)
            if sum(pair) <= smallest:
                break
            filled.remove(smallest)
            filled += pair
            rest[smallest] += 1
            np.subtract.at(rest, list(pair), 1)
            gap += smallest - sum(pair)
        own = Counter(filled)
        times = min(int(left[length]) // n for length, n in own.items())
        for length, n in own.items():
            left[length] -= times * n
        bins.append((times, own))
    return bins


def _places(bins: list[tuple[int, Counter]]) -> np.ndarray:
    """Rows (length, first rank, documents per bin, first sequence, offset), sorted."""
    used, sequence, rows = Counter(), 0, []
    for times, own in bins:
        offset = 0
        for length, n in own.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and cut what exceeds ``capacity``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in sliced(batches):
            rows = []
            for row, own, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                ids = np.append(tokens.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
                rows += [(row, own, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(cuts(len(ids), capacity))]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                names=["row", "id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).alias("text"))
    return source.mapInArrow(run, PIECE_SCHEMA)


def packed(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence, without gaps. Null and empty texts are a single
    end token. Repeated rows are packed each; other columns are ignored; an
    empty table gives no rows.
    """
    parts = stored(pieces(docs, ranks_path, capacity, end_id, id_column, text_column), "pieces")
    lengths = parts.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    counts[[r["length"] for r in lengths]] = [r["count"] for r in lengths]
    places = _places(plan_bins(counts, capacity))

    groups = int(counts.max()) // RANKED_TOGETHER + 1
    parts = parts.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (parts.groupBy("length", "part").count()
               .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece"))
    ranked = (parts.withColumn("own", own).join(earlier, ["length", "part"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("own") - 1).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in sliced(batches):
            length, rank = (batch.column(k).to_numpy() for k in (3, 5))
            _, first, per_bin, sequence, offset = places[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            sequence = sequence + (rank - first) // per_bin
            offset = offset + (rank - first) % per_bin * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
