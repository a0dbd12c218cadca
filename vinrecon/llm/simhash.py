"""Near-duplicate documents by SimHash, found in a grid of per-segment bit counts.

A fingerprint's 32 segments of 2 bits are mapped to their bit counts. One
differing bit changes one count by one, so the Manhattan distance of two count
vectors never exceeds the number of differing bits. Two vectors within distance
2 differ in at most two segments, so with the segments dealt to six blocks they
are equal outside two of these. Joining the vectors on the grid points that leave
two blocks open finds every pair that can be near, and the differing bits of the
fingerprints themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.components import connected_components
from vinrecon.llm.scratch import sliced, stored

HASH_SEED = 42
SEGMENTS = 32
#: The segments are dealt to so many blocks, and a grid point leaves two of them open. More blocks make more
#: points, but points that fewer fingerprints share by chance: with six, about one pair in 2**28 or more.
BLOCKS = 6
HASHES_AT_ONCE = 1 << 16
#: Fingerprints at a grid point that are compared pair by pair.
CROWDED = 50


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of ``text`` (UTF-8) over its word shingles, repeats included.

    A-Z is lower-cased; words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint 0, as null has.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE], last[at:at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])

    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("binary").alias("text"))
    return source.mapInArrow(run, "id long, fingerprint long")


def _bit_counts(value: F.Column) -> F.Column:
    """Bit count of each 2-bit segment, packed in the place of the segment."""
    next_bit, low = F.shiftrightunsigned(value, 1), F.lit(0x5555555555555555)
    both = value.bitwiseAND(next_bit).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(value.bitwiseXOR(next_bit).bitwiseAND(low))


def _grid_points(counts: F.Column) -> F.Column:
    """The vector once for every two blocks of segments, which are left open: marked 3, as no bit count is."""
    left_open = (sum(3 << 2 * k for k in range(SEGMENTS) if k % BLOCKS in two) for two in combinations(range(BLOCKS), 2))
    return F.array(*[counts.bitwiseOR(F.lit(marks - (marks >> 63 << 64)).cast("long")) for marks in left_open])


def _one_bit_apart(value: F.Column) -> F.Column:
    """The value itself and the 64 values that differ from it in one bit."""
    bits = [1 << k for k in range(63)] + [-(1 << 63)]
    return F.array(value, *[value.bitwiseXOR(F.lit(b).cast("long")) for b in bits])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``node, other`` between distinct fingerprints (column ``fingerprint``) with at most two differing bits.

    Pairs that share a grid point are verified by their differing bits. A
    crowded point is dealt out further, by the values one bit from its
    members: those around one value are within two bits of each other, so a
    link from each to the least of them joins them all. So there are never more
    than ``CROWDED`` links to a fingerprint and point, and no group is lost.
    The rows are spread first, as each grows into many from a small table.
    Joins are merged, as their tables grow with the documents and a broadcast
    would hold them in the driver's memory.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (prints.repartition(tasks).select("fingerprint", _bit_counts(F.col("fingerprint")).alias("counts"))
              .select("fingerprint", F.explode(_grid_points(F.col("counts"))).alias("point")))
    shared = points.groupBy("point").agg(F.count("*").alias("there")).where("there > 1")
    members = stored(points.join(shared.hint("merge"), "point"), "grid")

    few = members.where(F.col("there") <= CROWDED)
    pairs = (few.select("point", F.col("fingerprint").alias("node"))
             .join(few.select("point", F.col("fingerprint").alias("other")).hint("merge"), "point").where("node > other")
             .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= 2).select("node", "other"))

    crowd = members.where(F.col("there") > CROWDED).select("fingerprint").distinct()
    around = crowd.select(F.col("fingerprint").alias("node"), F.explode(_one_bit_apart(F.col("fingerprint"))).alias("middle"))
    least = around.groupBy("middle").agg(F.min("node").alias("other"))
    return pairs.unionByName(around.join(least.hint("merge"), "middle").where("node > other").select("node", "other")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits.

    Returns one row per input row: ``id`` (long), ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over such links,
    the document's own included. Null texts count as empty; all texts without
    words share fingerprint 0 and one group. An id on several texts belongs to
    the group of each. Rows with a null id take part and get their group's
    smallest id, or null if it has none. Repeated rows give repeated results.
    Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    components = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return (prints.join(groups.hint("merge"), "fingerprint")
            .select("id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
