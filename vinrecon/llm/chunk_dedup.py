"""Exact duplicates found by comparing recipes of content-defined chunks.

A text, freed of white space, is cut where its own bytes say so, so equal
texts are cut alike. Each distinct chunk travels once per task to prove that
its identifier stands for one content only; after that documents are compared
by their ordered lists of identifiers, some 16 bytes per 4 KB of text, and the
long texts never move again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import numbered, sliced, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of a chunk: least, most, and (as bits) the usual distance between cuts.
LEAST, MOST, CUT_BITS = 1024, 16384, 12
#: Odd multiplier that spreads 8 bytes over the upper bits tested for a cut.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: bytes | None) -> bytes:
    """``text`` without ASCII white space; empty for null."""
    return (text or b"").translate(None, WHITE_SPACE)


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` after 8-byte windows whose mixed value starts with zeros."""
    if len(data) <= LEAST:
        return [data] if data else []
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    cuts = np.flatnonzero(windows * SPREAD >> np.uint64(64 - CUT_BITS) == 0) + 8
    out, at = [], 0
    while at < len(data):
        k = np.searchsorted(cuts, at + LEAST)
        end = min(at + MOST, int(cuts[k]) if k < len(cuts) else len(data), len(data))
        out.append(data[at:end])
        at = end
    return out


def chunk_digest(chunk: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def _recipes(docs: DataFrame, digest: Callable[[bytes, int], bytes], seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [normalise(t.as_py()) for t in batch.column(3)]
            recipes = [b"".join(digest(c, seed) for c in chunks(t)) for t in texts]
            hashes = [hashlib.sha256(t).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(recipes, pa.binary()), pa.array(hashes, pa.binary())],
                names=["row_id", "id", "length", "recipe", "sha256"])

    return docs.mapInArrow(run, "row_id long, id long, length int, recipe binary, sha256 binary")


def _ambiguous(docs: DataFrame, digest: Callable[[bytes, int], bytes], seed: int) -> DataFrame:
    """Identifiers that stand for more than one chunk content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = {c for t in batch.column(0) for c in chunks(normalise(t.as_py()))}
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest(c, seed) for c in found], pa.binary()), pa.array(found, pa.binary())],
                names=["chunk_id", "chunk"])

    contents = docs.select("text").mapInArrow(run, "chunk_id binary, chunk binary").distinct()
    return contents.groupBy("chunk_id").count().where("count > 1")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[bytes, int], bytes] = chunk_digest) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: ``row_id`` (its number, see ``numbered``),
    ``id``, ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. The row with the longest
    original text stays, then the one with the smallest id (null last), then
    the first of repeated rows, so exactly one row of a group is kept. Null
    texts count as empty, and all empty texts are one group. Other columns are
    ignored; an empty table gives no rows.

    ``digest(chunk, seed)`` makes the identifiers. Should two contents ever
    share one, all identifiers are made anew with the next seed.
    """
    source = numbered(docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.length(text_column), F.lit(0)).alias("length"),
        F.col(text_column).cast("binary").alias("text"))).select("row_id", "id", "length", "text")
    seed = next(s for s in count() if _ambiguous(source, digest, s).isEmpty())
    recipes = stored(_recipes(source, digest, seed), "recipes")
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("nameless"),
                          "id", "row_id", "sha256"))
    groups = stored(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    return recipes.select("row_id", "id", "recipe").join(groups, "recipe").select(
        "row_id", "id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("best.sha256")).alias("text_sha256"))
