"""Divide a table into shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of each row's hash. A bucket that
exceeds the byte limit is split on the next bit, any other stays whole, so
shards differ in depth but not by much in size, and a row's shard follows from
its hash alone. The bits come from the row's key first; rows of one very common
key are then told apart by their place in the table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import numbered, stored

ADDRESS_BITS = 128
#: Bits looked at beyond those that even shards would need.
SPARE_BITS = 3


def _address() -> F.Column:
    return F.concat(*[F.lpad(F.bin(F.xxhash64(c)), 64, "0") for c in ("id", "row_id")])


def _fitting_buckets(cells: DataFrame, least: int, depth: int, limit: int) -> DataFrame:
    """``cell, best``: for each prefix of ``depth`` bits, its shortest prefix that fits the limit."""
    above = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(least), F.lit(depth))).alias("depth"))
    above = above.withColumn("bucket", F.expr("substring(cell, 1, depth)"))
    fits = (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.length("bucket") == ADDRESS_BITS)
    sums = above.groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).where(fits)
    return (above.select("cell", "depth", "bucket").join(sums, "bucket")
            .groupBy("cell").agg(F.min(F.struct("depth", "bucket", "bytes")).alias("best")))


def sharded(docs: DataFrame, limit_bytes: int = 128 << 20, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Assign every row to a shard whose texts have at most ``limit_bytes`` bytes (UTF-8).

    Returns ``id, n_bytes, shard`` (the hash prefix in binary digits, empty if
    one shard holds all), ``depth`` (its bits) and ``shard_bytes``. A single row
    above the limit is a shard of its own. Null texts have no bytes; null ids
    share a hash; repeated rows are assigned each; other columns are ignored;
    an empty table gives no rows. ``docs`` must be a plain read of stored files.
    """
    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"),
                                F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes")))
    pending, depth, finished = stored(rows, "shards"), 0, []
    while True:
        total = pending.agg(F.sum("n_bytes")).first()[0]
        if total is None and finished:
            return reduce(DataFrame.unionByName, finished)
        least = depth
        depth = min(ADDRESS_BITS, least + SPARE_BITS + math.ceil(math.log2(max(1.0, (total or 0) / limit_bytes))))
        placed = pending.withColumn("cell", F.substring(_address(), 1, depth))
        cells = placed.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        placed = stored(placed.join(_fitting_buckets(cells, least, depth, limit_bytes), "cell", "left"), "shards")
        finished.append(placed.where("best is not null").select(
            "id", "n_bytes", F.col("best.bucket").alias("shard"), F.col("best.depth").alias("depth"),
            F.col("best.bytes").alias("shard_bytes")))
        pending = placed.where("best is null").select("id", "n_bytes", "row_id")
