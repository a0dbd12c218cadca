"""Keyed tables maintained from streaming micro-batches.

A streaming aggregation in update mode hands every micro-batch the keys whose
aggregate changed, each with its full new value. :class:`UpsertLog` stores
those rows as an append-only log, one folder per micro-batch, and reads the
table back as the newest row per key (merge on read). Writing a micro-batch
costs only its changed keys, never a rewrite of the whole table.

Exactly-once under retries: a micro-batch's rows go to a fresh attempt
folder, and only then is a small commit marker named after the batch id
written, in one step. Readers see only committed attempts. When Spark replays
a batch after a failure, it is evaluated and written again, as the state store
requires, and its marker then names the new attempt. Nothing is deleted.

Every ``COMPACT_AFTER`` micro-batches, the table as it then stands is written
as one base, so a read opens the base and the few batches after it.

A table belongs to one checkpoint: batch ids mean nothing under another, so a
query with a different checkpoint is refused.

:class:`VersionedTable` holds small derived tables (a status summary) that
are replaced as a whole after each micro-batch, through a pointer swap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinrecon.plans import storage

BATCH_COLUMN = "_batch_id"

#: Micro-batches that a read merges with the base, at most.
COMPACT_AFTER = 20


def _marker_name(batch_id: int) -> str:
    return f"{batch_id:020d}"


class ForeignCheckpoint(ValueError):
    """A maintained table was given to a query with another checkpoint."""


class UpsertLog:
    """A table keyed by ``key``, upserted by micro-batches at ``location``."""

    def __init__(self, spark: SparkSession, location: str, key: str, schema: T.StructType) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = key
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.location}/_commits"

    def committed_batches(self) -> list[int]:
        return [int(n) for n in storage.list_names(self.spark, self._commits) if n.isdigit()]

    def claim(self, checkpoint: str) -> None:
        """Tie the table to the streaming query of ``checkpoint``; raise if it belongs to another."""
        owner, metadata = f"{self.location}/_OWNER", f"{checkpoint.rstrip('/')}/metadata"
        known = storage.exists(self.spark, metadata)
        query = json.loads(storage.read_text_file(self.spark, metadata))["id"] if known else None
        if storage.exists(self.spark, owner):
            if storage.read_text_file(self.spark, owner).strip() != query:
                raise ForeignCheckpoint(f"{self.location} is maintained from another checkpoint than {checkpoint}")
        elif query is not None:
            storage.write_text_file(self.spark, owner, query)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows, in place of an earlier attempt at it."""
        self._write(rows, batch_id, f"{self._commits}/{_marker_name(batch_id)}")
        earlier = [b for b in self.committed_batches() if self._base()[0] < b < batch_id]
        if len(earlier) >= COMPACT_AFTER:
            # The newest batch may still be replayed, so the base ends before it.
            self._write(self.current(up_to=earlier[-1]), earlier[-1], f"{self.location}/_BASE", base=True)

    def _write(self, rows: DataFrame, batch_id: int, marker: str, base: bool = False) -> None:
        folder = f"{self.location}/{'base' if base else 'data'}/batch={batch_id}/attempt-{uuid.uuid4().hex}"
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
             .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
             .write.mode("errorifexists").parquet(folder))
        storage.write_text_file(self.spark, marker, f"{batch_id}\n{folder}" if base else folder)

    def _base(self) -> tuple[int, list[str]]:
        """Last micro-batch in the base (-1: there is none yet), and the base's folder."""
        marker = f"{self.location}/_BASE"
        if not storage.exists(self.spark, marker):
            return -1, []
        batch_id, folder = storage.read_text_file(self.spark, marker).split("\n")
        return int(batch_id), [folder.strip()]

    def _folders(self, up_to: int | None) -> list[str]:
        last, base = self._base()
        if up_to is not None and up_to < last:
            last, base = -1, []
        batches = [b for b in self.committed_batches() if b > last and (up_to is None or b <= up_to)]
        return base + [storage.read_text_file(self.spark, f"{self._commits}/{_marker_name(b)}").strip()
                       for b in batches]

    def current(self, up_to: int | None = None) -> DataFrame:
        """The table as of batch ``up_to`` (default: the last committed one):
        per key, the row of the newest batch that changed it."""
        folders = self._folders(up_to)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        log_schema = T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        log = self.spark.read.schema(log_schema).parquet(*folders)
        values = [f.name for f in self.schema.fields if f.name != self.key]
        newest = log.groupBy(self.key).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row"))
        return newest.select(*[F.col(self.key) if f.name == self.key else F.col(f"row.{f.name}")
                               for f in self.schema.fields])


class VersionedTable:
    """A small table replaced as a whole; each version is named by the batch
    that produced it, so a replayed batch finds its version already current."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def current_batch(self) -> int | None:
        pointer = f"{self.location}/{storage.POINTER}"
        if not storage.exists(self.spark, pointer):
            return None
        name = storage.read_text_file(self.spark, pointer).strip()
        return int(name.split("-")[1])

    def replace(self, rows: DataFrame, batch_id: int) -> bool:
        done = self.current_batch()
        if done is not None and done >= batch_id:
            return False
        version = f"batch-{_marker_name(batch_id)}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.location}/{version}")
        storage.commit_version(self.spark, self.location, version)
        return True

    def current(self) -> DataFrame:
        if self.current_batch() is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            storage.current_version(self.spark, self.location))
