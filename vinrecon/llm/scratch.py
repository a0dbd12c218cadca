"""Intermediate tables and row numbers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.plans.storage import new_run_folder

#: Bits of a row number for the place in the file; the other 24 are for the file.
ROW_BITS = 40


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back.

    Later stages then read finished files: a lost executor costs no
    recomputation, and an expensive step runs once however often it is used.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of long texts stays small in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def numbered(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a row number that is unique even where the table's own ids repeat.

    The number is the file's place among the table's files, by name, and the
    row's place in the file. Reading the files again gives the same numbers,
    however they are split into tasks. ``df`` must be a plain read of stored
    Parquet files, each read once.
    """
    places = df.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))
    files = (df.agg(F.sort_array(F.collect_set("_metadata.file_path")).alias("paths"))
             .select(F.posexplode("paths").alias("file", "path")))
    number = F.shiftleft(files["file"].cast("long"), ROW_BITS) + places[name]["row_index"]
    return (places.join(F.broadcast(files), places[name]["file_path"] == files["path"])
            .withColumn(name, number).drop(files["file"], files["path"]))


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is in ``rows`` (column ``row_id``), unchanged.

    The numbers are merged with the rows, as a broadcast of them would grow
    with the documents in the driver's memory.
    """
    name = "row_id"
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    kept = rows.select(F.col("row_id").alias(name))
    return numbered(docs, name).join(kept.hint("merge"), name, "left_semi").select(*[f"`{c}`" for c in docs.columns])
