"""Reading the raw feeds and tagging their rows with a feed name and clean key."""

from __future__ import annotations

import hashlib
import warnings
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from vinrecon.functions.keys import clean_key
from vinrecon.plans import storage
from vinrecon.profiles import ALL_SOURCES, FEEDS, UNIVERSE, Feed
from vinrecon.sources.schemas import TABLES


#: Holds for every row without a key, as blanks sort before '!'. Unlike the exact
#: test, the Parquet scan can use it to skip row groups.
MAY_LACK_KEY = "vin IS NULL OR vin < '!'"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, what: str, exact: bool = False) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` carries every declared
    column with the declared type; with ``exact``, extra columns fail too."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _type_name(have[f.name]) != _type_name(f.dataType):
            problems.append(
                f"column {f.name} is {_type_name(have[f.name])}, expected {_type_name(f.dataType)}"
            )
    if exact:
        extra = [n for n in have if n not in {f.name for f in declared.fields}]
        problems += [f"unexpected column {n}" for n in extra]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: What makes a stored file the same file as one checked before.
FILE_IDENTITY = ["path", "modificationTime", "length"]


def check_part_files(spark: SparkSession, folder: str, declared: T.StructType, exact: bool = False) -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet file in ``folder`` has the declared columns.

    Spark infers a table's schema from one of its files, and reads a column
    that another file lacks as nulls. So the footers of all files are read
    here, in tasks; a table that is a single file has been checked already.
    What was found is kept in the shared work folder, so later reads open only
    files that are new or changed since. On a file system that Arrow cannot
    open, only a warning is given.
    """
    if not storage.is_directory(spark, folder):
        return
    files = spark.read.format("binaryFile").load(folder).select(*FILE_IDENTITY)
    first = files.first()
    if first is None:
        return
    try:
        fs.FileSystem.from_uri(_arrow_uri(first.path))
    except pa.ArrowInvalid as exc:
        warnings.warn(f"{folder}: part files not checked one by one: {exc}")
        return

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(_arrow_uri(uri))
                with system.open_input_file(path) as file:
                    stored = pq.read_schema(file)
                try:
                    check_schema(from_arrow_schema(stored, prefer_timestamp_ntz=True), declared, uri, exact)
                    found.append(None)
                except SchemaMismatch as exc:
                    found.append(str(exc))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             names=[*FILE_IDENTITY, "problem"])

    columns = "path string, modificationTime timestamp, length long, problem string"
    what = hashlib.sha256(f"{folder}\n{declared.json()}\n{exact}".encode()).hexdigest()
    checked = f"{storage.shared_root(spark)}/checked-files/{what[:32]}"

    def known() -> DataFrame:
        return spark.read.schema(columns).parquet(checked)

    new = files.join(known(), FILE_IDENTITY, "left_anti") if storage.exists(spark, checked) else files
    if not new.isEmpty():
        new.mapInArrow(problems, columns).write.mode("append").parquet(checked)
    bad = known().where("problem IS NOT NULL").join(files, FILE_IDENTITY, "left_semi").first()
    if bad is not None:
        raise SchemaMismatch(bad.problem)


def _arrow_uri(path: str) -> str:
    """Spark's name of a file as Arrow spells it."""
    scheme, _, rest = path.partition(":")
    names = {"s3a": "s3", "s3n": "s3"}
    return f"file://{rest}" if scheme == "file" and not rest.startswith("//") else f"{names.get(scheme, scheme)}:{rest}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema after checking the stored one.

    Only the Parquet footers are consulted for the check; the scan itself uses
    the declared schema, so column pruning and filter pushdown still apply.
    """
    declared = TABLES[table]
    path = table_path(data_dir, table)
    check_schema(spark.read.parquet(path).schema, declared, path)
    check_part_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


class Sources:
    """Lazily read, schema-checked tables of one data folder.

    Frames can also be supplied directly (``frames``), which is how tests and
    streaming micro-batches hand rows to the same operators.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"no frame for table {name} and no data folder")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def feed(self, feed: Feed | str) -> DataFrame:
        feed = ALL_SOURCES[feed] if isinstance(feed, str) else feed
        return self.table(feed.table)


def _row_id(feed: Feed, df: DataFrame):
    return F.col(feed.row_id).cast("bigint") if feed.row_id else F.lit(None).cast("bigint")


def tagged_rows(sources: Sources, feeds: Iterable[str], keyed: bool | None = True,
                raw: bool = False) -> DataFrame:
    """All stored rows of ``feeds`` as (feed, row_id, vin[, raw_vin]).

    ``keyed=True`` keeps rows with a clean key, ``False`` only rows without
    one, ``None`` both. Repeated deliveries are kept; callers decide how to
    count them.
    """
    frames = []
    for name in feeds:
        feed = ALL_SOURCES[name]
        df = sources.feed(feed)
        cols = [F.lit(feed.name).alias("feed"), _row_id(feed, df).alias("row_id"),
                clean_key("vin").alias("vin")]
        if raw:
            cols.append(F.col("vin").alias("raw_vin"))
        out = df.select(*cols)
        if keyed is True:
            out = out.where(F.col("vin").isNotNull())
        elif keyed is False:
            out = df.where(MAY_LACK_KEY).select(*cols).where(F.col("vin").isNull())
        frames.append(out)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def feed_scan(sources: Sources, feeds: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct (feed, row id) with a clean key, and one row per
    distinct clean key of the VIN master (row id null)."""
    names = list(feeds) if feeds is not None else [*FEEDS, UNIVERSE.name]
    return tagged_rows(sources, names, keyed=True).dropDuplicates(["feed", "row_id", "vin"])


def key_quarantine(sources: Sources, feeds: Iterable[str] | None = None) -> DataFrame:
    """Feed rows without a usable key: (feed, row_id, raw_vin), once per row id."""
    names = list(feeds) if feeds is not None else list(FEEDS)
    rows = tagged_rows(sources, names, keyed=False, raw=True)
    return rows.select("feed", "row_id", "raw_vin").dropDuplicates(["feed", "row_id"])


def quarantined_records(sources: Sources, feed: str) -> DataFrame:
    """Whole stored rows of one feed whose key is unusable, repeats removed."""
    f = FEEDS[feed]
    df = sources.feed(f)
    return df.where(MAY_LACK_KEY).where(clean_key("vin").isNull()).dropDuplicates([f.row_id])
