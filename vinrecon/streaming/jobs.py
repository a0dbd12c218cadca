"""Reconciliation kept current while the feeds arrive as streams.

Each feed table is read with Structured Streaming's file source, so new files
dropped into a feed's folder are picked up as they land, in any order. The
per-vehicle work is the same operator as in batch (:mod:`vinrecon.operators.
reconcile`): one ``groupBy("vin")`` whose aggregates (``bit_or`` of presence
bits, ``max`` of ordered record structs) are order-independent, so a late
row with an older ``updated_at`` can never displace a newer one and a repeated
row changes nothing. Spark keeps those aggregates in its state store and, in
update mode, emits each changed vehicle's full row per micro-batch; the rows
are upserted by key into an :class:`~vinrecon.streaming.upsert.UpsertLog`.

Restarting a query with the same checkpoint folder resumes from the last
committed offsets and state; a replayed micro-batch takes the place of its
first attempt in the upsert log, so there is neither loss nor double counting.

Each ``start_*`` function starts a long-running query; the functions named
after the result run the query over all data present (``availableNow``) and
return the maintained table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vinrecon.operators import metrics
from vinrecon.operators import reconcile as rec
from vinrecon.operators.latest import keyed_rows
from vinrecon.plans import storage
from vinrecon.profiles import FIVE_SOURCE, Profile
from vinrecon.sources.feeds import Sources, check_part_files, check_schema, table_path
from vinrecon.sources.schemas import MONEY, TABLES, report_schema
from vinrecon.streaming.upsert import UpsertLog, VersionedTable

LISTING_LATEST_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("list_price", MONEY),
    T.StructField("age_days", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("update_count", T.LongType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])


def presence_schema(profile: Profile) -> T.StructType:
    return T.StructType([T.StructField("vin", T.StringType()),
                         *[T.StructField(c, T.IntegerType()) for c in profile.flag_columns],
                         T.StructField("mask", T.IntegerType())])


def read_feed_stream(spark: SparkSession, data_dir: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table as a stream with its declared schema. A table stored as a
    folder is watched for new files; a single file is read through its folder
    with a name filter. The files that are there at the start are checked
    against the declared schema."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if storage.is_directory(spark, path):
        check_part_files(spark, path, TABLES[table])
        return reader.parquet(path)
    check_schema(spark.read.parquet(path).schema, TABLES[table], path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_sources(spark: SparkSession, data_dir: str, tables: list[str],
                   max_files_per_trigger: int | None = None) -> Sources:
    """Streaming frames for ``tables``, handed to the batch operators."""
    return Sources(spark, frames={t: read_feed_stream(spark, data_dir, t, max_files_per_trigger)
                                  for t in tables})


def listing_state_stream(sources: Sources) -> DataFrame:
    """Per vehicle, the surviving listing state and the number of distinct
    updates. A streaming aggregate cannot count distinct values, so repeated
    deliveries are first dropped by ``listing_row_id`` (kept in the state
    store); the survivor is the same ordered ``max`` as in batch."""
    rows = keyed_rows(sources, "listing").dropDuplicates(["listing_row_id"])
    agg = rows.groupBy("vin").agg(
        F.max(rec.listing_state(rows)).alias("r"),
        F.count("*").alias("update_count"))
    return agg.select("vin", "r.list_price", "r.age_days", "r.updated_at",
                      F.col("update_count").cast("bigint").alias("update_count"))


@dataclass
class StreamLocations:
    """Where one maintained table lives: the state store checkpoint and the
    table itself (and, for the summary, the summary table)."""

    checkpoint: str
    table: str
    summary: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamLocations":
        root = storage.new_run_folder(spark, f"streams/{purpose}")
        return cls(f"{root}/checkpoint", f"{root}/table", f"{root}/summary")


def start_upserting(changes: DataFrame, log: UpsertLog, locations: StreamLocations, name: str,
                    available_now: bool, processing_time: str | None, after_batch=None) -> StreamingQuery:
    """Start a query that upserts the rows that ``changes`` emits into ``log``."""
    log.claim(locations.checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.claim(locations.checkpoint)
        log.write_batch(batch, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    writer = (changes.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", locations.checkpoint)
              .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_listing_latest(spark: SparkSession, data_dir: str, locations: StreamLocations,
                         available_now: bool = False, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    sources = stream_sources(spark, data_dir, ["web_listings"], max_files_per_trigger)
    log = UpsertLog(spark, locations.table, "vin", LISTING_LATEST_SCHEMA)
    return start_upserting(listing_state_stream(sources), log, locations, "listing_latest",
                           available_now, processing_time)


def start_presence_flags(spark: SparkSession, data_dir: str, locations: StreamLocations,
                         profile: Profile = FIVE_SOURCE, available_now: bool = False,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    sources = stream_sources(spark, data_dir, profile.tables, max_files_per_trigger)
    log = UpsertLog(spark, locations.table, "vin", presence_schema(profile))
    return start_upserting(rec.presence_flags(sources, profile), log, locations, "presence_flags",
                           available_now, processing_time)


def start_exception_report(spark: SparkSession, data_dir: str, locations: StreamLocations,
                           profile: Profile = FIVE_SOURCE, available_now: bool = False,
                           processing_time: str | None = None,
                           max_files_per_trigger: int | None = None,
                           with_summary: bool = False) -> StreamingQuery:
    """The profile's report maintained by key; with ``with_summary``, the
    status summary is recomputed from the updated report after each
    micro-batch and replaces the summary table."""
    sources = stream_sources(spark, data_dir, profile.tables, max_files_per_trigger)
    log = UpsertLog(spark, locations.table, "vin", report_schema(list(profile.feeds)))
    after = None
    if with_summary:
        summary = VersionedTable(spark, locations.summary, SUMMARY_SCHEMA)

        def after(batch_id: int) -> None:
            summary.replace(metrics.exception_summary(log.current(up_to=batch_id)), batch_id)

    return start_upserting(rec.exception_report(sources, profile), log, locations, "exception_report",
                           available_now, processing_time, after)


def maintained_table(spark: SparkSession, locations: StreamLocations,
                     schema: T.StructType) -> DataFrame:
    return UpsertLog(spark, locations.table, "vin", schema).current()


def maintained_summary(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    return VersionedTable(spark, locations.summary, SUMMARY_SCHEMA).current()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query over the data present; raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def listing_latest_stream(spark: SparkSession, data_dir: str,
                          locations: StreamLocations | None = None) -> DataFrame:
    """Current listing state per vehicle, maintained from the listing stream."""
    locations = locations or StreamLocations.fresh(spark, "listing_latest")
    run_to_end(start_listing_latest(spark, data_dir, locations, available_now=True))
    return maintained_table(spark, locations, LISTING_LATEST_SCHEMA)


def presence_flags_stream(spark: SparkSession, data_dir: str,
                          locations: StreamLocations | None = None) -> DataFrame:
    """Five-system presence flags per vehicle, maintained from the feed streams."""
    locations = locations or StreamLocations.fresh(spark, "presence_flags")
    run_to_end(start_presence_flags(spark, data_dir, locations, available_now=True))
    return maintained_table(spark, locations, presence_schema(FIVE_SOURCE))


def exception_report_stream(spark: SparkSession, data_dir: str,
                            locations: StreamLocations | None = None) -> DataFrame:
    """Five-system exception report, upserted per vehicle from the feed streams."""
    locations = locations or StreamLocations.fresh(spark, "exception_report")
    run_to_end(start_exception_report(spark, data_dir, locations, available_now=True))
    return maintained_table(spark, locations, report_schema(list(FIVE_SOURCE.feeds)))


def exception_summary_stream(spark: SparkSession, data_dir: str,
                             locations: StreamLocations | None = None) -> DataFrame:
    """Five-system status summary, replaced after every micro-batch of the feed streams."""
    locations = locations or StreamLocations.fresh(spark, "exception_summary")
    run_to_end(start_exception_report(spark, data_dir, locations, available_now=True, with_summary=True))
    return maintained_summary(spark, locations)
