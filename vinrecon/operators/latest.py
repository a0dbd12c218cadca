"""One surviving record per vehicle and feed.

Each feed can hold several records per vehicle: stock transfers in the dealer
system, every repricing of a listing, re-allocations at the factory, old and
new financing notes. These operators keep the record that wins a stated
order, using ``max`` over a struct led by the ordering keys inside a
``groupBy("vin")``. That is a partial aggregate, so repeated keys are folded on
the map side before the shuffle. Counts of distinct records are taken from
narrow (vin, row id) pairs and joined by vin, so whole records are never
shuffled to be counted; repeated deliveries of one row id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_code, clean_key
from vinrecon.operators.reconcile import DMS_RECORD, LISTING_STATE
from vinrecon.profiles import FEEDS
from vinrecon.sources.feeds import Sources


def keyed_rows(sources: Sources, feed: str) -> DataFrame:
    """Rows of ``feed`` with a usable key; ``vin`` holds the clean key."""
    df = sources.feed(FEEDS[feed])
    return df.withColumn("vin", clean_key("vin")).where(F.col("vin").isNotNull())


def latest_dealer(sources: Sources) -> DataFrame:
    """Per vehicle in stock, ``dealer_id`` and ``stock_no`` of its latest dealer-system record."""
    return (keyed_rows(sources, "dms").groupBy("vin")
            .agg(F.max(F.struct("updated_at", "stock_row_id", "dealer_id", "stock_no")).alias("r"))
            .select("vin", "r.dealer_id", "r.stock_no"))


def _latest_with_count(rows: DataFrame, record: Column, row_id: str, count: str) -> DataFrame:
    """Per vehicle, the greatest ``record`` as ``r`` and its number of distinct row ids."""
    newest = rows.groupBy("vin").agg(F.max(record).alias("r"))
    pairs = rows.select("vin", row_id).distinct()
    return newest.join(pairs.groupBy("vin").agg(F.count(row_id).alias(count)), "vin")


def dms_latest_record(sources: Sources) -> DataFrame:
    """Per vehicle, the dealer-system record greatest by (updated_at,
    stock_row_id), null times lowest, with every attribute as stored and the
    number of distinct stock records."""
    rows = keyed_rows(sources, "dms")
    agg = _latest_with_count(rows, F.struct(*[F.col(c) for c in DMS_RECORD]), "stock_row_id", "record_count")
    return agg.select(
        "vin", "r.stock_row_id", "r.dealer_id", "r.stock_no", "r.make", "r.model",
        "r.model_year", "r.new_used", "r.unit_cost", "r.updated_at",
        F.col("record_count").cast("bigint").alias("record_count"),
    )


def listing_latest(sources: Sources) -> DataFrame:
    """Per vehicle, the listing state first by updated_at, list_price and
    age_days, each descending with nulls last. Arrival time plays no part, so
    a late, older update never wins over a newer one."""
    rows = keyed_rows(sources, "listing")
    agg = _latest_with_count(rows, F.struct(*[F.col(c) for c in LISTING_STATE]), "listing_row_id", "update_count")
    return agg.select(
        "vin", "r.list_price", "r.age_days", "r.updated_at", "r.listing_id", "r.dealer_id",
        F.col("update_count").cast("bigint").alias("update_count"),
    )


def latest_allocation(sources: Sources) -> DataFrame:
    """Per vehicle, the factory allocation greatest by (allocated_at,
    allocation_id), with its store code cleaned, and the number of distinct
    allocations (cancelled ones included)."""
    rows = keyed_rows(sources, "oem")
    rec = F.struct("allocated_at", "allocation_id", "order_no",
                   clean_code("dealer_code").alias("dealer_code"), "alloc_status", "eta",
                   "make", "model", "model_year")
    agg = _latest_with_count(rows, rec, "allocation_id", "allocations")
    return agg.select(
        "vin", "r.allocation_id", "r.order_no", "r.dealer_code", "r.alloc_status", "r.eta",
        "r.make", "r.model", "r.model_year",
        F.col("allocations").cast("bigint").alias("allocations"),
    )


def floorplan_note_summary(sources: Sources) -> DataFrame:
    """Per vehicle, its latest note by (funded_at, note_id), the number of
    distinct notes and open notes, and the exact open principal (0 when no
    note is open). A repeated note id counts once."""
    notes = keyed_rows(sources, "floorplan").dropDuplicates(["vin", "note_id"])
    is_open = F.col("paid_off_at").isNull()
    agg = notes.groupBy("vin").agg(
        F.max(F.struct("funded_at", "note_id", "lender", "dealer_id")).alias("r"),
        F.count("note_id").alias("note_count"),
        F.count_if(is_open).alias("open_notes"),
        F.sum(F.when(is_open, F.col("principal"))).alias("open_principal"),
    )
    return agg.select(
        "vin", "r.note_id", "r.lender", "r.dealer_id", "r.funded_at",
        F.col("note_count").cast("bigint").alias("note_count"),
        F.col("open_notes").cast("bigint").alias("open_notes"),
        F.coalesce(F.col("open_principal"), F.lit(0)).cast("decimal(28,2)").alias("open_principal"),
    )
