"""Per-store and per-lender breakdowns of the reconciliation's gaps.

A vehicle belongs to the store of its latest dealer-system record. Store
names come from the ``dealers`` dimension by a left join that Spark broadcasts
on its own when the table's file statistics put it under the broadcast
threshold; no hint is given, so a dimension that outgrows the limit falls back
to a shuffle join instead of failing an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_code
from vinrecon.operators.gaps import membership
from vinrecon.operators.latest import keyed_rows
from vinrecon.profiles import NO_TRACKING, NOT_MARKETED, OEM_RISK, Exposure
from vinrecon.sources.feeds import Sources


def _dealer_names(sources: Sources) -> DataFrame:
    return sources.table("dealers").select("dealer_id", "dealer_name")


def status_by_dealer(report_with_records: DataFrame, sources: Sources) -> DataFrame:
    """Vehicles per (store, status); vehicles missing from dealer stock form
    the null store. Takes a report built with ``keep_records=True``."""
    counts = (report_with_records
              .groupBy(F.col("dms_rec.dealer_id").alias("dealer_id"), "status", "priority")
              .agg(F.count("*").cast("bigint").alias("vehicle_count")))
    return counts.join(_dealer_names(sources), "dealer_id", "left").select(
        "dealer_id", "dealer_name", "status", F.col("priority").cast("int"), "vehicle_count")


def exposure_by_dealer(report_with_records: DataFrame, sources: Sources,
                       not_marketed: Exposure = NOT_MARKETED,
                       no_tracking: Exposure = NO_TRACKING) -> DataFrame:
    """Per store: vehicles in stock, and how many are unmarketed or untracked,
    valued per vehicle. The two gaps overlap."""
    stock = report_with_records.where(F.col("dms_flag") == 1)
    agg = stock.groupBy(F.col("dms_rec.dealer_id").alias("dealer_id")).agg(
        F.count("*").cast("bigint").alias("stock_vehicles"),
        F.count_if(F.col("listing_flag") == 0).cast("bigint").alias("not_marketed_count"),
        F.count_if(F.col("tracker_flag") == 0).cast("bigint").alias("no_tracking_count"),
    )
    return agg.join(_dealer_names(sources), "dealer_id", "left").select(
        "dealer_id", "dealer_name", "stock_vehicles", "not_marketed_count",
        (F.col("not_marketed_count") * F.lit(not_marketed.unit_value).cast("bigint")).alias("not_marketed_value"),
        "no_tracking_count",
        (F.col("no_tracking_count") * F.lit(no_tracking.unit_value).cast("bigint")).alias("no_tracking_value"),
    )


def oem_gap_by_dealer_code(sources: Sources, exp: Exposure = OEM_RISK) -> DataFrame:
    """Unreceived allocations per store code the factory allocated them to.
    A vehicle allocated to two codes counts at both."""
    gap = membership(sources, ["oem"], ["dms"])
    rows = keyed_rows(sources, "oem").join(gap, "vin", "left_semi")
    per_code = (rows.select(clean_code("dealer_code").alias("dealer_code"), "vin")
                .groupBy("dealer_code").agg(F.count_distinct("vin").cast("bigint").alias("vehicle_count")))
    dealers = sources.table("dealers").select("dealer_code", "dealer_id", "dealer_name")
    return per_code.join(dealers, "dealer_code", "left").select(
        "dealer_code", "dealer_id", "dealer_name", "vehicle_count",
        (F.col("vehicle_count") * F.lit(exp.unit_value).cast("bigint")).alias("value"))


def floorplan_principal_at_risk(sources: Sources) -> DataFrame:
    """Per lender, open notes on financed vehicles missing from dealer stock:
    vehicles, notes, and the exact open principal."""
    gap = membership(sources, ["floorplan"], ["dms"])
    notes = (keyed_rows(sources, "floorplan").join(gap, "vin", "left_semi")
             .where(F.col("paid_off_at").isNull())
             .dropDuplicates(["vin", "note_id"]))
    return notes.groupBy("lender").agg(
        F.count_distinct("vin").cast("bigint").alias("vehicle_count"),
        F.count("*").cast("bigint").alias("note_count"),
        F.sum("principal").cast("decimal(28,2)").alias("open_principal"),
    )
