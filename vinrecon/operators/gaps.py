"""Set differences between feeds, and the work lists built on them.

"In stock but not listed", "allocated but never received" and the like are
anti-joins on the key. They are written as one membership test over a
partial-aggregated union of the feeds involved: each feed contributes
``(vin, bit)``, one ``groupBy("vin")`` ORs the bits, and a mask test selects the
keys present in every ``include`` feed and absent from every ``exclude`` feed.
That costs a single shuffle however many feeds take part, where a chain of
anti-joins needs a distinct per side plus a join. The result is hash
partitioned by ``vin``, so joining it to any other per-vehicle aggregate
(latest record, note summary) needs no further exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.operators import latest
from vinrecon.operators.reconcile import attribute_enrichment, presence_flags
from vinrecon.profiles import FEEDS
from vinrecon.sources.feeds import Sources


def _mask_test(include: Iterable[str], exclude: Iterable[str]):
    inc = sum(FEEDS[f].bit for f in include)
    exc = sum(FEEDS[f].bit for f in exclude)
    mask = F.col("mask")
    cond = mask.bitwiseAND(F.lit(inc)) == F.lit(inc)
    if exc:
        cond = cond & (mask.bitwiseAND(F.lit(exc)) == F.lit(0))
    return cond


def membership(sources: Sources, include: Iterable[str], exclude: Iterable[str] = ()) -> DataFrame:
    """Distinct clean keys present in every ``include`` feed and absent from
    every ``exclude`` feed; other feeds are not read."""
    include, exclude = list(include), list(exclude)
    flags = presence_flags(sources, feeds=include + exclude, universe=False)
    return flags.where(_mask_test(include, exclude)).select("vin")


def not_marketed(sources: Sources) -> DataFrame:
    """In dealer stock, not listed online."""
    return membership(sources, ["dms"], ["listing"])


def no_tracking(sources: Sources) -> DataFrame:
    """In dealer stock, on no GPS unit row (an inactive unit still counts)."""
    return membership(sources, ["dms"], ["tracker"])


def oem_not_received(sources: Sources) -> DataFrame:
    """Allocated by the factory (any status), not in dealer stock."""
    return membership(sources, ["oem"], ["dms"])


def floorplan_without_dms(sources: Sources) -> DataFrame:
    """Financed by a lender (open or repaid note), not in dealer stock."""
    return membership(sources, ["floorplan"], ["dms"])


def ghost_listings(sources: Sources) -> DataFrame:
    """Listed online, but neither in dealer stock nor allocated by the factory."""
    return membership(sources, ["listing"], ["dms", "oem"])


def core_aligned(sources: Sources) -> DataFrame:
    """Reported by the dealer system, the listing platform and the tracker vendor."""
    return membership(sources, ["dms", "listing", "tracker"])


def not_marketed_worklist(sources: Sources) -> DataFrame:
    """Unlisted stock with store and stock details from the latest dealer record.

    The membership test and the latest record come out of one aggregate."""
    rows = attribute_enrichment(sources, feeds=["dms", "listing"], universe=False,
                                keep_records=True)
    return rows.where((F.col("dms_flag") == 1) & (F.col("listing_flag") == 0)).select(
        "vin", "dms_rec.dealer_id", "dms_rec.stock_no", "dms_rec.make", "dms_rec.model",
        "dms_rec.model_year", "dms_rec.new_used", "dms_rec.received_on")


def no_tracking_worklist(sources: Sources) -> DataFrame:
    """Untracked stock with store and stock number, and whether it is listed."""
    rows = attribute_enrichment(sources, feeds=["dms", "listing", "tracker"], universe=False,
                                keep_records=True)
    return rows.where((F.col("dms_flag") == 1) & (F.col("tracker_flag") == 0)).select(
        "vin", "dms_rec.dealer_id", "dms_rec.stock_no", "dms_rec.make", "dms_rec.model",
        "dms_rec.model_year", (F.col("listing_flag") == 1).alias("listed"))


def ghost_listing_detail(sources: Sources) -> DataFrame:
    """Ghost listings with their surviving advert state and update count."""
    state = latest.listing_latest(sources)
    return ghost_listings(sources).join(state, "vin").select(
        "vin", "listing_id", "dealer_id", "list_price", "age_days", "updated_at", "update_count")


def oem_not_received_detail(sources: Sources) -> DataFrame:
    """Unreceived allocations with their latest allocation record."""
    alloc = latest.latest_allocation(sources)
    return oem_not_received(sources).join(alloc, "vin").select(
        "vin", "allocation_id", "order_no", "dealer_code", "alloc_status", "eta", "make",
        "model", "model_year", "allocations")


def floorplan_without_dms_detail(sources: Sources) -> DataFrame:
    """Financed vehicles missing from stock, with their latest note and open principal."""
    notes = latest.floorplan_note_summary(sources)
    return floorplan_without_dms(sources).join(notes, "vin").select(
        "vin", "note_id", "lender", "dealer_id", "funded_at", "note_count", "open_notes",
        "open_principal")


def tracker_only_units(sources: Sources) -> DataFrame:
    """GPS units on vehicles that no other feed knows (the VIN master plays no
    part), one row per unit, inactive and replaced units included."""
    keys = membership(sources, ["tracker"], ["dms", "listing", "oem", "floorplan"])
    units = latest.keyed_rows(sources, "tracker").join(keys, "vin", "left_semi")
    # Copies of a unit share its key, so deduplicating after the join reuses
    # the join's partitioning by vin instead of shuffling by unit id first.
    return units.dropDuplicates(["vin", "unit_row_id"]).select(
        "unit_row_id", "vin", "unit_serial", "dealer_id", "unit_state", "installed_at",
        "last_report_at")


def stale_tracker_units(sources: Sources, as_of, max_silence_days: int = 7) -> DataFrame:
    """Active GPS units on vehicles in dealer stock that have not reported for
    more than ``max_silence_days`` days before ``as_of`` (or never), for
    battery and signal checks. Inactive units are left out; each unit row id
    appears once. ``days_silent`` is null for a unit that never reported."""
    in_stock = membership(sources, ["dms", "tracker"])
    units = latest.keyed_rows(sources, "tracker").join(in_stock, "vin", "left_semi")
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    silent = F.datediff(F.to_date(as_of_col), F.to_date("last_report_at"))
    stale = units.where((F.col("unit_state") != "INACTIVE")
                        & (F.col("last_report_at").isNull()
                           | (F.col("last_report_at") < as_of_col - F.make_dt_interval(
                               F.lit(max_silence_days)))))
    return stale.dropDuplicates(["vin", "unit_row_id"]).select(
        "unit_row_id", "vin", "unit_serial", "dealer_id", "unit_state", "battery_pct",
        "last_report_at", silent.cast("int").alias("days_silent"))
