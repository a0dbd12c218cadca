"""Ready-to-run jobs: each takes a session and the folder holding the tables
(one ``<table>.parquet`` per table) and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
tables with their declared schemas and runs the operators of
:mod:`vinrecon.operators` with the standard four- or five-system profile.
Jobs that write (snapshots, publishing, refreshes, stored reports, streams)
do so under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.operators import audit, financing, followup, gaps, history, latest, levels, metrics, positions, pricing, stores
from vinrecon.operators import reconcile as rec
from vinrecon.plans import incremental
from vinrecon.plans import refresh as refresh_plan
from vinrecon.plans import snapshot, storage
from vinrecon.plans.report_store import read_report, report_changes as compare_reports, write_report
from vinrecon.profiles import (FIVE_SOURCE, FLOORPLAN_RISK, FOUR_SOURCE, NO_TRACKING,
                               NOT_MARKETED, OEM_RISK, Exposure, Profile, Rule)
from vinrecon.sources.feeds import Sources, feed_scan as scan_feeds, key_quarantine


def _sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir)


def _report(spark: SparkSession, data_dir: str, profile: Profile, keep_records: bool = False) -> DataFrame:
    return rec.exception_report(_sources(spark, data_dir), profile, keep_records=keep_records)


def default_as_of(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Run time used when none is given: the latest dealer-system export in
    the data, so that a rerun over the same tables gives the same document.
    It reads one column of the dealer-system feed."""
    value = (_sources(spark, data_dir).table("dms_stock").agg(F.max("exported_at")).first()[0])
    return value or dt.datetime(1970, 1, 1)


def _data_tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _locations(spark: SparkSession, data_dir: str, profile: Profile) -> dict[str, str]:
    base = refresh_plan.refresh_locations(spark, profile)
    return {k: f"{v}/{_data_tag(data_dir)}" for k, v in base.items()}


# Scans and keys ---------------------------------------------------------------

def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows of the five feeds and the VIN master, tagged with feed and clean key."""
    return scan_feeds(_sources(spark, data_dir))


def feed_key_quarantine(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Feed rows with no usable key; their whole rows are also written to a
    quarantine table per feed under ``location``, by default the one that the
    refresh uses."""
    sources = _sources(spark, data_dir)
    location = location or _locations(spark, data_dir, FIVE_SOURCE)["quarantine_location"]
    refresh_plan.write_quarantine(spark, sources, list(FIVE_SOURCE.feeds), location)
    return key_quarantine(sources)


def key_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean key of the five feeds and the VIN master, once."""
    return rec.key_universe(_sources(spark, data_dir))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known vehicle, a 0/1 flag per feed and the bit mask."""
    return rec.presence_flags(_sources(spark, data_dir), FIVE_SOURCE)


def attribute_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags plus dealer-system make/model/year and listing price/age."""
    return rec.attribute_enrichment(_sources(spark, data_dir), FIVE_SOURCE)


def dms_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest dealer-system record per vehicle."""
    return latest.dms_latest_record(_sources(spark, data_dir))


def listing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving listing state per vehicle."""
    return latest.listing_latest(_sources(spark, data_dir)).select(
        "vin", "list_price", "age_days", "updated_at", "listing_id", "dealer_id", "update_count")


# Reports --------------------------------------------------------------------

def exception_report_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-system exception report."""
    return _report(spark, data_dir, FOUR_SOURCE)


def exception_report_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-system exception report."""
    return _report(spark, data_dir, FIVE_SOURCE)


def critical_exceptions_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.critical(exception_report_4(spark, data_dir))


def critical_exceptions_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.critical(exception_report_5(spark, data_dir))


def review_queue_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.review_queue(exception_report_4(spark, data_dir))


def review_queue_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.review_queue(exception_report_5(spark, data_dir))


# Aggregates -------------------------------------------------------------------

def exception_summary_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exception_summary(exception_report_4(spark, data_dir))


def exception_summary_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exception_summary(exception_report_5(spark, data_dir))


def source_totals_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.source_totals(exception_report_4(spark, data_dir), FOUR_SOURCE.flag_columns)


def source_totals_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.source_totals(exception_report_5(spark, data_dir), FIVE_SOURCE.flag_columns)


def combination_matrix_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.combination_matrix(exception_report_4(spark, data_dir), FOUR_SOURCE.flag_columns)


def combination_matrix_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.combination_matrix(exception_report_5(spark, data_dir), FIVE_SOURCE.flag_columns)


def top_combinations_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_combinations(exception_report_4(spark, data_dir), FOUR_SOURCE.flag_columns,
                                    FOUR_SOURCE.top_combinations)


def top_combinations_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_combinations(exception_report_5(spark, data_dir), FIVE_SOURCE.flag_columns,
                                    FIVE_SOURCE.top_combinations)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.headline_kpis(exception_report_4(spark, data_dir), len(FOUR_SOURCE.feeds))


def make_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rec.exception_report(_sources(spark, data_dir), FOUR_SOURCE, attributes=["make"])
    return metrics.make_distribution(report, FOUR_SOURCE.top_makes)


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.financial_metrics(exception_report_4(spark, data_dir))


def aging_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.aging_distribution(exception_report_4(spark, data_dir))


def exposure_not_marketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exposure(exception_report_4(spark, data_dir), NOT_MARKETED)


def exposure_no_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exposure(exception_report_4(spark, data_dir), NO_TRACKING)


def exposure_oem(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exposure(exception_report_4(spark, data_dir), OEM_RISK)


def exposure_floorplan(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exposure(exception_report_5(spark, data_dir), FLOORPLAN_RISK)


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.impact_summary(exception_report_4(spark, data_dir), FOUR_SOURCE.exposures)


def carrying_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.carrying_cost(exception_report_4(spark, data_dir))


def critical_sample_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.critical_sample_labelled(exception_report_4(spark, data_dir),
                                            FOUR_SOURCE.critical_sample)


def critical_sample_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.critical_sample(exception_report_5(spark, data_dir), FIVE_SOURCE.critical_sample,
                                   ["vin", "floorplan_flag", "oem_flag", "status"])


def status_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.status_by_make(rec.exception_report(_sources(spark, data_dir), FOUR_SOURCE, attributes=["make"]))


# Gaps and work lists --------------------------------------------------------

def not_marketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.not_marketed(_sources(spark, data_dir))


def no_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.no_tracking(_sources(spark, data_dir))


def oem_not_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.oem_not_received(_sources(spark, data_dir))


def floorplan_without_dms(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.floorplan_without_dms(_sources(spark, data_dir))


def ghost_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.ghost_listings(_sources(spark, data_dir))


def core_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.core_aligned(_sources(spark, data_dir))


def not_marketed_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.not_marketed_worklist(_sources(spark, data_dir))


def no_tracking_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.no_tracking_worklist(_sources(spark, data_dir))


def ghost_listing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.ghost_listing_detail(_sources(spark, data_dir))


def oem_not_received_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.oem_not_received_detail(_sources(spark, data_dir))


def floorplan_without_dms_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.floorplan_without_dms_detail(_sources(spark, data_dir))


def tracker_only_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.tracker_only_units(_sources(spark, data_dir))


def stale_tracker_units(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                        max_silence_days: int = 7) -> DataFrame:
    """Active GPS units on in-stock vehicles silent for over a week before the
    run time (default: the latest tracker export in the data)."""
    sources = _sources(spark, data_dir)
    if as_of is None:
        as_of = sources.table("gps_units").agg(F.max("exported_at")).first()[0] or dt.datetime(1970, 1, 1)
    return gaps.stale_tracker_units(sources, as_of, max_silence_days)


# Stores and lenders ------------------------------------------------------------

def status_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _sources(spark, data_dir)
    return stores.status_by_dealer(rec.exception_report(sources, FIVE_SOURCE, keep_records=True), sources)


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-system statuses by store, state, franchise and for the group, subtotals included."""
    return levels.coverage_cube(_report(spark, data_dir, FIVE_SOURCE, keep_records=True), _sources(spark, data_dir))


def stock_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and unlisted stock of every store on every day."""
    return levels.stock_level_daily(_sources(spark, data_dir))


def exposure_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _sources(spark, data_dir)
    return stores.exposure_by_dealer(rec.exception_report(sources, FOUR_SOURCE, keep_records=True), sources)


def oem_gap_by_dealer_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.oem_gap_by_dealer_code(_sources(spark, data_dir))


def floorplan_principal_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.floorplan_principal_at_risk(_sources(spark, data_dir))


# History ----------------------------------------------------------------------

def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_change_history(_sources(spark, data_dir))


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.transfer_history(_sources(spark, data_dir))


def vin_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.vin_master_gaps(_sources(spark, data_dir))


def exception_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when, and until when, each vehicle had each status of the five-system report."""
    return history.exception_history(_sources(spark, data_dir))


def vin_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered VINs that are probably mistyped, with the registered ones they may stand for."""
    return history.vin_typo_candidates(_sources(spark, data_dir))


def dealer_aging_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.dealer_aging_by_store(_sources(spark, data_dir))


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the reports and their derived views readable by name in this session's SQL.

    Both reports are stored once, and the views read them. Returns each view's
    name, its rows and the vehicles they stand for.
    """
    report = _stored_report(spark, data_dir, FOUR_SOURCE)
    sources = _sources(spark, data_dir)
    views = {
        "exception_report": report,
        "exception_summary": metrics.exception_summary(report),
        "critical_exceptions": metrics.critical(report),
        "combination_matrix": metrics.combination_matrix(report, FOUR_SOURCE.flag_columns),
        "not_marketed": gaps.not_marketed(sources),
        "no_tracking": gaps.no_tracking(sources),
        "oem_not_received": gaps.oem_not_received(sources),
        "exception_report_5": _stored_report(spark, data_dir, FIVE_SOURCE),
    }
    counts = []
    for name, view in views.items():
        view.createOrReplaceTempView(name)
        vehicles = F.coalesce(F.sum("vehicle_count"), F.lit(0)) if "vehicle_count" in view.columns else F.count("*")
        counts.append(spark.table(name).agg(F.count("*").alias("row_count"), vehicles.alias("vehicle_count"))
                      .select(F.lit(name).alias("view_name"), "row_count", "vehicle_count"))
    return reduce(DataFrame.unionByName, counts)


# Follow-up ------------------------------------------------------------------

def reallocated_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.reallocated_vehicles(_sources(spark, data_dir))


def repaid_note_still_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.repaid_note_still_listed(_sources(spark, data_dir))


def store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.store_conflicts(_sources(spark, data_dir))


def sold_vehicle_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.sold_vehicle_followup(_sources(spark, data_dir))


# Prices -----------------------------------------------------------------------

def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for operators that read it several times."""
    folder = storage.new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price in force when each vehicle was sold, beside the price it fetched."""
    return pricing.price_at_sale(_sources(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, times_spread: float = 5) -> DataFrame:
    """Advertised stock priced far from what is usual for its make, model and year."""
    return pricing.price_outliers(_stored(pricing.priced_stock(_sources(spark, data_dir)), "priced-stock"), times_spread)


def stock_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price to expect for every stock vehicle, advertised or not."""
    return pricing.stock_value_estimate(_stored(pricing.priced_stock(_sources(spark, data_dir)), "priced-stock"))


def days_to_list_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, how long stock waits for its first advert, vehicles that still wait included."""
    return pricing.days_to_list_curve(_sources(spark, data_dir))


# Financing and whereabouts --------------------------------------------------------

def double_financing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which several lenders finance one vehicle."""
    return financing.double_financing(_sources(spark, data_dir))


def floorplan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the vehicle of every open floorplan note is."""
    return financing.floorplan_audit(_sources(spark, data_dir))


def floorplan_interest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financing cost per store and month, and how much of it ran before the first advert."""
    return financing.floorplan_interest_monthly(_sources(spark, data_dir))


def units_far_from_store(spark: SparkSession, data_dir: str, more_than_km: float = 50) -> DataFrame:
    """Stock vehicles whose GPS unit reports from far outside their store."""
    found = _stored(positions.stock_positions(_sources(spark, data_dir)), "stock-positions")
    return positions.units_far_from_store(found, more_than_km)


def report_changes(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 6, 1),
                   location: str | None = None) -> DataFrame:
    """What changed in the five-system report since the day ``since``.

    The report as it stood before that day and today's are stored as two
    versions at ``location``, by default a new folder, and compared there.
    """
    sources, feeds = _sources(spark, data_dir), list(FIVE_SOURCE.feeds)
    location = location or storage.new_run_folder(spark, "report-changes")
    reports = history.report_before(sources, FIVE_SOURCE, since), rec.exception_report(sources, FIVE_SOURCE)
    before, after = [write_report(spark, report, location) for report in reports]
    return compare_reports(read_report(spark, f"{location}/{before}", feeds), read_report(spark, f"{location}/{after}", feeds))


def incremental_refresh(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 6, 1),
                        location: str | None = None) -> DataFrame:
    """The five-system report, kept current by merging in the rows from the day ``since`` on.

    A table of vehicles is started from the earlier rows at ``location``, by
    default a new folder; the later ones then reach it as one delivery.
    """
    location = location or storage.new_run_folder(spark, "vehicle-states")
    earlier, later = history.split_at(_sources(spark, data_dir), FIVE_SOURCE, since)
    incremental.start(earlier, FIVE_SOURCE, location)
    incremental.refresh(later, FIVE_SOURCE, location)
    return incremental.current_report(spark, FIVE_SOURCE, location)


# Audits -----------------------------------------------------------------------

def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_profile(_sources(spark, data_dir))


def feed_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_repeated_keys(_sources(spark, data_dir))


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.key_spelling_variants(_sources(spark, data_dir))


def vin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.vin_trace(_sources(spark, data_dir))


def dealer_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.dealer_reference_check(_sources(spark, data_dir))


def feed_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_overlap_pairs(_sources(spark, data_dir))


def approx_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_source_totals(_sources(spark, data_dir))


# Snapshots, publishing and refreshes -------------------------------------------

def _stored_report(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    """The profile's report written once to the shared folder and read back,
    so every snapshot section reads the same rows and a lost executor costs a
    re-read, not a recomputation from the feeds."""
    folder = storage.new_run_folder(spark, f"report-{profile.name}")
    _report(spark, data_dir, profile).write.parquet(folder)
    return spark.read.parquet(folder)


def snapshot_4(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, data_dir)
    return snapshot.dashboard(spark, _stored_report(spark, data_dir, FOUR_SOURCE), as_of, FOUR_SOURCE)


def snapshot_5(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, data_dir)
    return snapshot.dashboard(spark, _stored_report(spark, data_dir, FIVE_SOURCE), as_of, FIVE_SOURCE)


def _written_document(spark: SparkSession, snap: DataFrame, purpose: str) -> DataFrame:
    path = snapshot.write_document(spark, snapshot.to_json_document(snap),
                                   storage.new_run_folder(spark, purpose))
    return snapshot.read_document(spark, path)


def snapshot_json_4(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The four-system snapshot as one JSON document, written as one text file."""
    return _written_document(spark, snapshot_4(spark, data_dir, as_of), "snapshot-json-4")


def snapshot_json_5(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The five-system snapshot as one JSON document, written as one text file."""
    return _written_document(spark, snapshot_5(spark, data_dir, as_of), "snapshot-json-5")


def snapshot_publish(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                     location: str | None = None) -> DataFrame:
    """Publish the five-system document at a fixed location; return it as read back."""
    location = location or _locations(spark, data_dir, FIVE_SOURCE)["publish_location"]
    doc = snapshot.to_json_document(snapshot_5(spark, data_dir, as_of))
    return snapshot.read_document(spark, snapshot.publish(spark, doc, location))


def refresh_four_source(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                        **locations: str) -> DataFrame:
    """Daily four-system refresh; returns as_of and the feed totals."""
    as_of = as_of or default_as_of(spark, data_dir)
    locs = {**_locations(spark, data_dir, FOUR_SOURCE), **locations}
    return refresh_plan.refresh(spark, data_dir, FOUR_SOURCE, as_of, **locs)


def refresh_five_source(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                        **locations: str) -> DataFrame:
    """Scheduled five-system refresh; returns as_of, feed totals and the floorplan gap."""
    as_of = as_of or default_as_of(spark, data_dir)
    locs = {**_locations(spark, data_dir, FIVE_SOURCE), **locations}
    return refresh_plan.refresh(spark, data_dir, FIVE_SOURCE, as_of, **locs)


def report_scan(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Read a stored five-system report back, after checking its schema and keys.
    Without a location, the report of these tables is stored first."""
    if location is None:
        location = storage.new_run_folder(spark, "stored-report")
        write_report(spark, exception_report_5(spark, data_dir), location)
    return read_report(spark, location, list(FIVE_SOURCE.feeds))


# Custom reconciliations ---------------------------------------------------------

#: An example of a caller-defined reconciliation: financed stock and its
#: marketing, over three feeds, with its own rules and unit value.
FINANCED_STOCK = Profile(
    name="financed_stock",
    feeds=("dms", "listing", "floorplan"),
    rules=(
        Rule("financed_not_in_dms", 1, "dms_flag = 0 AND floorplan_flag = 1"),
        Rule("financed_not_listed", 2, "dms_flag = 1 AND floorplan_flag = 1 AND listing_flag = 0"),
        Rule("ghost_listing", 2, "dms_flag = 0 AND listing_flag = 1"),
        Rule("unfinanced_stock", 3, "dms_flag = 1 AND floorplan_flag = 0"),
        Rule("financed_listed", 4, "dms_flag = 1 AND floorplan_flag = 1 AND listing_flag = 1"),
        Rule("review", 4, None),
    ),
    exposures=(Exposure("financed_not_listed", "dms_flag = 1 AND floorplan_flag = 1 AND listing_flag = 0",
                        35000),),
    use_universe=False,
    top_combinations=5,
    critical_sample=10,
)


def exception_report_custom(spark: SparkSession, data_dir: str,
                            profile: Profile = FINANCED_STOCK) -> DataFrame:
    """Reconcile any chosen feeds with caller-supplied ordered rules and unit values.

    One row per key of the profile's feeds. For each exposure of the profile,
    a column holds its unit value where the vehicle is exposed and 0 elsewhere.
    The profile's limits apply to its dashboard: see :func:`refresh_custom`."""
    report = _report(spark, data_dir, profile)
    return report.select("*", *[F.when(F.expr(e.condition), F.lit(e.unit_value)).otherwise(0).cast("bigint")
                                .alias(f"{e.name}_value") for e in profile.exposures])


def refresh_custom(spark: SparkSession, data_dir: str, profile: Profile = FINANCED_STOCK,
                   as_of: dt.datetime | None = None, **locations: str) -> DataFrame:
    """Refresh with a caller-defined profile; its dashboard keeps the profile's sections and limits."""
    as_of = as_of or default_as_of(spark, data_dir)
    return refresh_plan.refresh(spark, data_dir, profile, as_of, **{**_locations(spark, data_dir, profile), **locations})
