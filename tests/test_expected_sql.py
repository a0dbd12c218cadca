"""Every job with a stated SQL result equals that statement, run by DuckDB on
the same tables: on the small data set and on the set with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from vinrecon import expected_sql as sql
from vinrecon import jobs
from vinrecon.streaming import jobs as stream_jobs
from vinrecon.streaming import payoffs

TABLES = ("dealers", "dms_stock", "web_listings", "gps_units", "oem_allocations",
          "floorplan_notes", "vin_master", "oem_cancellations", "floorplan_payoffs", "vehicle_sales")

CASES = {
    "key_universe": (jobs.key_universe, sql.KEY_UNIVERSE_SQL),
    "presence_flags": (jobs.presence_flags, sql.PRESENCE_FLAGS_SQL),
    "attribute_enrichment": (jobs.attribute_enrichment, sql.ATTRIBUTE_ENRICHMENT_SQL),
    "dms_latest_record": (jobs.dms_latest_record, sql.DMS_LATEST_RECORD_SQL),
    "exception_report_4": (jobs.exception_report_4, sql.EXCEPTION_REPORT_4_SQL),
    "exception_report_5": (jobs.exception_report_5, sql.EXCEPTION_REPORT_5_SQL),
    "critical_exceptions_4": (jobs.critical_exceptions_4, sql.CRITICAL_EXCEPTIONS_4_SQL),
    "critical_exceptions_5": (jobs.critical_exceptions_5, sql.CRITICAL_EXCEPTIONS_5_SQL),
    "review_queue_4": (jobs.review_queue_4, sql.REVIEW_QUEUE_4_SQL),
    "review_queue_5": (jobs.review_queue_5, sql.REVIEW_QUEUE_5_SQL),
    "exception_summary_4": (jobs.exception_summary_4, sql.EXCEPTION_SUMMARY_4_SQL),
    "exception_summary_5": (jobs.exception_summary_5, sql.EXCEPTION_SUMMARY_5_SQL),
    "source_totals_4": (jobs.source_totals_4, sql.SOURCE_TOTALS_4_SQL),
    "source_totals_5": (jobs.source_totals_5, sql.SOURCE_TOTALS_5_SQL),
    "combination_matrix_4": (jobs.combination_matrix_4, sql.COMBINATION_MATRIX_4_SQL),
    "combination_matrix_5": (jobs.combination_matrix_5, sql.COMBINATION_MATRIX_5_SQL),
    "top_combinations_4": (jobs.top_combinations_4, sql.TOP_COMBINATIONS_4_SQL),
    "top_combinations_5": (jobs.top_combinations_5, sql.TOP_COMBINATIONS_5_SQL),
    "headline_kpis": (jobs.headline_kpis, sql.HEADLINE_KPIS_SQL),
    "make_distribution": (jobs.make_distribution, sql.MAKE_DISTRIBUTION_SQL),
    "financial_metrics": (jobs.financial_metrics, sql.FINANCIAL_METRICS_SQL),
    "aging_distribution": (jobs.aging_distribution, sql.AGING_DISTRIBUTION_SQL),
    "exposure_not_marketed": (jobs.exposure_not_marketed, sql.EXPOSURE_NOT_MARKETED_SQL),
    "exposure_no_tracking": (jobs.exposure_no_tracking, sql.EXPOSURE_NO_TRACKING_SQL),
    "exposure_oem": (jobs.exposure_oem, sql.EXPOSURE_OEM_SQL),
    "exposure_floorplan": (jobs.exposure_floorplan, sql.EXPOSURE_FLOORPLAN_SQL),
    "impact_summary": (jobs.impact_summary, sql.IMPACT_SUMMARY_SQL),
    "carrying_cost": (jobs.carrying_cost, sql.CARRYING_COST_SQL),
    "critical_sample_4": (jobs.critical_sample_4, sql.CRITICAL_SAMPLE_4_SQL),
    "critical_sample_5": (jobs.critical_sample_5, sql.CRITICAL_SAMPLE_5_SQL),
    "status_by_make": (jobs.status_by_make, sql.STATUS_BY_MAKE_SQL),
    "not_marketed": (jobs.not_marketed, sql.NOT_MARKETED_SQL),
    "no_tracking": (jobs.no_tracking, sql.NO_TRACKING_SQL),
    "oem_not_received": (jobs.oem_not_received, sql.OEM_NOT_RECEIVED_SQL),
    "floorplan_without_dms": (jobs.floorplan_without_dms, sql.FLOORPLAN_WITHOUT_DMS_SQL),
    "ghost_listings": (jobs.ghost_listings, sql.GHOST_LISTINGS_SQL),
    "core_aligned": (jobs.core_aligned, sql.CORE_ALIGNED_SQL),
    "not_marketed_worklist": (jobs.not_marketed_worklist, sql.NOT_MARKETED_WORKLIST_SQL),
    "no_tracking_worklist": (jobs.no_tracking_worklist, sql.NO_TRACKING_WORKLIST_SQL),
    "oem_not_received_detail": (jobs.oem_not_received_detail, sql.OEM_NOT_RECEIVED_DETAIL_SQL),
    "floorplan_without_dms_detail": (jobs.floorplan_without_dms_detail,
                                     sql.FLOORPLAN_WITHOUT_DMS_DETAIL_SQL),
    "tracker_only_units": (jobs.tracker_only_units, sql.TRACKER_ONLY_UNITS_SQL),
    "feed_scan": (jobs.feed_scan, sql.FEED_SCAN_SQL),
    "feed_key_quarantine": (jobs.feed_key_quarantine, sql.FEED_KEY_QUARANTINE_SQL),
    "feed_profile": (jobs.feed_profile, sql.FEED_PROFILE_SQL),
    "feed_repeated_keys": (jobs.feed_repeated_keys, sql.FEED_REPEATED_KEYS_SQL),
    "key_spelling_variants": (jobs.key_spelling_variants, sql.KEY_SPELLING_VARIANTS_SQL),
    "vin_trace": (jobs.vin_trace, sql.VIN_TRACE_SQL),
    "dealer_reference_check": (jobs.dealer_reference_check, sql.DEALER_REFERENCE_CHECK_SQL),
    "feed_overlap_pairs": (jobs.feed_overlap_pairs, sql.FEED_OVERLAP_PAIRS_SQL),
    "status_by_dealer": (jobs.status_by_dealer, sql.STATUS_BY_DEALER_SQL),
    "exposure_by_dealer": (jobs.exposure_by_dealer, sql.EXPOSURE_BY_DEALER_SQL),
    "oem_gap_by_dealer_code": (jobs.oem_gap_by_dealer_code, sql.OEM_GAP_BY_DEALER_CODE_SQL),
    "floorplan_principal_at_risk": (jobs.floorplan_principal_at_risk, sql.FLOORPLAN_PRINCIPAL_AT_RISK_SQL),
    "reallocated_vehicles": (jobs.reallocated_vehicles, sql.REALLOCATED_VEHICLES_SQL),
    "repaid_note_still_listed": (jobs.repaid_note_still_listed, sql.REPAID_NOTE_STILL_LISTED_SQL),
    "store_conflicts": (jobs.store_conflicts, sql.STORE_CONFLICTS_SQL),
    "sold_vehicle_followup": (jobs.sold_vehicle_followup, sql.SOLD_VEHICLE_FOLLOWUP_SQL),
    "exception_history": (jobs.exception_history, sql.EXCEPTION_HISTORY_SQL),
    "vin_typo_candidates": (jobs.vin_typo_candidates, sql.VIN_TYPO_CANDIDATES_SQL),
    "price_at_sale": (jobs.price_at_sale, sql.PRICE_AT_SALE_SQL),
    "price_outliers": (jobs.price_outliers, sql.PRICE_OUTLIERS_SQL),
    "days_to_list_curve": (jobs.days_to_list_curve, sql.DAYS_TO_LIST_CURVE_SQL),
    "double_financing": (jobs.double_financing, sql.DOUBLE_FINANCING_SQL),
    "floorplan_audit": (jobs.floorplan_audit, sql.FLOORPLAN_AUDIT_SQL),
    "floorplan_interest_monthly": (jobs.floorplan_interest_monthly, sql.FLOORPLAN_INTEREST_MONTHLY_SQL),
    "units_far_from_store": (jobs.units_far_from_store, sql.UNITS_FAR_FROM_STORE_SQL),
    "report_changes": (jobs.report_changes, sql.REPORT_CHANGES_SQL),
    "incremental_refresh": (jobs.incremental_refresh, sql.EXCEPTION_REPORT_5_SQL),
    "coverage_cube": (jobs.coverage_cube, sql.COVERAGE_CUBE_SQL),
    "stock_level_daily": (jobs.stock_level_daily, sql.STOCK_LEVEL_DAILY_SQL),
    "late_payoffs_stream": (payoffs.late_payoffs_stream, sql.LATE_PAYOFFS_STREAM_SQL),
    "listing_latest_stream": (stream_jobs.listing_latest_stream, sql.LISTING_LATEST_STATE_SQL),
    "exception_report_stream": (stream_jobs.exception_report_stream, sql.EXCEPTION_REPORT_5_SQL),
}


def _value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in rows), key=repr)


def expected(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(statement)
    return [c[0] for c in result.description], _rows(result.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_statement(spark, small_dir, odd_dir, which, name):
    data_dir = small_dir if which == "small" else odd_dir
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    job, statement = CASES[name]
    columns, want = expected(data_dir, statement)
    result = job(spark, data_dir)
    assert result.columns == columns
    assert _rows(result.collect()) == want
