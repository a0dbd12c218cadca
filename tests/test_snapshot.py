"""Snapshots, their JSON document, atomic publishing, the refresh, and reading
a stored report back with its checks."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vinrecon import jobs
from vinrecon.plans import snapshot, storage
from vinrecon.plans.report_store import ReportIntegrityError, read_report, write_report
from vinrecon.profiles import FIVE_SOURCE, FOUR_SOURCE
from vinrecon.sources.feeds import SchemaMismatch

AS_OF = dt.datetime(2026, 7, 1, 6, 0, 0, 123456)


def _plain(row):
    return json.loads(json.dumps(row.asDict(recursive=True), default=str))


def test_snapshot_4_sections_equal_their_queries(spark, small_dir):
    snap = jobs.snapshot_4(spark, small_dir, AS_OF).first()
    summary = jobs.exception_summary_4(spark, small_dir).orderBy("position").collect()
    assert [s.status for s in snap.exception_summary] == [r.status for r in summary]
    assert snap.summary.asDict() == jobs.source_totals_4(spark, small_dir).first().asDict()
    combos = jobs.top_combinations_4(spark, small_dir).orderBy("position").collect()
    assert [c.vehicle_count for c in snap.combination_matrix] == [c.vehicle_count for c in combos]
    sample = jobs.critical_sample_4(spark, small_dir).orderBy("vin").collect()
    assert [c.vin for c in snap.critical_vins] == [r.vin for r in sample]
    assert snap.last_updated == "2026-07-01T06:00:00.123456"


def test_snapshot_5_has_sources_and_exposures(spark, small_dir):
    snap = jobs.snapshot_5(spark, small_dir, AS_OF).first()
    assert snap.sources == ["dms", "listing", "tracker", "oem", "floorplan"]
    gap = jobs.exposure_floorplan(spark, small_dir).first()
    assert (snap.floorplan_risk["count"], snap.floorplan_risk["value"]) == (gap.vehicle_count, gap.value)


def test_json_document_round_trips_and_keeps_nulls(spark, small_dir):
    doc = jobs.snapshot_json_4(spark, small_dir, AS_OF).first().json
    parsed = json.loads(doc)
    assert parsed == _plain(jobs.snapshot_4(spark, small_dir, AS_OF).first())
    assert isinstance(parsed["impact"]["not_marketed_value"], int)
    # A made-up one-row frame with a null field: the key must stay in the document.
    row = spark.createDataFrame([(1, None)], "a int, b string")
    text = snapshot.to_json_document(row).first().json
    assert json.loads(text) == {"a": 1, "b": None}


def test_empty_sections_are_empty_lists(spark, small_dir):
    report = jobs.exception_report_4(spark, small_dir).limit(0)
    snap = snapshot.dashboard(spark, report, AS_OF, FOUR_SOURCE).first()
    assert snap.exception_summary == [] and snap.critical_vins == [] and snap.aging == []
    assert snap.summary.total_vins == 0


def test_publish_replaces_whole_document_and_keeps_old_on_failure(spark, small_dir, tmp_path):
    location = str(tmp_path / "published")
    first = jobs.snapshot_publish(spark, small_dir, AS_OF, location=location).first().json
    again = jobs.snapshot_publish(spark, small_dir, AS_OF, location=location).first().json
    assert json.loads(first) == json.loads(again)
    assert json.loads(first) == json.loads(jobs.snapshot_json_5(spark, small_dir, AS_OF).first().json)
    failing = spark.range(1).select(
        F.raise_error(F.lit("section failed")).cast("string").alias("json"))
    with pytest.raises(Exception):
        snapshot.publish(spark, failing, location)
    kept = snapshot.read_document(spark, f"{location}/{snapshot.DOCUMENT_NAME}").first().json
    assert kept == first


def test_refresh_five_source_totals_and_rerun(spark, small_dir, tmp_path):
    locs = {"publish_location": str(tmp_path / "pub"), "report_location": str(tmp_path / "report"),
            "quarantine_location": str(tmp_path / "quarantine")}
    one = jobs.refresh_five_source(spark, small_dir, AS_OF, **locs).first()
    two = jobs.refresh_five_source(spark, small_dir, AS_OF, **locs).first()
    assert one == two
    totals = jobs.source_totals_5(spark, small_dir).first()
    assert one.total_vins == totals.total_vins and one.floorplan_count == totals.floorplan_count
    assert one.floorplan_gap_count == jobs.exposure_floorplan(spark, small_dir).first().vehicle_count
    assert one.as_of == AS_OF
    stored = read_report(spark, locs["report_location"], list(FIVE_SOURCE.feeds))
    want = jobs.exception_report_5(spark, small_dir)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    published = snapshot.read_document(spark, f"{locs['publish_location']}/{snapshot.DOCUMENT_NAME}")
    assert json.loads(published.first().json) == json.loads(
        jobs.snapshot_json_5(spark, small_dir, AS_OF).first().json)
    quarantined = spark.read.parquet(storage.current_version(spark, locs["quarantine_location"] + "/dms"))
    assert quarantined.count() == jobs.feed_key_quarantine(spark, small_dir).where("feed = 'dms'").count()


def test_report_scan_rejects_bad_tables(spark, small_dir, tmp_path):
    report = jobs.exception_report_5(spark, small_dir)
    good = str(tmp_path / "good")
    write_report(spark, report, good)
    assert jobs.report_scan(spark, small_dir, location=good).count() == report.count()
    for name, bad in {
        "renamed": report.withColumnRenamed("status", "state"),
        "retyped": report.withColumn("priority", F.col("priority").cast("string")),
        "extra": report.withColumn("note", F.lit("x")),
    }.items():
        loc = str(tmp_path / name)
        write_report(spark, bad, loc)
        with pytest.raises(SchemaMismatch):
            read_report(spark, loc, list(FIVE_SOURCE.feeds))
    for name, bad in {
        "repeated": report.unionByName(report.limit(1)),
        "null_key": report.unionByName(report.limit(1).withColumn("vin", F.lit(None).cast("string"))),
    }.items():
        loc = str(tmp_path / name)
        write_report(spark, bad, loc)
        with pytest.raises(ReportIntegrityError):
            read_report(spark, loc, list(FIVE_SOURCE.feeds))
