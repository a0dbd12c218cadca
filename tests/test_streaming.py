"""Streamed results equal the batch results over the same rows, whatever the
arrival order, with repeated deliveries, and across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vinrecon import jobs
from vinrecon.profiles import FIVE_SOURCE
from vinrecon.sources.feeds import read_table, table_path
from vinrecon.sources.schemas import report_schema
from vinrecon.streaming import jobs as sj
from vinrecon.streaming.upsert import ForeignCheckpoint, UpsertLog

TABLES = ("dms_stock", "web_listings", "gps_units", "oem_allocations", "floorplan_notes",
          "vin_master")


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arriving(spark, small_dir, tmp_path_factory):
    """Feed folders that receive their rows in two deliveries. The first
    holds the newest half of each table (so older listing updates arrive
    late); the second holds the rest plus repeated copies of first-delivery
    rows. Returns (folder, deliver_second)."""
    root = str(tmp_path_factory.mktemp("feeds"))
    first, second = {}, {}
    for t in TABLES:
        df = read_table(spark, small_dir, t)
        order = "ingested_at" if t == "web_listings" else df.columns[0]
        ranked = df.withColumn("_r", F.percent_rank().over(Window.orderBy(F.col(order).desc())))
        newest = ranked.where("_r < 0.5").drop("_r")
        rest = ranked.where("_r >= 0.5").drop("_r")
        repeats = newest.sample(fraction=0.2, seed=7)
        first[t] = newest
        second[t] = rest.unionByName(repeats)
        first[t].repartition(3).write.parquet(table_path(root, t))

    def deliver_second():
        for t in TABLES:
            second[t].repartition(3).write.mode("append").parquet(table_path(root, t))

    return root, deliver_second


def test_restart_resumes_without_loss_or_double_counting(spark, arriving, tmp_path):
    root, deliver_second = arriving
    listing = sj.StreamLocations(str(tmp_path / "l-ck"), str(tmp_path / "l-table"))
    report = sj.StreamLocations(str(tmp_path / "r-ck"), str(tmp_path / "r-table"),
                                str(tmp_path / "r-summary"))
    flags = sj.StreamLocations(str(tmp_path / "f-ck"), str(tmp_path / "f-table"))

    def run_all():
        for q in (sj.start_listing_latest(spark, root, listing, available_now=True,
                                          max_files_per_trigger=1),
                  sj.start_exception_report(spark, root, report, available_now=True,
                                            max_files_per_trigger=2, with_summary=True),
                  sj.start_presence_flags(spark, root, flags, available_now=True,
                                          max_files_per_trigger=2)):
            q.awaitTermination()
            assert q.exception() is None

    run_all()
    first_count = sj.maintained_table(spark, listing, sj.LISTING_LATEST_SCHEMA).count()
    assert first_count > 0
    deliver_second()
    run_all()

    want_listing = jobs.listing_latest(spark, root).drop("listing_id", "dealer_id")
    _same(sj.maintained_table(spark, listing, sj.LISTING_LATEST_SCHEMA), want_listing)
    _same(sj.maintained_table(spark, report, report_schema(list(FIVE_SOURCE.feeds))),
          jobs.exception_report_5(spark, root))
    _same(sj.maintained_summary(spark, report), jobs.exception_summary_5(spark, root))
    _same(sj.maintained_table(spark, flags, sj.presence_schema(FIVE_SOURCE)),
          jobs.presence_flags(spark, root))


def test_crash_after_the_write_and_foreign_checkpoint(spark, arriving, tmp_path, monkeypatch):
    """A stream that dies between writing a batch and committing it goes on at the next start."""
    root, _ = arriving
    places = sj.StreamLocations(str(tmp_path / "ck"), str(tmp_path / "table"))
    write = UpsertLog.write_batch

    def write_and_die(self, rows, batch_id):
        write(self, rows, batch_id)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(UpsertLog, "write_batch", write_and_die)
    with pytest.raises(Exception, match="stopped after the write"):
        sj.start_listing_latest(spark, root, places, available_now=True).awaitTermination()
    monkeypatch.setattr(UpsertLog, "write_batch", write)
    sj.start_listing_latest(spark, root, places, available_now=True).awaitTermination()
    _same(sj.maintained_table(spark, places, sj.LISTING_LATEST_SCHEMA),
          jobs.listing_latest(spark, root).drop("listing_id", "dealer_id"))
    with pytest.raises(ForeignCheckpoint):
        sj.start_listing_latest(spark, root, sj.StreamLocations(str(tmp_path / "new"), places.table), available_now=True)


def test_registered_stream_jobs_match_batch(spark, small_dir):
    _same(sj.presence_flags_stream(spark, small_dir), jobs.presence_flags(spark, small_dir))
    _same(sj.exception_summary_stream(spark, small_dir), jobs.exception_summary_5(spark, small_dir))
