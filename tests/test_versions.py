"""Report versions: what may expire, what readers still see, and what two versions tell apart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vinrecon import jobs
from vinrecon.plans import report_store
from vinrecon.profiles import FIVE_SOURCE
from vinrecon.sources import feeds


def test_outdated_versions_spare_the_current_one_and_its_readers(spark, small_dir, tmp_path):
    report, place = jobs.exception_report_5(spark, small_dir), str(tmp_path / "report")
    names = [report_store.write_report(spark, report.limit(n), place) for n in (1, 2, 3)]
    reader = report_store.read_report(spark, f"{place}/{names[0]}", list(FIVE_SOURCE.feeds))
    report_store.write_report(spark, report.limit(4), place, commit=False)
    folders = [f"{place}/{n}" for n in names]
    assert report_store.outdated_versions(spark, place, keep=1) == [folders[1], folders[0]]
    assert report_store.outdated_versions(spark, place, keep=2) == [folders[0]]
    assert report_store.outdated_versions(spark, place, keep=9) == []
    assert reader.count() == 1
    assert report_store.read_report(spark, place, list(FIVE_SOURCE.feeds)).count() == 3
    with pytest.raises(ValueError):
        report_store.outdated_versions(spark, place, keep=0)


def test_both_compared_versions_stay_readable(spark, small_dir, tmp_path):
    place = str(tmp_path / "versions")
    day = dt.date(2026, 5, 1)
    changes = jobs.report_changes(spark, small_dir, since=day, location=place)
    added = changes.where("change = 'added'").count()
    before = report_store.outdated_versions(spark, place, keep=1)
    assert len(before) == 1
    now = report_store.read_report(spark, place, list(FIVE_SOURCE.feeds)).count()
    assert spark.read.parquet(before[0]).count() + added == now
    assert changes.where("change <> 'changed' AND size(changed_columns) > 0").isEmpty()


def test_publishing_leaves_no_staging_folder(spark, small_dir, tmp_path):
    jobs.snapshot_publish(spark, small_dir, dt.datetime(2026, 7, 1), location=str(tmp_path))
    assert os.listdir(tmp_path / "_staging") == []


def test_only_new_part_files_are_opened(spark, small_dir, tmp_path, monkeypatch):
    """Files checked before are known again in a later read; a new faulty one is still refused."""
    good = spark.read.parquet(f"{small_dir}/gps_units.parquet").coalesce(1)
    table = str(tmp_path / "gps_units.parquet")
    good.write.parquet(table)
    opened = []
    frame = type(good)
    monkeypatch.setattr(frame, "mapInArrow", _counting(frame.mapInArrow, opened))
    for _ in range(3):
        assert feeds.read_table(spark, str(tmp_path), "gps_units").count() == good.count()
    assert opened == [1]
    good.withColumn("vin", F.lit(1)).write.mode("append").parquet(table)
    for _ in range(2):
        with pytest.raises(feeds.SchemaMismatch):
            feeds.read_table(spark, str(tmp_path), "gps_units")
    assert opened in ([1, 1], [1])  # the second if Spark itself took the faulty file's schema


def _counting(original, opened):
    def count_rows(self, *args, **more):
        opened.append(self.count())
        return original(self, *args, **more)
    return count_rows
