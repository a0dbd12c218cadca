"""Tables of several files: each file must hold the declared columns, whichever comes first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinrecon.plans.report_store import read_report
from vinrecon.profiles import FIVE_SOURCE
from vinrecon.sources.feeds import SchemaMismatch, read_table
from vinrecon.streaming.jobs import read_feed_stream
from vinrecon import jobs


@pytest.mark.parametrize("bad_first", [True, False])
@pytest.mark.parametrize("fault", ["missing", "retyped"])
def test_a_faulty_part_file_is_refused(spark, small_dir, tmp_path, fault, bad_first):
    good = spark.read.parquet(f"{small_dir}/gps_units.parquet").coalesce(1)
    bad = good.drop("vin") if fault == "missing" else good.withColumn("vin", F.lit(1))
    table = str(tmp_path / "gps_units.parquet")
    for part in (bad, good) if bad_first else (good, bad):
        part.write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "gps_units")
    with pytest.raises(SchemaMismatch):
        read_feed_stream(spark, str(tmp_path), "gps_units")


def test_sound_part_files_are_read_whole(spark, small_dir, tmp_path):
    for table in ("web_listings", "floorplan_notes", "dms_stock"):
        whole = spark.read.parquet(f"{small_dir}/{table}.parquet")
        whole.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
        assert read_table(spark, str(tmp_path), table).count() == whole.count()


def test_report_is_read_from_a_plain_folder_or_a_named_table(spark, small_dir, tmp_path):
    report = jobs.exception_report_5(spark, small_dir)
    folder = str(tmp_path / "plain")
    report.repartition(2).write.parquet(folder)
    feeds = list(FIVE_SOURCE.feeds)
    assert read_report(spark, folder, feeds).exceptAll(report).count() == 0
    spark.read.parquet(folder).createOrReplaceTempView("kept_report")
    assert jobs.report_scan(spark, small_dir, location="kept_report").count() == report.count()
    spark.table("kept_report").drop("status").createOrReplaceTempView("kept_report")
    with pytest.raises(SchemaMismatch):
        read_report(spark, "kept_report", feeds)
