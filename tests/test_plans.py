"""Physical plans: the reconciliation is one shuffle whatever the number of
feeds, filters reach the Parquet scan, and no plan runs Python per row."""

from __future__ import annotations

import re

import pytest

from vinrecon import jobs
from vinrecon.operators import history
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def _shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` write; to be called without adaptive execution."""
    def written(node) -> int:
        metrics, children = node.metrics(), node.children()
        own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
        return own + sum(written(children.apply(k)) for k in range(children.size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


@pytest.fixture()
def no_aqe(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize("job", [jobs.presence_flags, jobs.exception_report_4, jobs.exception_report_5,
                                 jobs.exception_history])
def test_reconciliation_is_one_shuffle(no_aqe, small_dir, job):
    assert _exchanges(_plan(job(no_aqe, small_dir))) == 1


@pytest.mark.parametrize("name", ["exception_report_5", "listing_latest", "status_by_dealer",
                                  "floorplan_without_dms_detail", "key_spelling_variants",
                                  "approx_source_totals", "feed_profile"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


def test_scan_reads_only_needed_columns(no_aqe, small_dir):
    plan = _plan(jobs.not_marketed(no_aqe, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<vin:string>" for s in schemas)


def test_reports_by_make_read_no_other_attribute(no_aqe, small_dir):
    for job in (jobs.make_distribution, jobs.status_by_make):
        read = {c for s in re.findall(r"ReadSchema: struct<([^>]*)>", _plan(job(no_aqe, small_dir))) for c in s.split(",")}
        assert read == {"vin:string", "make:string", "stock_row_id:bigint", "updated_at:timestamp_ntz"}


def test_spellings_of_vins_are_never_broadcast(spark, small_dir):
    assert "BroadcastExchange" not in _plan(jobs.vin_typo_candidates(spark, small_dir))


def test_few_rows_are_shuffled_to_find_typing_errors(no_aqe):
    """A registered VIN of 17 characters (made up here) is looked up by its six pieces, not by each of its characters."""
    vins = [f"1BVR0VEV0LH{k * k:06}" for k in range(200)]
    frames = {t: no_aqe.createDataFrame([], TABLES[t]) for t in
              ("dms_stock", "web_listings", "gps_units", "oem_allocations", "floorplan_notes", "vehicle_sales")}
    frames["vin_master"] = no_aqe.createDataFrame([(v, None, None) for v in vins], TABLES["vin_master"])
    assert _shuffled_rows(history.vin_typo_candidates(Sources(no_aqe, frames=frames))) == len(vins) * (1 + 1 + 6)


def test_price_filter_pushed_to_listing_scan(no_aqe, small_dir):
    from pyspark.sql import functions as F
    from vinrecon.sources.feeds import read_table
    plan = _plan(read_table(no_aqe, small_dir, "web_listings").where(F.col("list_price") > 0)
                 .select("vin"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(list_price,0", plan)
