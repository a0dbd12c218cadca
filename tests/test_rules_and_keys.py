"""Key cleaning, first-match status rules, custom profiles, approximate
totals and declared-schema reads, on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from vinrecon import jobs
from vinrecon.functions.keys import clean_key
from vinrecon.operators import reconcile as rec
from vinrecon.profiles import FIVE_SOURCE, FOUR_SOURCE, Profile, Rule
from vinrecon.sources.feeds import SchemaMismatch, Sources, read_table
from vinrecon.sources.schemas import TABLES


def test_clean_key_trims_pads_and_upper_cases(spark):
    raw = ["abc", " ABC ", "\tabc\r\n", "", "   ", "\t\r\n", None, "a b", "1hgcm82633a00435"]
    df = spark.createDataFrame([(v,) for v in raw], "vin string")
    got = [r.k for r in df.select(clean_key("vin").alias("k")).collect()]
    assert got == ["ABC", "ABC", "ABC", None, None, None, None, "A B", "1HGCM82633A00435"]


def _brute_status(flags: dict, rules) -> tuple[str, int]:
    env = {k: v for k, v in flags.items()}
    for rule in rules:
        if rule.condition is None:
            return rule.status, rule.priority
        cond = rule.condition.replace(" AND ", " and ").replace(" = ", " == ")
        if eval(cond, {}, env):
            return rule.status, rule.priority
    raise AssertionError("no catch-all")


@pytest.mark.parametrize("profile", [FOUR_SOURCE, FIVE_SOURCE])
def test_rules_match_brute_force_on_every_flag_combination(spark, profile):
    cols = profile.flag_columns
    combos = list(itertools.product([0, 1], repeat=len(cols)))
    df = spark.createDataFrame(combos, ", ".join(f"{c} int" for c in cols))
    got = {tuple(r[c] for c in cols): (r.status, r.priority)
           for r in rec.apply_rules(df, profile.rules).collect()}
    for combo in combos:
        assert got[combo] == _brute_status(dict(zip(cols, combo)), profile.rules)


def _table(spark, name, rows):
    schema = TABLES[name]
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_reconcile_small_feeds_with_dirty_keys(spark):
    # Made-up rows: one vehicle spelled three ways, a repeated row, a blank key.
    dms = _table(spark, "dms_stock", [
        {"stock_row_id": 1, "dealer_id": 1, "stock_no": "S1", "vin": " vin1 ", "make": "Old",
         "updated_at": None, "new_used": "N"},
        {"stock_row_id": 2, "dealer_id": 2, "stock_no": "S2", "vin": "VIN1", "make": "New",
         "updated_at": dt.datetime(2026, 1, 2), "new_used": "N"},
        {"stock_row_id": 2, "dealer_id": 2, "stock_no": "S2", "vin": "VIN1", "make": "New",
         "updated_at": dt.datetime(2026, 1, 2), "new_used": "N"},
        {"stock_row_id": 3, "dealer_id": 1, "stock_no": "S3", "vin": "  ", "new_used": "U"},
    ])
    listing = _table(spark, "web_listings", [
        {"listing_row_id": 10, "listing_id": 1, "vin": "vin2\t", "dealer_id": 1, "channel": "web"},
    ])
    gps = _table(spark, "gps_units", [
        {"unit_row_id": 20, "unit_serial": "G", "vin": "VIN1\r\n", "unit_state": "INACTIVE"},
    ])
    oem = _table(spark, "oem_allocations", [
        {"allocation_id": 30, "order_no": "O", "dealer_code": "d0001 ", "vin": "vin3",
         "make": "M", "model": "X", "model_year": 2026, "alloc_status": "CANCELLED"},
    ])
    notes = _table(spark, "floorplan_notes", [
        {"note_id": 40, "lender": "L", "dealer_id": 1, "vin": "VIN3", "principal": None},
    ])
    master = _table(spark, "vin_master", [{"vin": "VIN4", "source_system": "import"}])
    sources = Sources(spark, frames={"dms_stock": dms, "web_listings": listing, "gps_units": gps,
                                     "oem_allocations": oem, "floorplan_notes": notes,
                                     "vin_master": master})
    report = {r.vin: r for r in rec.exception_report(sources, FIVE_SOURCE).collect()}
    assert set(report) == {"VIN1", "VIN2", "VIN3", "VIN4"}
    assert report["VIN1"].make == "New" and report["VIN1"].status == "not_listed"
    assert report["VIN2"].status == "ghost_listing"
    assert report["VIN3"].status == "financed_not_in_dms"
    assert report["VIN4"].status == "review" and report["VIN4"].dms_flag == 0
    four = {r.vin: r.status for r in rec.exception_report(sources, FOUR_SOURCE).collect()}
    assert four["VIN3"] == "allocated_not_in_dms"


def test_custom_profile_uses_only_its_feeds(spark, small_dir):
    custom = jobs.exception_report_custom(spark, small_dir)
    assert "tracker_flag" not in custom.columns and "financed_not_listed_value" in custom.columns
    keys = jobs.key_universe(spark, small_dir)
    flags = jobs.presence_flags(spark, small_dir).where("dms_flag + listing_flag + floorplan_flag > 0")
    assert custom.count() == flags.count() <= keys.count()
    profile = Profile("two", ("dms", "oem"), (Rule("allocated", 1, "dms_flag = 0 AND oem_flag = 1"),
                                              Rule("other", 2, None)), use_universe=False)
    two = jobs.exception_report_custom(spark, small_dir, profile)
    assert two.where("status = 'allocated'").count() == jobs.oem_not_received(spark, small_dir).count()
    with pytest.raises(ValueError):
        Profile("bad", ("dms", "fax"), (Rule("x", 1, None),))


def test_approx_totals_within_five_percent(spark, small_dir):
    approx = jobs.approx_source_totals(spark, small_dir).first().asDict()
    exact = jobs.source_totals_5(spark, small_dir).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * max(v, 1), k


def test_declared_schema_rejects_missing_or_retyped_columns(spark, small_dir, tmp_path):
    good = read_table(spark, small_dir, "gps_units")
    missing = tmp_path / "missing"
    good.drop("unit_serial").write.parquet(str(missing / "gps_units.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(missing), "gps_units")
    retyped = tmp_path / "retyped"
    good.withColumn("battery_pct", F.col("battery_pct").cast("string")).write.parquet(
        str(retyped / "gps_units.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(retyped), "gps_units")
