"""Price, transfer and master-gap jobs on hand-made rows with repeats, late updates and dirty keys."""

from __future__ import annotations

import datetime as dt
import random
import threading

from pyspark.sql import functions as F

from vinrecon import jobs
from vinrecon.operators import history
from vinrecon.plans import storage
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES


def _table(spark, name, rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_price_changes(spark):
    from decimal import Decimal as D
    row = lambda k, vin, price, at: {"listing_row_id": k, "vin": vin, "list_price": D(price), "updated_at": at}
    rows = [row(3, "a", 90, _at(2)), row(1, " A", 100, _at(1)), row(2, "A\t", 90, _at(1, 5)), row(2, "A", 90, _at(1, 5)),
            row(4, "A", 100, _at(3)), row(5, "A", 0, _at(4)), row(6, "A", 70, None), row(7, " ", 5, _at(1)), row(8, "B", 7, _at(9))]
    got = history.price_change_history(Sources(spark, frames={"web_listings": _table(spark, "web_listings", rows)}))
    assert {tuple(r) for r in got.collect()} == {("A", 2, D(100), _at(1), D(100), _at(3)), ("B", 0, D(7), _at(9), D(7), _at(9))}


def test_transfers(spark):
    row = lambda k, vin, dealer, at: {"stock_row_id": k, "vin": vin, "dealer_id": dealer, "updated_at": at}
    rows = [row(2, "a", 8, _at(5)), row(1, "A ", 7, None), row(2, "a", 8, _at(5)), row(3, "B", 7, _at(1)), row(4, "b", 7, _at(2))]
    got = history.transfer_history(Sources(spark, frames={"dms_stock": _table(spark, "dms_stock", rows)}))
    assert sorted((r.vin, r.step, r.stock_row_id) for r in got.collect()) == [("A", 1, 1), ("A", 2, 2)]


def test_master_gaps_follow_presence_flags(spark, odd_dir):
    gaps = jobs.vin_master_gaps(spark, odd_dir)
    flags = jobs.presence_flags(spark, odd_dir)
    want = flags.where("mask = 0").select("vin")
    got = gaps.where("gap = 'not_in_feeds'").select("vin")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert gaps.where(F.size("feeds") == 0).count() == want.count()


def test_store_buckets_and_views(spark, small_dir):
    aging = {r.age_bucket: r.vehicle_count for r in jobs.aging_distribution(spark, small_dir).collect()}
    stores = jobs.dealer_aging_by_store(spark, small_dir).groupBy("age_bucket").agg(F.sum("vehicle_count").alias("n"))
    assert all(0 < r.n <= aging[r.age_bucket] for r in stores.collect())
    views = {r.view_name: r for r in jobs.report_views(spark, small_dir).collect()}
    assert len(views) == 8
    assert len({views[v].vehicle_count for v in ("exception_report", "exception_summary", "combination_matrix")}) == 1
    assert views["oem_not_received"].row_count == views["critical_exceptions"].row_count
    assert spark.sql("SELECT * FROM not_marketed").count() == views["not_marketed"].row_count


def test_readers_never_miss_a_replaced_file(spark, tmp_path):
    target, stop, bad = str(tmp_path / "pointer"), threading.Event(), []
    storage.write_text_file(spark, target, "v0")

    def read():
        while not stop.is_set():
            try:
                with open(target) as file:
                    bad.extend(x for x in [file.read()] if not x.startswith("v"))
            except FileNotFoundError as gone:
                bad.append(gone)

    reader = threading.Thread(target=read)
    reader.start()
    for k in range(200):
        storage.write_text_file(spark, target, f"v{k}")
    stop.set()
    reader.join()
    assert not bad


def test_status_runs(spark):
    """Two systems on one day make one change; a status that stays is one run; repeats change nothing."""
    rows = {"dms_stock": [{"vin": "a ", "received_on": dt.date(2026, 3, 5)}] * 2,
            "web_listings": [{"vin": "A", "ingested_at": _at(3, 9)}, {"vin": "a", "ingested_at": _at(7)}],
            "gps_units": [{"vin": "A", "installed_at": _at(5, 23)}, {"vin": "\t", "installed_at": _at(1)}],
            "oem_allocations": [], "floorplan_notes": [{"vin": "A", "funded_at": _at(9)}],
            "vin_master": [{"vin": "A", "first_seen_at": _at(1)}, {"vin": "B", "first_seen_at": _at(2)}]}
    got = history.exception_history(Sources(spark, frames={t: _table(spark, t, r) for t, r in rows.items()}))
    day = lambda d: dt.date(2026, 3, d)
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == [
        ("A", "review", 4, day(1), day(3)), ("A", "ghost_listing", 2, day(3), day(5)),
        ("A", "aligned", 4, day(5), None), ("B", "review", 4, day(2), None)]


def test_open_runs_are_the_report(spark, odd_dir):
    current = jobs.exception_history(spark, odd_dir).where("valid_to IS NULL").select("vin", "status", "priority")
    report = jobs.exception_report_5(spark, odd_dir).select("vin", "status", "priority")
    assert current.exceptAll(report).count() == report.exceptAll(current).count() == 0


def test_typing_errors(spark):
    rows = {t: [] for t in ("web_listings", "oem_allocations", "floorplan_notes")}
    rows |= {"dms_stock": [{"vin": v} for v in ("abxd", "ABXD ", "BACD", "ABCD", "ABC", "DCBA", "Z", None)],
             "gps_units": [{"vin": "ABXD"}], "vehicle_sales": [{"vin": "ABDC"}, {"vin": "AACE"}],
             "vin_master": [{"vin": v} for v in ("ABCD", "ABYD", "Q", "AACD")]}
    got = history.vin_typo_candidates(Sources(spark, frames={t: _table(spark, t, r) for t, r in rows.items()}))
    assert sorted((r.vin, r.candidate_vin, r.error, r.position, *r.systems) for r in got.collect()) == [
        ("AACE", "AACD", "replaced", 4, "sales"), ("ABDC", "ABCD", "swapped", 3, "sales"),
        ("ABXD", "ABCD", "replaced", 3, "dms", "tracker"), ("ABXD", "ABYD", "replaced", 3, "dms", "tracker"),
        ("BACD", "AACD", "replaced", 1, "dms"), ("BACD", "ABCD", "swapped", 1, "dms"), ("Z", "Q", "replaced", 1, "dms")]


def test_typing_errors_anywhere_in_short_and_long_vins(spark):
    """Made-up VINs of one to eight characters, some repeated or not ASCII, against a comparison of all pairs."""
    made = random.Random(5)
    vins = ["".join(made.choices("ABÉ", k=made.randint(1, 8))) for _ in range(400)]
    known, reported = set(vins[:150]), set(vins[150:])

    def error(a, b):
        places = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
        if len(places) == 1:
            return "replaced", places[0] + 1
        if len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]:
            return "swapped", places[0] + 1

    rows = {t: [] for t in ("web_listings", "oem_allocations", "floorplan_notes", "gps_units", "vehicle_sales")}
    rows |= {"dms_stock": [{"vin": v} for v in [*vins[150:], None, " "]], "vin_master": [{"vin": v} for v in [*vins[:150], "ab ", "AB"]]}
    known.add("AB")
    got = history.vin_typo_candidates(Sources(spark, frames={t: _table(spark, t, r) for t, r in rows.items()}))
    assert sorted((r.vin, r.candidate_vin, r.error, r.position) for r in got.collect()) == sorted(
        (a, b, *error(a, b)) for a in reported - known for b in known if error(a, b))
