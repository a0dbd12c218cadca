"""Published dashboard figures rebuilt from the published flag matrix, and
properties of the reconciliation on random feeds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.operators import metrics
from vinrecon.operators import reconcile as rec
from vinrecon.profiles import FIVE_SOURCE, FOUR_SOURCE, NO_TRACKING, NOT_MARKETED, OEM_RISK
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES

# Published flag matrix: (dms, listing, tracker, oem) -> number of vehicles.
MATRIX = {
    (0, 0, 1, 0): 15906, (1, 1, 1, 0): 10528, (1, 1, 0, 0): 4580, (1, 0, 0, 0): 4389,
    (0, 1, 1, 0): 1688, (0, 1, 0, 0): 1595, (1, 0, 1, 0): 835, (1, 1, 1, 1): 597,
    (1, 1, 0, 1): 356, (0, 0, 0, 1): 257, (0, 0, 0, 0): 255, (0, 1, 1, 1): 63,
    (0, 1, 0, 1): 61, (1, 0, 1, 1): 27, (0, 0, 1, 1): 16, (1, 0, 0, 1): 9,
}
FEED_TABLES = ("dms_stock", "web_listings", "gps_units", "oem_allocations")


def _as_table(keys: DataFrame, table: str) -> DataFrame:
    """Rows of ``table``'s declared schema carrying ``keys.vin``; other columns null."""
    return keys.select(*[F.col("vin") if f.name == "vin" else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in TABLES[table].fields])


def _golden_sources(spark) -> Sources:
    start, cells = 0, []
    for flags, n in MATRIX.items():
        cells.append(spark.range(start, start + n).select(
            F.format_string("G%016d", "id").alias("vin"),
            *[F.lit(v).alias(f"f{i}") for i, v in enumerate(flags)]))
        start += n
    keys = cells[0]
    for c in cells[1:]:
        keys = keys.unionByName(c)
    frames = {t: _as_table(keys.where(F.col(f"f{i}") == 1), t) for i, t in enumerate(FEED_TABLES)}
    frames["vin_master"] = _as_table(keys, "vin_master")
    return Sources(spark, frames=frames)


def test_published_figures(spark):
    report = rec.exception_report(_golden_sources(spark), FOUR_SOURCE).cache()
    summary = [(r.status, r.vehicle_count, r.percentage)
               for r in metrics.exception_summary(report).orderBy("position").collect()]
    assert summary == [("allocated_not_in_dms", 397, 0.96), ("not_listed", 5260, 12.78),
                       ("ghost_listing", 3283, 7.98), ("not_tracked", 4936, 11.99),
                       ("review", 16161, 39.26), ("aligned", 11125, 27.03)]
    totals = metrics.source_totals(report, FOUR_SOURCE.flag_columns).first()
    assert tuple(totals) == (41162, 21321, 19468, 29660, 1386)
    kpis = metrics.headline_kpis(report, 4).first()
    assert tuple(kpis) == (41162, 4, 11125, 27.03, 397)
    top = metrics.top_combinations(report, FOUR_SOURCE.flag_columns, 15).orderBy("position").collect()
    assert [tuple(r)[1:5] for r in top] == list(MATRIX)[:15]
    assert tuple(metrics.exposure(report, NOT_MARKETED).first()) == (5260, 184100000)
    assert tuple(metrics.exposure(report, NO_TRACKING).first()) == (9334, 420030000)
    assert tuple(metrics.exposure(report, OEM_RISK).first()) == (397, 15880000)
    assert metrics.carrying_cost(report).first().monthly_cost == 2761500.0
    report.unpersist()


# Random feeds: each row is (feed index, key number, spelling variant).
_rows = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 12), st.integers(0, 3)), max_size=40)
_SPELL = ("{}", " {} ", "\t{}\n", "{}")


def _random_sources(spark, rows, master) -> Sources:
    tables = ("dms_stock", "web_listings", "gps_units", "oem_allocations", "floorplan_notes")
    frames = {}
    for i, t in enumerate(tables):
        vins = [(_SPELL[s].format(f"vin{k:02d}" if s == 3 else f"VIN{k:02d}"),)
                for f, k, s in rows if f == i]
        frames[t] = _as_table(spark.createDataFrame(vins, "vin string"), t)
    frames["vin_master"] = _as_table(
        spark.createDataFrame([(f"VIN{k:02d}",) for k in master], "vin string"), "vin_master")
    return Sources(spark, frames=frames)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_rows, master=st.lists(st.integers(0, 15), max_size=5))
def test_reconciliation_properties(spark, rows, master):
    sources = _random_sources(spark, rows, master)
    report = rec.exception_report(sources, FIVE_SOURCE).collect()
    expected_keys = {f"VIN{k:02d}" for _, k, _ in rows} | {f"VIN{k:02d}" for k in master}
    assert sorted(r.vin for r in report) == sorted(expected_keys)
    feeds = ("dms", "listing", "tracker", "oem", "floorplan")
    for r in report:
        for i, name in enumerate(feeds):
            want = int(any(f == i and f"VIN{k:02d}" == r.vin for f, k, _ in rows))
            assert r[f"{name}_flag"] == want
    # Repeating and reordering rows changes nothing.
    again = rec.exception_report(_random_sources(spark, list(reversed(rows + rows)), master),
                                 FIVE_SOURCE).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))
