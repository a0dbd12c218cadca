"""Silent GPS units on stock vehicles, checked against a direct Python count
on rows built here, with the odd cases: never reported, inactive, repeated
rows, padded keys and vehicles not in stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vinrecon.operators.gaps import stale_tracker_units
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES

AS_OF = dt.datetime(2026, 6, 30, 12, 0)


def _frame(spark, table, rows):
    fields = TABLES[table].fields
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], TABLES[table])


def test_matches_direct_count(spark):
    dms = [{"stock_row_id": i, "dealer_id": 1, "stock_no": f"S{i}", "vin": v, "new_used": "N"}
           for i, v in enumerate(["VIN1", "vin2 ", "VIN3", "VIN4"])]
    units = [
        (1, "VIN1", "ACTIVE", AS_OF - dt.timedelta(days=30)),
        (2, " vin1", "INACTIVE", AS_OF - dt.timedelta(days=90)),
        (3, "VIN2", "LOW_BATTERY", None),
        (3, "VIN2", "LOW_BATTERY", None),
        (4, "VIN3", "ACTIVE", AS_OF - dt.timedelta(days=2)),
        (5, "VIN3", "NO_SIGNAL", AS_OF - dt.timedelta(days=7, hours=1)),
        (6, "VIN9", "ACTIVE", AS_OF - dt.timedelta(days=60)),
        (7, None, "ACTIVE", None),
        (8, "VIN4", "ACTIVE", AS_OF - dt.timedelta(days=6)),
    ]
    gps = [{"unit_row_id": u, "unit_serial": f"G{u}", "vin": v, "unit_state": s, "last_report_at": t}
           for u, v, s, t in units]
    sources = Sources(spark, frames={"dms_stock": _frame(spark, "dms_stock", dms),
                                     "gps_units": _frame(spark, "gps_units", gps)})
    got = {r.unit_row_id: r.days_silent
           for r in stale_tracker_units(sources, AS_OF, 7).collect()}

    stock = {v.strip().upper() for v in ["VIN1", "vin2 ", "VIN3", "VIN4"]}
    want = {}
    for u, v, s, t in units:
        key = v.strip().upper() if v and v.strip() else None
        if key in stock and s != "INACTIVE" and (t is None or t < AS_OF - dt.timedelta(days=7)):
            want[u] = None if t is None else (AS_OF.date() - t.date()).days
    assert got == want


def test_runs_on_feeds(spark, small_dir):
    from vinrecon import jobs
    result = jobs.stale_tracker_units(spark, small_dir)
    assert result.where(F.col("unit_state") == "INACTIVE").count() == 0
    assert result.count() == result.select("unit_row_id").distinct().count()
