"""A caller's own profile decides the rules, unit values, limits and sections."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import functions as F

from vinrecon import jobs
from vinrecon.plans import snapshot

AS_OF = dt.datetime(2026, 7, 1)


def test_unit_values_reach_the_report(spark, small_dir):
    one = jobs.FINANCED_STOCK
    dearer = replace(one, exposures=(replace(one.exposures[0], unit_value=70000),))
    first, second = (jobs.exception_report_custom(spark, small_dir, p).agg(F.sum("financed_not_listed_value")).first()[0]
                     for p in (one, dearer))
    assert first > 0 and second == 2 * first


def test_refresh_keeps_the_profiles_sections_and_limits(spark, small_dir, tmp_path):
    profile = replace(jobs.FINANCED_STOCK, top_combinations=2, critical_sample=3)
    locations = {f"{name}_location": str(tmp_path / name) for name in ("publish", "report", "quarantine")}
    totals = jobs.refresh_custom(spark, small_dir, profile, AS_OF, **locations).first()
    document = json.loads(snapshot.read_document(
        spark, f"{locations['publish_location']}/{snapshot.DOCUMENT_NAME}").first().json)
    assert len(document["combination_matrix"]) == 2 and len(document["critical_vins"]) == 3
    assert document["financed_not_listed"]["value"] == 35000 * document["financed_not_listed"]["count"]
    assert document["summary"]["total_vins"] == totals.total_vins
    assert document["sources"] == ["dms", "listing", "floorplan"]
