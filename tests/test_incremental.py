"""The incrementally kept report: repeated deliveries, several refreshes, and what is shuffled."""

from __future__ import annotations

import datetime as dt

import pytest

from vinrecon import jobs
from vinrecon.operators.history import split_at
from vinrecon.operators.reconcile import feed_names, vehicle_states
from vinrecon.plans import incremental
from vinrecon.profiles import FIVE_SOURCE, FOUR_SOURCE
from vinrecon.sources.feeds import Sources


@pytest.mark.parametrize("profile", [FOUR_SOURCE, FIVE_SOURCE])
def test_deliveries_in_any_order_and_number(spark, odd_dir, tmp_path, profile):
    place, sources = str(tmp_path / "states"), Sources(spark, odd_dir)
    first, rest = split_at(sources, profile, dt.date(2026, 3, 1))
    second, third = split_at(rest, profile, dt.date(2026, 6, 1))
    incremental.start(third, profile, place, buckets=4)
    for delivery in (first, second, first):
        incremental.refresh(delivery, profile, place, buckets=4)
    kept = incremental.current_report(spark, profile, place, buckets=4)
    whole = (jobs.exception_report_4 if profile is FOUR_SOURCE else jobs.exception_report_5)(spark, odd_dir)
    assert kept.columns == whole.columns and kept.count() == whole.count()
    assert kept.exceptAll(whole).isEmpty()


def test_a_refresh_without_rows_and_another_number_of_buckets(spark, small_dir, tmp_path):
    place, sources = str(tmp_path / "states"), Sources(spark, small_dir)
    nothing, everything = split_at(sources, FIVE_SOURCE, dt.date(1990, 1, 1))
    incremental.start(everything, FIVE_SOURCE, place, buckets=4)
    before = incremental.current_report(spark, FIVE_SOURCE, place, buckets=4)
    incremental.refresh(nothing, FIVE_SOURCE, place, buckets=4)
    assert before.exceptAll(incremental.current_report(spark, FIVE_SOURCE, place, buckets=4)).isEmpty()
    with pytest.raises(FileNotFoundError):
        incremental.stored_states(spark, place, buckets=8)


@pytest.mark.parametrize("partitions", [2, 100])
def test_stored_vehicles_are_not_shuffled(spark, small_dir, tmp_path, partitions):
    place, sources = str(tmp_path / "states"), Sources(spark, small_dir)
    earlier, later = split_at(sources, FIVE_SOURCE, dt.date(2026, 6, 1))
    incremental.start(earlier, FIVE_SOURCE, place, buckets=16)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        new = vehicle_states(later, feed_names(FIVE_SOURCE)).repartition(16, "vin")
        merged = incremental.merged(incremental.stored_states(spark, place, buckets=16), new)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored_side = plan[plan.index("FullOuter"):plan.index("vehicle_states_")]
    assert "Exchange" not in stored_side and plan.count("Exchange hashpartitioning") == 2
