"""Prices, financing and whereabouts on hand-made rows: ties, repeats, gaps and odd values."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal as D

import pytest

from vinrecon.functions.medians import group_medians
from vinrecon.operators import financing, positions, pricing
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES


def _sources(spark, **rows):
    def table(name):
        schema = TABLES[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])], schema)
    return Sources(spark, frames={name: table(name) for name in TABLES})


def _at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


@pytest.mark.parametrize("width", [0.5, 10, 1000])
def test_medians_of_any_range_width(spark, width):
    groups = {"a": [3.0], "b": [5.0, -2.0, 5.0, 40.25], "c": [7.0] * 5 + [0.5], "d": [1.0, 2.0, 900.0, 901.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    got = group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", width)
    assert {r.g: r.median for r in got.collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_price_in_force_at_the_sale(spark):
    listing = lambda k, vin, price, at: {"listing_row_id": k, "vin": vin, "list_price": D(price), "updated_at": at}
    sale = lambda k, vin, at, price=None, **more: {"sale_id": k, "vin": vin, "sold_at": at, "sale_price": price, "dealer_id": 1, **more}
    sources = _sources(
        spark,
        web_listings=[listing(1, "a", 100, _at(1, 9)), listing(3, "A ", 80, _at(2, 9, 30)), listing(2, "A", 90, _at(2, 9, 30)),
                      listing(4, "A", 0, _at(3)), listing(5, "A", 70, _at(5)), listing(6, "A", 60, None)] * 2,
        vehicle_sales=[sale(1, "A", _at(1, 8)), sale(2, "A", _at(2, 9, 29), D(120)), sale(3, "a", _at(2, 9, 30), D(75)),
                       sale(3, "a", _at(2, 9, 30), D(75)), sale(4, "A", _at(4), None), sale(5, "A", _at(9), D(1), unwound_at=_at(9)),
                       sale(6, None, _at(9)), sale(7, "B", _at(9), D(5))])
    got = {r.sale_id: (r.asking_price, r.asked_at, r.discount) for r in pricing.price_at_sale(sources).collect()}
    assert got == {1: (None, None, None), 2: (D(100), _at(1, 9), D(-20)), 3: (D(80), _at(2, 9, 30), D(5)),
                   4: (D(80), _at(2, 9, 30), None), 7: (None, None, None)}


def test_double_financing_periods(spark):
    note = lambda k, vin, lender, a, b, money=10: {"note_id": k, "vin": vin, "lender": lender, "principal": D(money),
                                                   "funded_at": _at(a), "paid_off_at": b and _at(b)}
    sources = _sources(spark, floorplan_notes=[
        note(1, "a", "x", 1, 10), note(2, "A", "y", 5, 8), note(3, "A", "x", 7, 12), note(4, "A", "z", 8, None),  # y to z: unbroken
        note(5, "A", "y", 20, None),                                                                             # and again
        note(6, "B", "x", 1, 5), note(7, "B", "y", 5, 9),                                                        # one after the other
        note(8, "C", "x", 1, 9), note(9, "C", "x", 2, 9), note(10, "C", "y", 4, 4),                              # one lender, one empty
        note(11, None, "x", 1, None), note(12, None, "y", 1, None), note(1, "a", "x", 1, 10)],
        floorplan_payoffs=[{"payoff_id": 1, "note_id": 5, "paid_at": _at(25)}, {"payoff_id": 2, "note_id": 5, "paid_at": _at(24)}])
    got = sorted(map(tuple, financing.double_financing(sources).collect()), key=lambda r: r[1])
    assert got == [("A", _at(5), _at(12), ["x", "y", "z"], D(30)), ("A", _at(20), _at(24), ["y", "z"], D(20))]


def test_estimates_ignore_a_vehicles_own_price(spark):
    """Changing one asking price moves every estimate but that vehicle's own."""
    def estimates(own_price):
        rows = [(f"v{k}", 1, True, D(own_price if k == 0 else 200 + k), "M", "T", 2020, "U", D(100) if k % 3 else None)
                for k in range(40)] + [("odd", 1, False, None, None, None, None, None, None)]
        stock = spark.createDataFrame(rows, "vin string, dealer_id long, listed boolean, list_price decimal(18,2), make string, "
                                            "model string, model_year int, new_used string, unit_cost decimal(18,2)")
        return {r.vin: r.estimated_price for r in pricing.stock_value_estimate(stock).collect()}
    one, other = estimates(200), estimates(5000)
    assert one["v0"] == pytest.approx(other["v0"]) and one["v3"] != pytest.approx(other["v3"])
    assert all(v > 0 for v in one.values()) and len(one) == 41


def test_no_estimate_without_other_prices(spark):
    sources = _sources(spark, dms_stock=[{"vin": "A", "unit_cost": D(5)}, {"vin": "B"}],
                       web_listings=[{"vin": "a", "list_price": D(9), "updated_at": _at(1)}])
    got = {r.vin: r.estimated_price for r in pricing.stock_value_estimate(pricing.priced_stock(sources)).collect()}
    assert got["A"] is None and got["B"] == pytest.approx(9)


def test_distance_between_points(spark):
    """A quarter of the equator, and the same point twice."""
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (45.0, 7.0, 45.0, 7.0)], "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(positions.distance_km(*[rows[c] for c in "abcd"])).collect()]
    assert got == pytest.approx([10007.543, 0], abs=0.001)
