"""Where stock vehicles are, by their GPS units, and how far that is from their store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinrecon.functions.medians import group_medians
from vinrecon.operators.latest import keyed_rows, latest_dealer
from vinrecon.sources.feeds import Sources

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the surface of a sphere between two points given in degrees."""
    north, east = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    half_chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def stock_positions(sources: Sources) -> DataFrame:
    """Stock vehicles with a known position: that of the working unit that reported last."""
    units = (keyed_rows(sources, "tracker")
             .where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT unit_state <=> 'INACTIVE'")
             .groupBy("vin").agg(F.max(F.struct("last_report_at", "unit_row_id", "latitude", "longitude")).alias("unit")))
    return latest_dealer(sources).join(units, "vin").select("vin", "dealer_id", "unit.unit_row_id", "unit.latitude", "unit.longitude")


def units_far_from_store(positions: DataFrame, more_than_km: float = 50) -> DataFrame:
    """Vehicles over ``more_than_km`` from their store's site, and the store they are nearest to.

    ``positions`` is :func:`stock_positions`, stored, as it is read three times.
    A store's site is the median latitude and longitude of its vehicles. The
    sites, one per store of the group, are handed to every vehicle as one list.
    """
    sites = (group_medians(positions, ["dealer_id"], "latitude", 0.001, "site_latitude")
             .join(group_medians(positions, ["dealer_id"], "longitude", 0.001, "site_longitude"), "dealer_id"))
    here = F.col("latitude"), F.col("longitude")
    far = (positions.join(sites, "dealer_id")
           .withColumn("distance_km", distance_km(*here, F.col("site_latitude"), F.col("site_longitude")))
           .where(F.col("distance_km") > more_than_km))
    all_sites = sites.agg(F.collect_list(F.struct("dealer_id", "site_latitude", "site_longitude")).alias("sites"))
    nearest = F.array_min(F.transform("sites", lambda s: F.struct(
        distance_km(*here, s["site_latitude"], s["site_longitude"]).alias("km"), s["dealer_id"].alias("dealer_id"))))
    return far.join(all_sites, how="cross").select(
        "vin", "dealer_id", "unit_row_id", "latitude", "longitude", "distance_km",
        nearest["dealer_id"].alias("nearest_dealer_id"))
