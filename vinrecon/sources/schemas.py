"""Declared schemas of the raw feeds, the dealer dimension and the stored report.

Feeds are read with these schemas, never with inference, so that a renamed or
retyped column in an upstream export fails the run instead of turning into a
column of nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEALERS = _schema(
    ("dealer_id", _L), ("dealer_code", _S), ("dealer_name", _S), ("franchise", _S),
    ("city", _S), ("state", _S), ("opened_on", _DATE),
)

DMS_STOCK = _schema(
    ("stock_row_id", _L), ("dealer_id", _L), ("stock_no", _S), ("vin", _S), ("make", _S),
    ("model", _S), ("trim_level", _S), ("model_year", _I), ("new_used", _S), ("odometer", _I),
    ("unit_cost", MONEY), ("received_on", _DATE), ("updated_at", _TS), ("exported_at", _TS),
)

WEB_LISTINGS = _schema(
    ("listing_row_id", _L), ("listing_id", _L), ("vin", _S), ("dealer_id", _L),
    ("list_price", MONEY), ("age_days", _I), ("updated_at", _TS), ("ingested_at", _TS),
    ("channel", _S), ("photo_count", _I), ("headline", _S), ("description", _S),
    ("features", T.ArrayType(_S, True)),
)

GPS_UNITS = _schema(
    ("unit_row_id", _L), ("unit_serial", _S), ("vin", _S), ("dealer_id", _L),
    ("installed_at", _TS), ("last_report_at", _TS), ("battery_pct", _I), ("latitude", _D),
    ("longitude", _D), ("unit_state", _S), ("exported_at", _TS),
)

OEM_ALLOCATIONS = _schema(
    ("allocation_id", _L), ("order_no", _S), ("dealer_code", _S), ("vin", _S), ("make", _S),
    ("model", _S), ("model_year", _I), ("msrp", MONEY), ("allocated_at", _TS), ("eta", _DATE),
    ("alloc_status", _S),
)

FLOORPLAN_NOTES = _schema(
    ("note_id", _L), ("lender", _S), ("dealer_id", _L), ("vin", _S), ("principal", MONEY),
    ("funded_at", _TS), ("paid_off_at", _TS), ("as_of", _TS),
)

VIN_MASTER = _schema(("vin", _S), ("first_seen_at", _TS), ("source_system", _S))

OEM_CANCELLATIONS = _schema(
    ("notice_id", _L), ("order_no", _S), ("dealer_code", _S), ("vin", _S), ("cancelled_at", _TS), ("reason", _S),
)

FLOORPLAN_PAYOFFS = _schema(("payoff_id", _L), ("note_id", _L), ("amount", MONEY), ("paid_at", _TS))

VEHICLE_SALES = _schema(
    ("sale_id", _L), ("dealer_id", _L), ("vin", _S), ("sale_type", _S), ("sale_price", MONEY),
    ("sold_at", _TS), ("unwound_at", _TS),
)

#: Table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "dealers": DEALERS,
    "dms_stock": DMS_STOCK,
    "web_listings": WEB_LISTINGS,
    "gps_units": GPS_UNITS,
    "oem_allocations": OEM_ALLOCATIONS,
    "floorplan_notes": FLOORPLAN_NOTES,
    "vin_master": VIN_MASTER,
    "oem_cancellations": OEM_CANCELLATIONS,
    "floorplan_payoffs": FLOORPLAN_PAYOFFS,
    "vehicle_sales": VEHICLE_SALES,
}


def report_schema(feeds: list[str]) -> T.StructType:
    """Schema of a reconciled exception report over ``feeds`` (in bit order)."""
    fields = [T.StructField("vin", _S, True)]
    fields += [T.StructField(f"{feed}_flag", _I, True) for feed in feeds]
    fields += [
        T.StructField("make", _S, True),
        T.StructField("model", _S, True),
        T.StructField("model_year", _I, True),
        T.StructField("list_price", MONEY, True),
        T.StructField("age_days", _I, True),
        T.StructField("status", _S, True),
        T.StructField("priority", _I, True),
    ]
    return T.StructType(fields)
