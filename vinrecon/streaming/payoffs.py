"""Alerts for sold vehicles whose floorplan note isn't repaid in time, from streams.

Notes, sales and payoffs arrive in any order, so no row may be dropped for
being late. One query keeps each vehicle's notes and sales together and names,
whenever one arrives, the sale that makes each note due; another keeps each
note's earliest payoff. Both upsert a table keyed by note, and the alerts are
read from the two. A note therefore has one alert at most, which goes again if
a payoff in time turns up. Both queries resume from their checkpoints.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vinrecon.functions.keys import clean_key
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import MONEY
from vinrecon.streaming.jobs import StreamLocations, run_to_end, start_upserting, stream_sources
from vinrecon.streaming.upsert import UpsertLog

SOLD_NOTES = (StructType().add("note_id", "long").add("vin", "string").add("lender", "string")
              .add("principal", MONEY).add("paid_off_at", "timestamp_ntz").add("sale_id", "long")
              .add("dealer_id", "long").add("sold_at", "timestamp_ntz"))
PAYOFFS = StructType().add("note_id", "long").add("paid_at", "timestamp_ntz")


@dataclass
class PayoffLocations:
    """Where the two maintained tables and their checkpoints live."""

    notes: StreamLocations
    payoffs: StreamLocations

    @classmethod
    def fresh(cls, spark: SparkSession) -> "PayoffLocations":
        return cls(StreamLocations.fresh(spark, "sold_notes"), StreamLocations.fresh(spark, "payoffs"))


def sold_notes(sources: Sources) -> DataFrame:
    """Notes whose vehicle was sold after they were funded, each with the first such sale.

    A vehicle's notes and sales are kept as sets, so repeated deliveries change
    nothing; unwound sales don't count.
    """
    note, sale = F.struct("note_id", "lender", "principal", "funded_at", "paid_off_at"), F.struct("sold_at", "sale_id", "dealer_id")
    notes = sources.table("floorplan_notes").select(clean_key("vin").alias("vin"), note.alias("note"))
    sales = (sources.table("vehicle_sales").where("unwound_at IS NULL")
             .select(clean_key("vin").alias("vin"), sale.alias("sale")))
    vehicles = (notes.unionByName(sales, allowMissingColumns=True).where("vin IS NOT NULL")
                .groupBy("vin").agg(F.collect_set("note").alias("notes"), F.collect_set("sale").alias("sales")))
    return (vehicles.select("vin", "sales", F.explode("notes").alias("note"))
            .withColumn("sale", F.array_min(F.filter("sales", lambda s: s["sold_at"] >= F.col("note.funded_at"))))
            .where("sale IS NOT NULL").select("note.*", "vin", "sale.*").select(*SOLD_NOTES.names))


def start_late_payoffs(spark: SparkSession, data_dir: str, locations: PayoffLocations, available_now: bool = False,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start, or resume, the two queries behind :func:`late_payoffs`."""
    sources = stream_sources(spark, data_dir, ["floorplan_notes", "vehicle_sales", "floorplan_payoffs"], max_files_per_trigger)
    payoffs = sources.table("floorplan_payoffs").groupBy("note_id").agg(F.min("paid_at").alias("paid_at"))
    return [start_upserting(changes, UpsertLog(spark, places.table, "note_id", schema), places, name, available_now, processing_time)
            for changes, schema, places, name in ((sold_notes(sources), SOLD_NOTES, locations.notes, "sold_notes"),
                                                  (payoffs, PAYOFFS, locations.payoffs, "payoffs"))]


def late_payoffs(spark: SparkSession, locations: PayoffLocations, days: int = 10, as_of: dt.datetime | None = None) -> DataFrame:
    """The alerts as of what has arrived: notes repaid over ``days`` days after the sale, or never.

    With ``as_of``, unpaid notes that aren't due by then are left out; without,
    every due time is taken to have passed.
    """
    notes = UpsertLog(spark, locations.notes.table, "note_id", SOLD_NOTES).current()
    payoffs = UpsertLog(spark, locations.payoffs.table, "note_id", PAYOFFS).current()
    due = F.col("sold_at") + F.make_dt_interval(F.lit(days))
    late = notes.join(payoffs, "note_id", "left").withColumn("repaid_at", F.least("paid_off_at", "paid_at")).where(
        F.col("repaid_at").isNull() | (F.col("repaid_at") > due))
    if as_of is not None:
        late = late.where(due < F.lit(as_of).cast("timestamp_ntz"))
    return late.select("note_id", "vin", "lender", "principal", "sale_id", "dealer_id", "sold_at", "repaid_at")


def late_payoffs_stream(spark: SparkSession, data_dir: str, locations: PayoffLocations | None = None, days: int = 10) -> DataFrame:
    """Alerts for sold vehicles whose note isn't repaid in time, once all rows present have arrived."""
    locations = locations or PayoffLocations.fresh(spark)
    for query in start_late_payoffs(spark, data_dir, locations, available_now=True):
        run_to_end(query)
    return late_payoffs(spark, locations, days)
