"""Loose ends between the feeds: what should have been closed, moved or paid and was not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_code, clean_key
from vinrecon.operators.latest import keyed_rows, latest_dealer
from vinrecon.sources.feeds import Sources


def _notes(sources: Sources) -> DataFrame:
    """Floorplan notes once each, with ``paid_at``, the lender's latest payoff notice, and ``is_open``."""
    payoffs = (sources.table("floorplan_payoffs").groupBy("note_id")
               .agg(F.max("paid_at").alias("paid_at"), F.lit(True).alias("confirmed")))
    notes = keyed_rows(sources, "floorplan").dropDuplicates(["vin", "note_id"])
    return notes.join(payoffs, "note_id", "left").withColumn(
        "is_open", F.col("paid_off_at").isNull() & F.col("confirmed").isNull())


def reallocated_vehicles(sources: Sources) -> DataFrame:
    """Vehicles whose factory allocation was cancelled at one store and is active at another.

    Cancellations come from the allocations and from the manufacturer's
    notices. Each pair of stores is listed once.
    """
    code = clean_code("dealer_code")
    allocations = keyed_rows(sources, "oem").select("vin", code.alias("code"),
                                                    F.col("alloc_status").eqNullSafe("CANCELLED").alias("cancelled"))
    notices = sources.table("oem_cancellations").select(clean_key("vin").alias("vin"), code.alias("code"))
    known = "vin IS NOT NULL AND code IS NOT NULL"
    cancelled = allocations.where("cancelled").drop("cancelled").unionByName(notices).where(known).distinct()
    active = allocations.where("NOT cancelled").drop("cancelled").where(known).distinct()
    return (cancelled.withColumnRenamed("code", "cancelled_code")
            .join(active.withColumnRenamed("code", "active_code"), "vin").where("cancelled_code <> active_code"))


def repaid_note_still_listed(sources: Sources) -> DataFrame:
    """Vehicles in stock whose every floorplan note is repaid: stale payoffs, or financed elsewhere."""
    paid = (_notes(sources).groupBy("vin").agg(
        F.count("*").alias("note_count"), F.count_if("is_open").alias("open_notes"),
        F.max(F.struct("funded_at", "note_id", "lender")).alias("last"),
        F.max(F.greatest("paid_off_at", "paid_at")).alias("last_paid_at")).where("open_notes = 0"))
    return latest_dealer(sources).join(paid, "vin").select("vin", "dealer_id", "stock_no", "note_count", "last.lender", "last_paid_at")


def store_conflicts(sources: Sources) -> DataFrame:
    """Stock vehicles that another system places at another store than the dealer system does.

    A system's word is its latest row of the vehicle. All systems are folded in
    one aggregation, so that a vehicle with very many rows is folded before the
    shuffle.
    """
    rows = {"dms": (keyed_rows(sources, "dms"), "updated_at", "stock_row_id"),
            "listing": (keyed_rows(sources, "listing"), "updated_at", "listing_row_id"),
            "tracker": (keyed_rows(sources, "tracker"), "installed_at", "unit_row_id"),
            "floorplan": (_notes(sources).where("is_open"), "funded_at", "note_id")}
    said = None
    for system, (frame, time, row_id) in rows.items():
        one = frame.select("vin", F.lit(system).alias("system"),
                           F.struct(F.col(time).alias("at"), F.col(row_id).alias("row"), "dealer_id").alias("word"))
        said = one if said is None else said.unionByName(one)
    last = said.groupBy("vin").agg(*[F.max(F.when(F.col("system") == s, F.col("word"))).alias(s) for s in rows])
    stores = last.where("dms IS NOT NULL").select("vin", *[F.col(f"{s}.dealer_id").alias(f"{s}_dealer_id") for s in rows])
    return stores.where(" OR ".join(f"{s}_dealer_id <> dms_dealer_id" for s in rows if s != "dms"))


def sold_vehicle_followup(sources: Sources) -> DataFrame:
    """Sold vehicles that are still advertised, tracked or financed.

    The latest sale that was not unwound counts; vehicles taken into stock
    after the day of that sale are left out. Advert updates are counted per
    vehicle and day before they meet the sale, so that a vehicle with very many
    is folded first; only those of the day of the sale are compared one by one.
    """
    sales = (sources.table("vehicle_sales").withColumn("vin", clean_key("vin"))
             .where("vin IS NOT NULL AND unwound_at IS NULL")
             .groupBy("vin").agg(F.max(F.struct("sold_at", "sale_id", "dealer_id")).alias("sale"))
             .select("vin", "sale.sale_id", "sale.dealer_id", "sale.sold_at"))
    received = keyed_rows(sources, "dms").groupBy("vin").agg(F.max("received_on").alias("received_on"))
    sold = (sales.join(received, "vin", "left")
            .where("received_on IS NULL OR sold_at IS NULL OR received_on <= to_date(sold_at)").drop("received_on"))
    sale_day = sales.select("vin", "sold_at", F.to_date("sold_at").alias("sale_day"))
    updates = (keyed_rows(sources, "listing").where("updated_at IS NOT NULL")
               .select("vin", F.to_date("updated_at").alias("day"), "listing_row_id", "updated_at")
               .dropDuplicates(["vin", "day", "listing_row_id"]))
    later_days = (updates.groupBy("vin", "day").agg(F.count("*").alias("updates"))
                  .join(sale_day, "vin").where("day > sale_day").select("vin", "updates"))
    same_day = (updates.join(sale_day.withColumnRenamed("sale_day", "day"), ["vin", "day"]).where("updated_at > sold_at")
                .groupBy("vin").agg(F.count("*").alias("updates")))
    adverts = later_days.unionByName(same_day).groupBy("vin").agg(F.sum("updates").alias("advert_updates"))
    units = (keyed_rows(sources, "tracker").where("NOT unit_state <=> 'INACTIVE'").select("vin", "unit_row_id").distinct()
             .groupBy("vin").agg(F.count("*").alias("fitted_units")))
    notes = _notes(sources).where("is_open").groupBy("vin").agg(
        F.count("*").alias("open_notes"), F.sum("principal").alias("open_principal"))
    all_three = sold.join(adverts, "vin", "left").join(units, "vin", "left").join(notes, "vin", "left")
    counts = ["advert_updates", "fitted_units", "open_notes"]
    return (all_three.where(F.coalesce(*counts).isNotNull())
            .select("vin", "sale_id", "dealer_id", "sold_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("open_principal", F.lit(0)).cast("decimal(28,2)").alias("open_principal")))
