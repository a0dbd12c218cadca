"""What the lenders finance, for how long, and where the vehicles are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_key
from vinrecon.operators.latest import keyed_rows
from vinrecon.profiles import MONTHLY_CARRYING_RATE
from vinrecon.sources.feeds import Sources


def notes_with_end(sources: Sources) -> DataFrame:
    """Every floorplan note once, with its clean ``vin`` (or null) and ``repaid_at``.

    A note is repaid at the earliest time that the note itself or any payoff
    notice gives; null means that it still runs. ``confirmed`` says whether
    there is a payoff notice.
    """
    payoffs = (sources.table("floorplan_payoffs").groupBy("note_id")
               .agg(F.min("paid_at").alias("confirmed_at"), F.lit(True).alias("confirmed")))
    notes = sources.table("floorplan_notes").withColumn("vin", clean_key("vin")).dropDuplicates(["note_id"])
    return (notes.join(payoffs, "note_id", "left")
            .withColumn("repaid_at", F.least("paid_off_at", "confirmed_at"))
            .withColumn("confirmed", F.coalesce("confirmed", F.lit(False))).drop("confirmed_at"))


def last_sales(sources: Sources) -> DataFrame:
    """Per vehicle, its last sale that was not unwound: ``vin, sale`` (sold_at, sale_id, dealer_id)."""
    return (sources.table("vehicle_sales").withColumn("vin", clean_key("vin"))
            .where("vin IS NOT NULL AND unwound_at IS NULL")
            .groupBy("vin").agg(F.max(F.struct("sold_at", "sale_id", "dealer_id")).alias("sale")))


def double_financing(sources: Sources) -> DataFrame:
    """Periods in which two or more lenders finance one vehicle, with the money involved.

    The notes' starts and ends are swept in order of time. First per vehicle
    and lender, so that a lender with several notes counts once; then per
    vehicle, where the sums of all changes up to a moment give the lenders and
    the principal from then on. Changes at one moment are added up first, so a
    note that starts when another ends does not break a period, nor make one.
    """
    notes = (notes_with_end(sources).where("vin IS NOT NULL AND (repaid_at IS NULL OR repaid_at > funded_at)")
             .select("vin", "lender", "funded_at", "repaid_at", "principal"))
    change = F.inline(F.array(
        F.struct(F.col("funded_at").alias("at"), F.lit(1).alias("notes"), F.col("principal").alias("money")),
        F.struct(F.col("repaid_at").alias("at"), F.lit(-1).alias("notes"), (-F.col("principal")).alias("money"))))
    by_lender = Window.partitionBy("vin", "lender").orderBy("at")
    lenders = (notes.select("vin", "lender", change).where("at IS NOT NULL")
               .groupBy("vin", "lender", "at").agg(F.sum("notes").alias("notes"), F.sum("money").alias("money"))
               .withColumn("running", (F.sum("notes").over(by_lender) > 0).cast("int"))
               .withColumn("step", F.col("running") - F.coalesce(F.lag("running").over(by_lender), F.lit(0))))

    by_vin = Window.partitionBy("vin").orderBy("at")
    moments = (lenders.groupBy("vin", "at").agg(
                   F.sum("step").alias("step"), F.sum("money").alias("money"))
               .withColumn("double", F.sum("step").over(by_vin) >= 2)
               .withColumn("principal", F.sum("money").over(by_vin))
               .withColumn("until", F.lead("at").over(by_vin))
               .withColumn("begins", F.col("double") & ~F.coalesce(F.lag("double").over(by_vin), F.lit(False)))
               .withColumn("period", F.count_if("begins").over(by_vin)))
    periods = (moments.where("double").groupBy("vin", "period").agg(
        F.min("at").alias("starts_at"), F.max("until").alias("until"), F.bool_or(F.col("until").isNull()).alias("lasts"),
        F.max("principal").cast("decimal(28,2)").alias("max_principal"))
        .withColumn("ends_at", F.when(~F.col("lasts"), F.col("until"))))
    runs = (lenders.where("step <> 0").withColumn("ended_at", F.lead("at").over(by_lender)).where("step > 0")
            .select("vin", "lender", F.col("at").alias("began_at"), "ended_at"))
    return (periods.join(runs, "vin")
            .where("(ends_at IS NULL OR began_at < ends_at) AND (ended_at IS NULL OR ended_at > starts_at)")
            .groupBy("vin", "starts_at", "ends_at", "max_principal")
            .agg(F.sort_array(F.collect_set("lender")).alias("lenders"))
            .select("vin", "starts_at", "ends_at", "lenders", "max_principal"))


def floorplan_audit(sources: Sources) -> DataFrame:
    """Where the vehicle of every open floorplan note is: the first finding that holds.

    All systems' words on a vehicle are folded in one aggregation, so that one
    with very many adverts reaches the shuffle as one row per task. Notes
    without a usable VIN need no such word and skip the join.
    """
    absent = {"sale": F.lit(None).cast("struct<sold_at: timestamp_ntz, sale_id: bigint, dealer_id: bigint>"),
              "received_on": F.lit(None).cast("date"), "seen": F.lit(None).cast("string")}

    def word(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("vin", *[values.get(c, nothing).alias(c) for c, nothing in absent.items()])

    words = (word(last_sales(sources), sale=F.col("sale"))
             .unionByName(word(keyed_rows(sources, "dms"), received_on=F.col("received_on"), seen=F.lit("in_stock")))
             .unionByName(word(keyed_rows(sources, "oem").where("NOT alloc_status <=> 'CANCELLED'"), seen=F.lit("allocated")))
             .unionByName(word(keyed_rows(sources, "tracker").where("NOT unit_state <=> 'INACTIVE'"), seen=F.lit("tracked")))
             .unionByName(word(keyed_rows(sources, "listing"), seen=F.lit("advertised"))))
    places = ["in_stock", "allocated", "tracked", "advertised"]
    known = words.groupBy("vin").agg(
        F.max("sale.sold_at").alias("sold_at"), F.max("received_on").alias("received_on"),
        *[F.max(F.col("seen") == p).alias(p) for p in places])

    notes = notes_with_end(sources).where("paid_off_at IS NULL AND NOT confirmed")
    sold = F.expr("sold_at >= funded_at AND (received_on IS NULL OR received_on <= to_date(sold_at))")
    finding = F.when(sold, "sold")
    for place in places:
        finding = finding.when(F.col(place), place)
    columns = ["note_id", "vin", "lender", "dealer_id", "principal"]
    found = (notes.where("vin IS NOT NULL").join(known, "vin", "left")
             .select(*columns, finding.otherwise("unaccounted").alias("finding"), "sold_at"))
    lost = notes.where("vin IS NULL").select(*columns, F.lit("no_vin").alias("finding"),
                                             F.lit(None).cast("timestamp_ntz").alias("sold_at"))
    return found.unionByName(lost).withColumn("sold_at", F.when(F.col("finding") == "sold", F.col("sold_at")))


def floorplan_interest_monthly(sources: Sources, monthly_rate: float = MONTHLY_CARRYING_RATE) -> DataFrame:
    """Financing cost per store and month, and the part that ran before the vehicle's first advert.

    A note costs its principal times ``monthly_rate``, spread over the days of
    the month, for each day from its funding to the day before it is repaid, or
    to the statement's day. Notes are cut into months, not days, and money times
    days is added up exactly before the rate is applied.
    """
    first_advert = (keyed_rows(sources, "listing").groupBy("vin")
                    .agg(F.to_date(F.min("updated_at")).alias("advertised_on")))
    notes = (notes_with_end(sources)
             .withColumn("first_day", F.to_date("funded_at"))
             .withColumn("last_day", F.least(F.date_sub(F.to_date("repaid_at"), 1), F.to_date("as_of")))
             .where("first_day <= last_day").select("vin", "dealer_id", "principal", "first_day", "last_day"))
    with_advert = (notes.where("vin IS NOT NULL").join(first_advert, "vin", "left")
                   .unionByName(notes.where("vin IS NULL").withColumn("advertised_on", F.lit(None).cast("date"))))
    months = with_advert.withColumn("month", F.explode(F.expr(
        "sequence(trunc(first_day, 'MM'), trunc(last_day, 'MM'), interval 1 month)")))
    start, end = F.greatest("first_day", "month"), F.least("last_day", F.last_day("month"))
    unlisted_end = F.coalesce(F.least(end, F.date_sub("advertised_on", 1)), end)

    def cost(last: Column) -> Column:
        days = F.greatest(F.datediff(last, start) + 1, F.lit(0))
        return F.sum(F.col("principal") * days)

    rate = F.lit(float(monthly_rate)) / F.dayofmonth(F.last_day("month"))
    return (months.groupBy("dealer_id", "month")
            .agg(F.count("*").alias("note_count"), cost(end).alias("all"), cost(unlisted_end).alias("unlisted"))
            .select("dealer_id", "month", "note_count", (F.col("all").cast("double") * rate).alias("interest"),
                    (F.col("unlisted").cast("double") * rate).alias("unlisted_interest")))
