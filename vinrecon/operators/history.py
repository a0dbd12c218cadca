"""What happened to vehicles over time, and how the feeds compare with the VIN master."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_key
from vinrecon.functions.numeric import age_bucket, money_mean
from vinrecon.operators import latest
from vinrecon.operators.reconcile import apply_rules, attribute_enrichment, exception_report, presence_flags
from vinrecon.profiles import AGE_BUCKET_BOUNDS, ALL_SOURCES, FEEDS, FIVE_SOURCE, UNIVERSE, Profile
from vinrecon.sources.feeds import Sources

#: The column that says since when a row of each source counts.
SINCE = {"dms": "received_on", "listing": "ingested_at", "tracker": "installed_at", "oem": "allocated_at",
         "floorplan": "funded_at", "universe": "first_seen_at"}


def price_change_history(sources: Sources) -> DataFrame:
    """Per vehicle, how often its asking price changed, and the first and latest price.

    Priced updates are ordered by update time, so late arrivals fall into
    place. Updates are first summed up per vehicle and day; a vehicle relisted
    all the time is thereby spread over as many tasks as it has days.
    """
    order = F.struct("updated_at", "listing_row_id", "list_price")
    updates = (latest.keyed_rows(sources, "listing").where("list_price > 0 AND updated_at IS NOT NULL")
               .select("vin", F.to_date("updated_at").alias("day"), "updated_at", "listing_row_id", "list_price")
               .dropDuplicates(["vin", "day", "listing_row_id"]))
    in_day = Window.partitionBy("vin", "day").orderBy("updated_at", "listing_row_id")
    days = (updates.withColumn("changed", F.col("list_price") != F.lag("list_price").over(in_day))
            .groupBy("vin", "day").agg(F.count_if("changed").alias("changes"), F.min(order).alias("first"),
                                       F.max(order).alias("last")))
    overnight = F.col("first.list_price") != F.lag("last.list_price").over(Window.partitionBy("vin").orderBy("day"))
    return (days.withColumn("overnight", F.coalesce(overnight.cast("int"), F.lit(0)))
            .groupBy("vin").agg(F.sum(F.col("changes") + F.col("overnight")).alias("price_changes"),
                                F.min("first").alias("first"), F.max("last").alias("last"))
            .select("vin", "price_changes", F.col("first.list_price").alias("first_price"),
                    F.col("first.updated_at").alias("first_at"), F.col("last.list_price").alias("latest_price"),
                    F.col("last.updated_at").alias("latest_at")))


def transfer_history(sources: Sources) -> DataFrame:
    """Every stock record of the vehicles that were at more than one store, in order of time."""
    rows = (latest.keyed_rows(sources, "dms").select("vin", "stock_row_id", "dealer_id", "stock_no", "updated_at")
            .dropDuplicates(["vin", "stock_row_id"]))
    per_vin = Window.partitionBy("vin")
    moved = rows.withColumn("moved", F.min("dealer_id").over(per_vin) != F.max("dealer_id").over(per_vin)).where("moved")
    step = F.row_number().over(per_vin.orderBy("updated_at", "stock_row_id"))
    return moved.select("vin", step.alias("step"), "stock_row_id", "dealer_id", "stock_no", "updated_at")


def vin_master_gaps(sources: Sources) -> DataFrame:
    """Vehicles that feeds report but the VIN master lacks, and the reverse."""
    master = (sources.table("vin_master").select(clean_key("vin").alias("vin"), F.struct(
        F.col("first_seen_at").isNull(), "first_seen_at", F.col("vin").alias("stored"), "source_system").alias("entry"))
        .where("vin IS NOT NULL").groupBy("vin").agg(F.min("entry").alias("entry")))
    reported = presence_flags(sources, feeds=list(FEEDS), universe=False)
    feeds = F.array_compact(F.array(*[F.when(F.col(f"{f}_flag") == 1, F.lit(f)) for f in sorted(FEEDS)]))
    both = reported.select("vin", feeds.alias("feeds")).join(master, "vin", "full")
    return both.where("feeds IS NULL OR entry IS NULL").select(
        "vin", F.when(F.col("entry").isNull(), "not_in_master").otherwise("not_in_feeds").alias("gap"),
        F.coalesce("feeds", F.array().cast("array<string>")).alias("feeds"), "entry.source_system")


def dealer_aging_by_store(sources: Sources) -> DataFrame:
    """Per store, listed stock by age bucket with its mean asking price in whole dollars."""
    vehicles = attribute_enrichment(sources, feeds=["dms", "listing"], universe=False, keep_records=True)
    label, _ = age_bucket(F.col("age_days"), AGE_BUCKET_BOUNDS)
    sums = (vehicles.where("dms_flag = 1 AND list_price > 0 AND age_days IS NOT NULL")
            .select("dms_rec.dealer_id", "list_price", label.alias("age_bucket"))
            .groupBy("dealer_id", "age_bucket").agg(F.count("*").alias("vehicle_count"), F.sum("list_price").alias("total")))
    names = sources.table("dealers").select("dealer_id", "dealer_name")
    return sums.join(names, "dealer_id", "left").select(
        "dealer_id", "dealer_name", "age_bucket", "vehicle_count",
        money_mean(F.col("total"), F.col("vehicle_count"), 0).alias("avg_price"))


def exception_history(sources: Sources, profile: Profile = FIVE_SOURCE) -> DataFrame:
    """Every status a vehicle has had, with the day it began and the day the next one did.

    A row counts from its date on, so a flag that is set stays set, and all
    that matters of a feed is the vehicle's first day in it: one row per
    vehicle and task is shuffled. Rows without a date are left out.
    """
    names = [*profile.feeds, *([UNIVERSE.name] if profile.use_universe else [])]
    rows = reduce(DataFrame.unionByName, [
        sources.feed(n).select(clean_key("vin").alias("vin"), F.lit(n).alias("source"), F.to_date(SINCE[n]).alias("day"))
        .where("vin IS NOT NULL AND day IS NOT NULL") for n in names])
    first = rows.groupBy("vin").agg(*[F.min(F.when(F.col("source") == n, F.col("day"))).alias(n) for n in names])
    days = first.withColumn("valid_from", F.explode(F.array_distinct(F.array_compact(F.array(*names)))))
    flags = days.select("vin", "valid_from", *[
        F.coalesce((F.col(n) <= F.col("valid_from")).cast("int"), F.lit(0)).alias(f"{n}_flag") for n in profile.feeds])
    in_time = Window.partitionBy("vin").orderBy("valid_from")
    begun = (apply_rules(flags, profile.rules).withColumn("before", F.lag("status").over(in_time))
             .where("NOT status <=> before"))
    return begun.select("vin", "status", "priority", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def split_at(sources: Sources, profile: Profile, day: dt.date) -> tuple[Sources, Sources]:
    """The rows that count from a day before ``day`` on, and all others, undated ones included."""
    names = [*profile.feeds, *([UNIVERSE.name] if profile.use_universe else [])]
    early = {n: F.coalesce(F.to_date(SINCE[n]) < F.lit(day), F.lit(False)) for n in names}
    return tuple(Sources(sources.spark, frames={
        ALL_SOURCES[n].table: sources.feed(n).where(early[n] == side) for n in names}) for side in (True, False))


def report_before(sources: Sources, profile: Profile, since: dt.date) -> DataFrame:
    """The report of ``profile`` over only those rows that count from a day before ``since`` on."""
    return exception_report(split_at(sources, profile, since)[0], profile)


def vin_typo_candidates(sources: Sources) -> DataFrame:
    """Unregistered VINs with the registered ones that are a single typing error away.

    VINs are cut into pieces of three characters. Two that differ in one
    character are equal outside one piece, so both sides are joined on what is
    left without a piece, and the pieces are compared. Two swapped neighbours
    are swapped back instead, which must give a registered VIN, so one piece
    is enough to find it. The join is a sort-merge join, since Spark would judge
    by the size that a side had before it was cut up whether to broadcast it.
    """
    systems = {**{n: sources.feed(n) for n in FEEDS}, "sales": sources.table("vehicle_sales"),
               None: sources.table("vin_master")}
    reported = reduce(DataFrame.unionByName, [
        rows.select(clean_key("vin").alias("vin"), F.lit(n).cast("string").alias("system")).where("vin IS NOT NULL")
        for n, rows in systems.items()])
    known = sources.table("vin_master").select(clean_key("vin").alias("vin")).where("vin IS NOT NULL").distinct()

    def pieces(spelling: str, last: str) -> F.Column:
        return F.inline(F.expr(f"transform(sequence(1, {last}, 3), k -> struct(k AS start, concat(left({spelling}, k - 1), "
                               f"substr({spelling}, k + 3)) AS rest, substr({spelling}, k, 3) AS piece))"))

    as_reported = F.expr("array(struct(0 AS swapped_at, vin AS spelling))")
    swapped_back = F.expr("transform(filter(sequence(1, length(vin)), k -> k < length(vin) AND substr(vin, k, 1) <> "
                          "substr(vin, k + 1, 1)), k -> struct(k AS swapped_at, concat(left(vin, k - 1), "
                          "substr(vin, k + 1, 1), substr(vin, k, 1), substr(vin, k + 2)) AS spelling))")
    suspects = (reported.groupBy("vin").agg(F.bool_or(F.col("system").isNull()).alias("registered"),
                                            F.sort_array(F.collect_set("system")).alias("systems"))
                .where("NOT registered").select("vin", "systems", F.inline(F.concat(as_reported, swapped_back)))
                .select("vin", "systems", "swapped_at", pieces("spelling", "if(swapped_at = 0, length(spelling), 1)")))
    registered = known.select(pieces("vin", "length(vin)")).withColumnRenamed("piece", "known_piece")
    one_error = F.expr("length(piece) = length(known_piece) AND levenshtein(piece, known_piece, 1) = if(swapped_at = 0, 1, 0)")
    replaced_at = F.expr("start - 1 + array_position(transform(sequence(1, length(piece)), "
                         "k -> substr(piece, k, 1) <> substr(known_piece, k, 1)), true)").cast("int")
    swapped = F.col("swapped_at") > 0
    return suspects.join(registered.hint("merge"), ["start", "rest"]).where(one_error).select(
        "vin", F.expr("concat(left(rest, start - 1), known_piece, substr(rest, start))").alias("candidate_vin"),
        F.when(swapped, "swapped").otherwise("replaced").alias("error"),
        F.when(swapped, F.col("swapped_at")).otherwise(replaced_at).alias("position"), "systems")
