"""Data-quality audits of the raw feeds: repeats, unkeyed rows, key spellings,
store references, per-vehicle record counts and feed overlaps.

They share one shape: tag every stored row with ``(feed, row_id, vin)``,
collapse repeated deliveries with a ``groupBy`` on the row id (spread evenly,
whatever the key skew), then aggregate per vehicle, where map-side partial
aggregation folds a hot vehicle's rows before they are shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_code, clean_key
from vinrecon.operators.reconcile import presence_flags
from vinrecon.profiles import ALL_SOURCES, FEEDS, UNIVERSE
from vinrecon.sources.feeds import Sources, tagged_rows

SOURCE_NAMES = [*FEEDS, UNIVERSE.name]


def distinct_records(sources: Sources, feeds: list[str]) -> DataFrame:
    """One row per (feed, row_id, clean vin) with ``copies``, the number of
    stored deliveries. The VIN master has no row id: one row per clean key."""
    rows = tagged_rows(sources, feeds, keyed=None)
    return rows.groupBy("feed", "row_id", "vin").agg(F.count("*").alias("copies"))


def records_per_key(sources: Sources, feeds: list[str]) -> DataFrame:
    """Per (feed, clean vin): distinct row ids, stored rows, smallest and largest row id."""
    return distinct_records(sources, feeds).groupBy("feed", "vin").agg(
        F.count("*").alias("record_count"),
        F.sum("copies").alias("raw_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def feed_profile(sources: Sources) -> DataFrame:
    """Per feed: stored rows, repeated deliveries, unkeyed and keyed row ids,
    distinct vehicles, and vehicles carried by two or more row ids."""
    per_key = records_per_key(sources, SOURCE_NAMES)
    keyed = F.col("vin").isNotNull()
    agg = per_key.groupBy("feed").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("record_count").alias("distinct_ids"),
        F.sum(F.when(~keyed, F.col("record_count"))).alias("unkeyed_rows"),
        F.sum(F.when(keyed, F.col("record_count"))).alias("keyed_rows"),
        F.count_if(keyed).alias("distinct_vins"),
        F.count_if(keyed & (F.col("record_count") >= 2)).alias("multi_row_vins"),
    )
    # Every feed appears, with zeros when its table is empty.
    names = F.explode(F.array(*[F.lit(n) for n in SOURCE_NAMES])).alias("feed")
    all_feeds = agg.sparkSession.range(1).select(names)
    out = all_feeds.join(agg, "feed", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "feed", z("raw_rows").alias("raw_rows"),
        (z("raw_rows") - z("distinct_ids")).alias("repeated_rows"),
        z("unkeyed_rows").alias("unkeyed_rows"), z("keyed_rows").alias("keyed_rows"),
        z("distinct_vins").alias("distinct_vins"), z("multi_row_vins").alias("multi_row_vins"),
    )


def feed_repeated_keys(sources: Sources) -> DataFrame:
    """Vehicles that one feed reports on two or more distinct records."""
    per_key = records_per_key(sources, list(FEEDS))
    return per_key.where(F.col("vin").isNotNull() & (F.col("record_count") >= 2)).select(
        "feed", "vin", F.col("record_count").cast("bigint"), "first_row_id", "last_row_id")


def key_spelling_variants(sources: Sources) -> DataFrame:
    """Vehicles whose key arrives in two or more raw spellings across feeds."""
    rows = tagged_rows(sources, SOURCE_NAMES, keyed=True, raw=True)
    per_spelling = rows.groupBy("vin", "raw_vin").agg(
        F.count("*").alias("rows"), F.collect_set("feed").alias("feeds"))
    per_key = per_spelling.groupBy("vin").agg(
        F.count("*").alias("spellings"),
        F.sum("rows").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("feeds")))).alias("feeds"),
    )
    return per_key.where(F.col("spellings") >= 2).select(
        "vin", F.col("spellings").cast("bigint"), F.col("rows").cast("bigint"), "feeds")


def vin_trace(sources: Sources) -> DataFrame:
    """Per known vehicle, the distinct records each feed holds for it and
    whether the VIN master registers it."""
    recs = distinct_records(sources, SOURCE_NAMES).where(F.col("vin").isNotNull())
    counts = {"dms": "dms_records", "listing": "listing_updates", "tracker": "tracker_units",
              "oem": "oem_allocations", "floorplan": "floorplan_notes"}
    agg = recs.groupBy("vin").agg(
        *[F.count_if(F.col("feed") == f).cast("bigint").alias(c) for f, c in counts.items()],
        (F.count_if(F.col("feed") == UNIVERSE.name) > 0).alias("in_master"),
    )
    return agg


def dealer_reference_check(sources: Sources) -> DataFrame:
    """Per feed, distinct rows, rows with no store reference, and rows whose
    reference names no store of the dealers table."""
    dealers = sources.table("dealers")
    frames = []
    for name, feed in FEEDS.items():
        df = sources.feed(feed)
        if name == "oem":
            ref = clean_code("dealer_code")
            known = dealers.select(F.col("dealer_code").alias("ref"))
        else:
            ref = F.col("dealer_id")
            known = dealers.select(F.col("dealer_id").alias("ref"))
        rows = (df.select(F.col(feed.row_id).alias("row_id"), ref.alias("ref"))
                .dropDuplicates(["row_id"]))
        known = known.where(F.col("ref").isNotNull()).distinct().withColumn("known", F.lit(True))
        checked = rows.join(known, "ref", "left")
        frames.append(checked.agg(
            F.lit(name).alias("feed"),
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(F.col("ref").isNull()).cast("bigint").alias("null_refs"),
            F.count_if(F.col("ref").isNotNull() & F.col("known").isNull()).cast("bigint")
            .alias("unmatched_refs")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_overlap_pairs(sources: Sources) -> DataFrame:
    """For each pair of feeds: vehicles in both, only in the first, only in the second."""
    flags = presence_flags(sources, feeds=list(FEEDS), universe=False)
    pairs = list(combinations(FEEDS, 2))
    aggs = []
    for a, b in pairs:
        fa, fb = F.col(f"{a}_flag") == 1, F.col(f"{b}_flag") == 1
        aggs += [F.count_if(fa & fb).alias(f"{a}__{b}__both"),
                 F.count_if(fa & ~fb).alias(f"{a}__{b}__only_a"),
                 F.count_if(~fa & fb).alias(f"{a}__{b}__only_b")]
    one = flags.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"),
                 *[F.coalesce(F.col(f"{a}__{b}__{m}"), F.lit(0)).cast("bigint").alias(m)
                   for m in ("both", "only_a", "only_b")])
        for a, b in pairs]))
    return one.select(rows.alias("p")).select("p.*")


def approx_source_totals(sources: Sources, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct vehicles overall and per feed.

    Each feed is reduced, in one pass and without shuffling keys, to a
    mergeable HyperLogLog sketch (``2**lg_config_k`` buckets; 14 gives a
    relative standard error under 1%). The per-feed estimates come from those
    sketches and the overall estimate from their union, so only seven small
    binary values ever cross the network."""
    sketches = None
    for name in SOURCE_NAMES:
        feed = ALL_SOURCES[name]
        one = (sources.feed(feed).select(clean_key("vin").alias("vin"))
               .agg(F.hll_sketch_agg("vin", lg_config_k).alias("sketch"))
               .select(F.lit(name).alias("feed"), "sketch"))
        sketches = one if sketches is None else sketches.unionByName(one)
    estimate = F.hll_sketch_estimate("sketch").cast("double")
    aggs = [F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("total_vins")]
    aggs += [F.coalesce(F.max(F.when(F.col("feed") == name, estimate)), F.lit(0.0))
             .alias(f"{name}_count") for name in FEEDS]
    return sketches.agg(*aggs)
