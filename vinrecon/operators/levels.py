"""How much stock each store had on each day, and the gaps by region: figures with subtotals and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.operators.financing import last_sales
from vinrecon.operators.latest import keyed_rows
from vinrecon.operators.stores import status_by_dealer
from vinrecon.sources.feeds import Sources

def coverage_cube(report_with_records: DataFrame, sources: Sources) -> DataFrame:
    """Vehicles per status by store, state, franchise and for the whole group, with their share of each.

    ``level`` tells subtotals from stores without a franchise. Vehicles missing
    from dealer stock form a store of nulls. The report is summed up per store
    first, so the subtotals are worked out from a few hundred rows.
    """
    stores = sources.table("dealers").select("dealer_id", "state", "franchise")
    counts = status_by_dealer(report_with_records, sources).join(stores, "dealer_id", "left")
    places, kinds = ["state", "franchise", "dealer_id"], ["status", "priority"]
    sets = [[F.col(c) for c in (*own, *kinds)] for own in (places, ["state"], ["franchise"], [])]
    level = (F.when(F.grouping("dealer_id") == 0, "store").when(F.grouping("state") == 0, "state")
             .when(F.grouping("franchise") == 0, "franchise").otherwise("group"))
    cube = counts.groupingSets(sets, *places, *kinds).agg(level.alias("level"), F.sum("vehicle_count").alias("vehicle_count"))
    whole = F.sum("vehicle_count").over(Window.partitionBy("level", *places))
    return cube.select("level", *places, *kinds, "vehicle_count", (F.col("vehicle_count") / whole).alias("share"))


def stock_level_daily(sources: Sources) -> DataFrame:
    """Per store and day, vehicles in stock and those of them not advertised yet.

    A vehicle is at the store of its latest stock record from the day it came
    until its latest sale that stands, if that is not earlier. It counts as
    unlisted until its first advert. Each vehicle gives at most three changes;
    they are added up per store and day before the running sums, so those read
    as many rows as there are days, however large the stock. Days run from a
    store's first vehicle to the last stock export.
    """
    stock = (keyed_rows(sources, "dms").groupBy("vin")
             .agg(F.max(F.struct("updated_at", "stock_row_id", "dealer_id", "received_on")).alias("r"))
             .select("vin", "r.dealer_id", F.col("r.received_on").alias("came")))
    advert = keyed_rows(sources, "listing").groupBy("vin").agg(F.min(F.to_date("updated_at")).alias("advert"))
    sale = last_sales(sources).select("vin", F.to_date("sale.sold_at").alias("sale"))
    today = sources.table("dms_stock").agg(F.max(F.to_date("exported_at")).alias("today"))

    stays = (stock.join(advert, "vin", "left").join(sale, "vin", "left")
             .withColumn("gone", F.when(F.col("sale") >= F.col("came"), F.col("sale")))
             .withColumn("listed", F.least(F.when(F.col("advert").isNotNull(), F.greatest("advert", "came")), "gone")))
    changes = stays.select("dealer_id", F.inline(F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("stock"), F.lit(1).alias("unlisted")),
        F.struct(F.col("gone").alias("day"), F.lit(-1).alias("stock"), F.lit(0).alias("unlisted")),
        F.struct(F.col("listed").alias("day"), F.lit(0).alias("stock"), F.lit(-1).alias("unlisted")))))
    daily = (changes.where("day IS NOT NULL").groupBy("dealer_id", "day")
             .agg(F.sum("stock").alias("stock"), F.sum("unlisted").alias("unlisted")))
    in_order = Window.partitionBy("dealer_id").orderBy("day")
    level = [F.sum(c).over(in_order).alias(f"{c}_count") for c in ("stock", "unlisted")]
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("today"))
    return (daily.join(today, how="cross").where("day <= today").select("dealer_id", "day", until.alias("until"), *level)
            .select("dealer_id", F.explode(F.sequence("day", "until")).alias("day"), "stock_count", "unlisted_count"))
