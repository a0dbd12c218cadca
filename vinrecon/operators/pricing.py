"""Asking prices: what they were, what is usual, and what to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.functions.keys import clean_key
from vinrecon.functions.medians import group_medians
from vinrecon.operators.latest import keyed_rows
from vinrecon.operators.reconcile import attribute_enrichment
from vinrecon.sources.feeds import Sources


def price_at_sale(sources: Sources) -> DataFrame:
    """Asking price in force when each vehicle was sold, and the discount on it.

    Sales and priced updates of a vehicle are put in one order of time, and
    each sale takes the last price before it. That is done twice: within each
    hour, and then over what the hours left, their sales and their last price.
    So a vehicle that is relisted all the time is spread over its hours, and
    few rows of it ever meet in one task.
    """
    sales = (sources.table("vehicle_sales").withColumn("vin", clean_key("vin"))
             .where("vin IS NOT NULL AND unwound_at IS NULL").dropDuplicates(["sale_id"])
             .select("vin", F.col("sold_at").alias("at"), F.lit(None).cast("bigint").alias("row"),
                     F.struct("sale_id", "dealer_id", "sale_price").alias("sale"),
                     F.lit(None).cast("struct<asking_price: decimal(18,2), asked_at: timestamp_ntz>").alias("asked")))
    updates = (keyed_rows(sources, "listing").where("list_price > 0 AND updated_at IS NOT NULL")
               .select("vin", F.col("updated_at").alias("at"), F.col("listing_row_id").alias("row"),
                       F.lit(None).cast(sales.schema["sale"].dataType).alias("sale"),
                       F.struct(F.col("list_price").alias("asking_price"), F.col("updated_at").alias("asked_at")).alias("asked")))
    in_order = [F.col("at"), F.col("sale").isNotNull(), F.col("row")]
    in_hour = Window.partitionBy("vin", "hour").orderBy(*in_order)
    over_hours = Window.partitionBy("vin").orderBy(*in_order)
    left = (sales.unionByName(updates).withColumn("hour", F.date_trunc("hour", "at"))
            .withColumn("asked", F.last("asked", ignorenulls=True).over(in_hour))
            .withColumn("closes", F.lead(F.lit(True)).over(in_hour).isNull())
            .where("closes OR sale IS NOT NULL"))
    return (left.withColumn("asked", F.last("asked", ignorenulls=True).over(over_hours)).where("sale IS NOT NULL")
            .select("sale.sale_id", "vin", "sale.dealer_id", F.col("at").alias("sold_at"), "sale.sale_price",
                    "asked.asking_price", "asked.asked_at",
                    (F.col("asked.asking_price") - F.col("sale.sale_price")).cast("decimal(19,2)").alias("discount")))


def priced_stock(sources: Sources) -> DataFrame:
    """Stock vehicles with their latest dealer record and asking price, null unless above 0."""
    rows = attribute_enrichment(sources, feeds=["dms", "listing"], universe=False, keep_records=True)
    return rows.where("dms_flag = 1").select(
        "vin", "dms_rec.dealer_id", (F.col("listing_flag") == 1).alias("listed"),
        F.when(F.col("list_price") > 0, F.col("list_price")).alias("list_price"),
        "make", "model", "model_year", "dms_rec.new_used", "dms_rec.unit_cost")


def price_outliers(stock: DataFrame, times_spread: float = 5) -> DataFrame:
    """Advertised stock priced far from the usual price of its make, model and year.

    ``stock`` is :func:`priced_stock`, stored, as it is read three times. The
    usual price is the group's median, the spread the median distance from it;
    a vehicle is far off if its distance is over ``times_spread`` spreads.
    """
    group = ["_make", "_model", "model_year"]
    priced = (stock.where("list_price IS NOT NULL AND model IS NOT NULL AND model_year <> 0 AND upper(make) <> 'UNKNOWN'")
              .withColumn("_make", F.upper("make")).withColumn("_model", F.upper("model")))
    usual = group_medians(priced, group, "list_price", 100, "usual_price")
    away = priced.join(usual, group).withColumn("away", F.abs(F.col("list_price") - F.col("usual_price")))
    spread = group_medians(away, group, "away", 100, "spread")
    return (away.join(spread, group).where(F.col("away") > F.col("spread") * F.lit(times_spread).cast("decimal(9,3)"))
            .select("vin", "dealer_id", "make", "model", "model_year", "list_price",
                    F.col("usual_price").cast("double").alias("usual_price"), F.col("spread").cast("double").alias("spread")))


#: Kinds of stock that a vehicle is compared with, the closest first.
ALIKE = (("make", "model", "model_year"), ("model", "model_year"), ("model_year", "new_used"), ("new_used",), ())

#: Vehicles a kind needs before its usual markup on cost is trusted over that of a wider kind.
ENOUGH_MARKUPS = 30


def stock_value_estimate(stock: DataFrame) -> DataFrame:
    """Asking price to expect for every stock vehicle, from the other ones that have one.

    ``stock`` is :func:`priced_stock`, stored, as it is read several times. A
    vehicle whose cost is known is expected to be priced at its cost times the
    usual markup of its kind; others at the usual price of their kind. Means are
    geometric, and each leaves out the vehicle itself: its own price is taken
    out of its kind's sums. Null only if no other vehicle has a price.
    """
    rows = (stock.withColumn("price_log", F.when(F.col("list_price") > 0, F.log(F.col("list_price").cast("double"))))
            .withColumn("cost_log", F.when(F.col("unit_cost") > 0, F.log(F.col("unit_cost").cast("double"))))
            .withColumn("markup_log", F.col("price_log") - F.col("cost_log")))
    for c in ("make", "model", "new_used"):
        rows = rows.withColumn(f"kind_{c}", F.coalesce(F.upper(c), F.lit("")))
    rows = rows.withColumn("kind_model_year", F.coalesce("model_year", F.lit(0)))

    markups, prices = [], []
    result = rows
    for k, kind in enumerate(ALIKE):
        keys = [f"kind_{c}" for c in kind]
        sums = rows.where("price_log IS NOT NULL").groupBy(*keys).agg(
            *[f(c).alias(f"{n}_{c}_{k}") for c in ("markup_log", "price_log") for n, f in (("sum", F.sum), ("count", F.count))])
        result = result.join(sums, keys, "left") if keys else result.join(sums, how="cross")

        def mean_of_others(c: str, at_least: int):
            others = F.col(f"count_{c}_{k}") - F.col(c).isNotNull().cast("int")
            total = F.col(f"sum_{c}_{k}") - F.coalesce(c, F.lit(0.0))
            return F.when(others >= at_least, total / others)

        markups.append(mean_of_others("markup_log", ENOUGH_MARKUPS if kind else 1))
        prices.append(mean_of_others("price_log", 1))
    expected = F.coalesce(F.col("cost_log") + F.coalesce(*markups), *prices)
    return result.select("vin", "dealer_id", "listed", "list_price", F.exp(expected).alias("estimated_price"))


def days_to_list_curve(sources: Sources) -> DataFrame:
    """Per store, the share of stock still unlisted after each number of days.

    A Kaplan-Meier estimate: vehicles that still wait for their first advert on
    the day of the latest export count as at risk for as long as they have
    waited. Only counts per store and number of days are put in order.
    """
    dms = keyed_rows(sources, "dms").groupBy("vin").agg(
        F.max(F.struct("updated_at", "stock_row_id", "dealer_id")).alias("record"), F.min("received_on").alias("received"))
    adverts = keyed_rows(sources, "listing").groupBy("vin").agg(F.to_date(F.min("updated_at")).alias("advertised"))
    last_day = sources.table("dms_stock").agg(F.to_date(F.max("exported_at")).alias("last_day"))
    stock = (dms.join(adverts, "vin", "left").join(last_day, how="cross").where("received <= last_day")
             .withColumn("listed", F.coalesce(F.col("advertised") <= F.col("last_day"), F.lit(False))))
    until = F.when(F.col("listed"), F.col("advertised")).otherwise(F.col("last_day"))
    waits = (stock.select(F.col("record.dealer_id").alias("dealer_id"), "listed",
                          F.greatest(F.datediff(until, "received"), F.lit(0)).alias("wait_days"))
             .groupBy("dealer_id", "wait_days").agg(F.count_if("listed").alias("listed_count"), F.count("*").alias("vehicles")))
    store = Window.partitionBy("dealer_id")
    return (waits.withColumn("at_risk", F.sum("vehicles").over(store.orderBy(F.desc("wait_days"))))
            .withColumn("share_unlisted", F.product(1 - F.col("listed_count") / F.col("at_risk")).over(store.orderBy("wait_days")))
            .where("listed_count > 0").select("dealer_id", "wait_days", "listed_count", "at_risk", "share_unlisted"))
