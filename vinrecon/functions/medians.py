"""Exact medians of groups that may hold a large share of all rows.

A group is never sorted as a whole. Its rows are first counted in ranges of a
fixed width, which Spark does before it shuffles; the counts say which range
holds the middle, and only the distinct values of that range are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, keys: list[str], value: str, width: float, name: str = "median") -> DataFrame:
    """``keys, name``: the median of ``value`` per group, unrounded.

    The median of an even number of values is the mean of the middle two. Rows
    with a null value are left out. ``width`` only decides how the work is
    spread: a range of that width should hold a small part of a group.
    """
    spot = F.floor(F.col(value) / F.lit(width)).alias("_range")
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*keys, spot, F.col(value).alias("_value"))
              .agg(F.count("*").alias("_n")))
    upward = Window.partitionBy(*keys).orderBy("_range")
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
              .withColumn("_below", F.sum("_in").over(upward) - F.col("_in"))
              .withColumn("_all", F.sum("_in").over(Window.partitionBy(*keys))))
    # Ranks, from 1, of the two middle values; both are the same for an odd number.
    lower, upper = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = (ranges.withColumn("_lower", lower).withColumn("_upper", upper)
              .where("_below < _upper AND _below + _in >= _lower").select(*keys, "_range", "_below", "_lower", "_upper"))
    in_range = Window.partitionBy(*keys, "_range").orderBy("_value")
    ranked = counts.join(middle, [*keys, "_range"]).withColumn("_upto", F.col("_below") + F.sum("_n").over(in_range))

    def at(rank: str):
        return F.min(F.when(F.col("_upto") >= F.col(rank), F.col("_value")))

    return (ranked.groupBy(*keys).agg(at("_lower").alias("_a"), at("_upper").alias("_b"))
            .select(*keys, ((F.col("_a") + F.col("_b")) / 2).alias(name)))
