"""Dashboard figures computed from a reconciled exception report.

Every function takes the report as a DataFrame, so one persisted report can
feed all sections of a snapshot. The heavy work is a single global or small
grouped aggregate over the report (partial on every executor, merged in one
tiny final stage); anything ordered or ranked runs only on the handful of
rows that aggregate returns. Top-k uses ``orderBy().limit(k)``, which Spark
plans as a per-partition top-k (``TakeOrderedAndProject``), never a full sort.

Money is summed exactly as DECIMAL and rounded once, half away from zero,
with :mod:`vinrecon.functions.numeric`. Exposures test flags, not statuses, so
they overlap and are never added together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinrecon.functions.numeric import age_bucket, money_mean, money_round, percentage, round_ratio
from vinrecon.profiles import AGE_BUCKET_BOUNDS, MONTHLY_CARRYING_RATE, NOT_MARKETED, Exposure

UNKNOWN = "Unknown"


def _long(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def _count(weight: str | None, condition: Column | None = None) -> Column:
    """Rows (or, with ``weight``, the sum of that column) where ``condition`` holds."""
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    w = F.col(weight) if condition is None else F.when(condition, F.col(weight))
    return F.coalesce(F.sum(w), F.lit(0))


def flag_rollup(report: DataFrame, flags: Sequence[str], weight: str = "vehicles") -> DataFrame:
    """Vehicles per (flags, status, priority): at most one row per flag
    combination. With the status depending on flags only, every figure that
    reads flags, status and counts can be computed from this small frame
    (pass ``weight``) instead of from the whole report."""
    return report.groupBy(*flags, "status", "priority").agg(F.count("*").alias(weight))


def _numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position`` from 1 in ``order``. Only for small inputs: the window
    has no partition key, so it runs in one task."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def exception_summary(report: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and share of vehicles per status, worst priority first."""
    counts = report.groupBy("status", "priority").agg(_count(weight).alias("vehicle_count"))
    total = F.sum("vehicle_count").over(Window.partitionBy())
    with_share = counts.withColumn("percentage", percentage(F.col("vehicle_count"), total))
    numbered = _numbered(with_share, F.col("priority").asc(), F.col("vehicle_count").desc(),
                         F.col("status").asc())
    return numbered.select("position", "status", F.col("priority").cast("int"),
                           F.col("vehicle_count").cast("bigint"), "percentage")


def source_totals(report: DataFrame, flags: Sequence[str], weight: str | None = None) -> DataFrame:
    """Total vehicles and how many each feed reports; zeros on empty input."""
    aggs = [_count(weight).cast("bigint").alias("total_vins")]
    aggs += [_long(_count(weight, F.col(f) == 1)).alias(f.replace("_flag", "_count")) for f in flags]
    return report.agg(*aggs)


def combination_matrix(report: DataFrame, flags: Sequence[str], weight: str | None = None) -> DataFrame:
    """Vehicles per observed combination of presence flags, with no limit."""
    return (report.groupBy(*flags).agg(_count(weight).cast("bigint").alias("vehicle_count"))
            .select(*[F.col(f).cast("int") for f in flags], "vehicle_count"))


def top_combinations(report: DataFrame, flags: Sequence[str], k: int,
                     weight: str | None = None) -> DataFrame:
    """The ``k`` commonest flag combinations; ties by the flags ascending."""
    order = [F.col("vehicle_count").desc(), *[F.col(f).asc() for f in flags]]
    top = combination_matrix(report, flags, weight).orderBy(*order).limit(k)
    return _numbered(top, *order).select("position", *flags, "vehicle_count")


def headline_kpis(report: DataFrame, feed_count: int, weight: str | None = None) -> DataFrame:
    """Vehicles, number of systems, aligned vehicles and share, critical count."""
    agg = report.agg(
        _count(weight).alias("total_vins"),
        _count(weight, F.col("status") == "aligned").alias("aligned_count"),
        _count(weight, F.col("priority") == 1).alias("critical_count"),
    )
    return agg.select(
        F.col("total_vins").cast("bigint"),
        F.lit(feed_count).cast("int").alias("feed_count"),
        _long(F.col("aligned_count")).alias("aligned_count"),
        percentage(F.col("aligned_count"), F.col("total_vins")).alias("aligned_pct"),
        _long(F.col("critical_count")).alias("critical_count"),
    )


def make_distribution(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` makes with most vehicles in dealer stock and how many of them
    have a priority 1 or 2 exception. Makes are grouped as stored (case
    sensitive, null apart from a literal 'Unknown') and only then labelled,
    so two rows can both read 'Unknown'."""
    groups = (report.where(F.col("dms_flag") == 1).groupBy("make").agg(
        F.count("*").cast("bigint").alias("total_vehicles"),
        F.count_if(F.col("priority").isin(1, 2)).cast("bigint").alias("high_priority_exceptions")))
    order = [F.col("total_vehicles").desc(), F.col("make").asc_nulls_first()]
    top = _numbered(groups.orderBy(*order).limit(k), *order)
    return top.select("position", F.coalesce("make", F.lit(UNKNOWN)).alias("make"),
                      "total_vehicles", "high_priority_exceptions")


def _priced(report: DataFrame) -> DataFrame:
    return report.where(F.col("list_price") > 0)


def financial_metrics(report: DataFrame) -> DataFrame:
    """Over priced vehicles (list_price > 0): mean price, listed value of stock
    (also in dealer stock) and mean age of those with a known age."""
    agg = _priced(report).agg(
        F.sum("list_price").alias("price_sum"),
        F.count("list_price").alias("price_n"),
        F.sum(F.when(F.col("dms_flag") == 1, F.col("list_price"))).alias("marketed"),
        F.sum(F.col("age_days").cast("bigint")).alias("age_sum"),
        F.count("age_days").alias("age_n"),
    )
    return agg.select(
        F.coalesce(money_mean(F.col("price_sum"), F.col("price_n"), 0), F.lit(0.0)).alias("avg_price"),
        F.coalesce(money_round(F.col("marketed"), 0), F.lit(0.0)).alias("marketed_value"),
        F.coalesce(round_ratio(F.col("age_sum"), F.col("age_n"), 1), F.lit(0.0)).alias("avg_age_days"),
    )


def aging_distribution(report: DataFrame, bounds: tuple[int, ...] = AGE_BUCKET_BOUNDS) -> DataFrame:
    """Priced vehicles of known age per age bucket, youngest first; empty
    buckets give no row."""
    label, ordinal = age_bucket(F.col("age_days"), bounds)
    rows = _priced(report).where(F.col("age_days").isNotNull())
    agg = rows.groupBy(label.alias("age_bucket"), ordinal.alias("ordinal")).agg(
        F.count("*").cast("bigint").alias("vehicle_count"),
        F.sum("list_price").alias("price_sum"),
    )
    numbered = _numbered(agg, F.col("ordinal").asc())
    return numbered.select("position", "age_bucket", "vehicle_count",
                           money_mean(F.col("price_sum"), F.col("vehicle_count"), 0).alias("avg_price"))


def exposure(report: DataFrame, exp: Exposure, weight: str | None = None) -> DataFrame:
    """Vehicles matching the exposure's flag test, valued per vehicle."""
    agg = report.agg(_count(weight, F.expr(exp.condition)).alias("vehicle_count"))
    n = _long(F.col("vehicle_count"))
    return agg.select(n.alias("vehicle_count"),
                      (n * F.lit(exp.unit_value).cast("bigint")).alias("value"))


def impact_summary(report: DataFrame, exposures: Iterable[Exposure],
                   weight: str | None = None) -> DataFrame:
    """Several exposures side by side in one row, one aggregate pass."""
    exposures = list(exposures)
    agg = report.agg(*[_count(weight, F.expr(e.condition)).alias(e.name) for e in exposures])
    cols = []
    for e in exposures:
        n = _long(F.col(e.name))
        cols += [n.alias(f"{e.name}_count"), (n * F.lit(e.unit_value).cast("bigint")).alias(f"{e.name}_value")]
    return agg.select(*cols)


def carrying_cost(report: DataFrame, monthly_rate: float = MONTHLY_CARRYING_RATE,
                  exp: Exposure = NOT_MARKETED) -> DataFrame:
    """Monthly financing cost of unmarketed stock: its value times the rate."""
    value = exposure(report, exp).select("value")
    return value.select("value", F.lit(float(monthly_rate)).alias("monthly_rate"),
                        (F.col("value").cast("double") * F.lit(float(monthly_rate))).alias("monthly_cost"))


def critical(report: DataFrame) -> DataFrame:
    """Every priority-1 row, unchanged."""
    return report.where(F.col("priority") == 1)


def review_queue(report: DataFrame) -> DataFrame:
    """Every row in the catch-all 'review' status (selected by status, since
    'aligned' shares its priority)."""
    return report.where(F.col("status") == "review")


def critical_sample(report: DataFrame, n: int, columns: Sequence[str | Column]) -> DataFrame:
    """The ``n`` priority-1 rows with the smallest keys (a stable sample)."""
    return critical(report).orderBy("vin").limit(n).select(*columns)


def critical_sample_labelled(report: DataFrame, n: int = 20) -> DataFrame:
    """Critical sample with make and model labelled 'Unknown' when missing."""
    return critical_sample(report, n, [
        "vin", F.coalesce("make", F.lit(UNKNOWN)).alias("make"),
        F.coalesce("model", F.lit(UNKNOWN)).alias("model"), "model_year", "status"])


def status_by_make(report: DataFrame) -> DataFrame:
    """Vehicles per stored make (case sensitive, null its own group) and status."""
    return report.groupBy("make", "status", "priority").agg(
        F.count("*").cast("bigint").alias("vehicle_count")).select(
        "make", "status", F.col("priority").cast("int"), "vehicle_count")
