"""Storing a reconciled report as a versioned Parquet table and reading it back.

The table at a location is a set of version folders and a ``_CURRENT``
pointer. A writer adds a version and swaps the pointer; readers resolve the
pointer, so they never see a half-written version. Reading checks the stored
schema exactly (names, order-independent, and types) and refuses null or
repeated keys, because downstream figures silently go wrong on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.plans import storage
from vinrecon.sources.feeds import check_part_files, check_schema
from vinrecon.sources.schemas import report_schema


class ReportIntegrityError(ValueError):
    """A stored report holds a null or repeated key."""


def write_report(spark: SparkSession, report: DataFrame, location: str, commit: bool = True) -> str:
    """Write ``report`` as a new version under ``location``; make it current
    unless ``commit`` is false (the caller commits later). Returns the version."""
    version, folder = storage.new_version_folder(location)
    report.write.mode("errorifexists").parquet(folder)
    if commit:
        storage.commit_version(spark, location, version)
    return version


def outdated_versions(spark: SparkSession, location: str, keep: int) -> list[str]:
    """Folders of the report versions at ``location`` beyond the newest ``keep``, the oldest last.

    The current version is always among those kept, and so is any newer one
    that a run may still be writing. Nothing is deleted here: readers may still
    be at work on an old version, so when its folder goes is for the caller, or
    the storage's own expiry rules, to say.
    """
    if keep < 1:
        raise ValueError("the current version is always kept, so keep must be 1 or more")
    root = location.rstrip("/")
    return [f"{root}/{name}" for name in storage.older_versions(spark, root)[keep - 1:]]


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two reports with the same columns, one row per changed vehicle.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    names the columns with new values, sorted, and is empty for the other two.
    Nulls are equal to each other.
    """
    values = [c for c in after.columns if c != "vin"]
    both = (before.select("vin", F.struct(*values).alias("old"))
            .join(after.select("vin", F.struct(*values).alias("new")), "vin", "full"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(values)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "changed", changed)
                        .otherwise(F.array().cast("array<string>")))
            .where("change <> 'changed' OR size(changed_columns) > 0")
            .select("vin", "change", "changed_columns", F.col("old.status").alias("status_before"),
                    F.col("new.status").alias("status_after"), F.col("old.list_price").alias("price_before"),
                    F.col("new.list_price").alias("price_after")))


def read_report(spark: SparkSession, location: str, feeds: list[str]) -> DataFrame:
    """Read a stored report after checking it.

    ``location`` is a folder written by :func:`write_report` (its current
    version is read), the folder of one version, any other folder of Parquet
    files, or the name of a catalog table.
    Fails when a column is missing, renamed, extra or of another type, or
    when a key is null or repeated. The key check is one aggregate over the
    table; rows come back unchanged.
    """
    declared = report_schema(feeds)
    if "/" not in location and spark.catalog.tableExists(location):
        folder, report = location, spark.table(location)
        check_schema(report.schema, declared, folder, exact=True)
    else:
        versioned = storage.exists(spark, f"{location.rstrip('/')}/{storage.POINTER}")
        folder = storage.current_version(spark, location) if versioned else location
        check_schema(spark.read.parquet(folder).schema, declared, folder, exact=True)
        check_part_files(spark, folder, declared, exact=True)
        report = spark.read.schema(declared).parquet(folder)
    bad = report.agg(
        F.count_if(F.col("vin").isNull()).alias("null_keys"),
        (F.count("vin") - F.count_distinct("vin")).alias("repeated_keys"),
    ).first()
    if bad["null_keys"] or bad["repeated_keys"]:
        raise ReportIntegrityError(
            f"{folder}: {bad['null_keys']} null and {bad['repeated_keys']} repeated keys")
    return report.select(*[f.name for f in declared.fields])
