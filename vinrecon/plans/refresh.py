"""The scheduled refresh: reconcile the raw feeds, store the report, publish
the dashboard snapshot, and return the run's totals.

Order of work, and what each step guarantees:

1. Feeds are read with declared schemas; a missing or retyped column fails
   the run before anything is written.
2. Rows without a usable key are written, whole, to a quarantine table per
   feed (a new version of each, made current by a pointer swap).
3. The report is written as a new version of the report table and read
   back. Reading it back cuts the lineage, so an executor lost later costs a
   re-read of the stored report rather than a recomputation from the feeds,
   and it makes every snapshot section see the same rows.
4. The snapshot is written to staging, and the new report version becomes
   current.
5. Last of all, the staged document takes the place of the published one in one
   step. Until then, and after any failure, readers see the previous document.

A run that stops anywhere leaves only unreferenced staging folders and
versions behind, so rerunning from scratch publishes the same document. A run
that succeeds removes its staging folder. Old report versions stay readable;
:func:`vinrecon.plans.report_store.outdated_versions` lists those to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.operators.reconcile import exception_report
from vinrecon.plans import snapshot, storage
from vinrecon.plans.report_store import write_report
from vinrecon.profiles import FLOORPLAN_RISK, Profile
from vinrecon.sources.feeds import Sources, quarantined_records


def write_quarantine(spark: SparkSession, sources: Sources, feeds: list[str], location: str) -> None:
    """Write each feed's unkeyed rows, whole and once per row id, as a new
    version of ``location``/<feed>."""
    for name in feeds:
        table = f"{location.rstrip('/')}/{name}"
        version, folder = storage.new_version_folder(table)
        quarantined_records(sources, name).write.mode("errorifexists").parquet(folder)
        storage.commit_version(spark, table, version)


def refresh(spark: SparkSession, data_dir: str, profile: Profile, as_of: dt.datetime,
            publish_location: str, report_location: str, quarantine_location: str,
            after_publish: Callable[[str], None] | None = None) -> DataFrame:
    """Run one refresh of ``profile`` and return its totals row.

    ``after_publish`` receives the published path, for follow-up settings
    such as cache headers; its failure is reported as a warning, since the
    data is already published by then.
    """
    sources = Sources(spark, data_dir)
    for table in profile.tables:
        sources.table(table)
    write_quarantine(spark, sources, list(profile.feeds), quarantine_location)

    report = exception_report(sources, profile)
    version = write_report(spark, report, report_location, commit=False)
    stored = spark.read.parquet(f"{report_location.rstrip('/')}/{version}")

    snap = snapshot.dashboard(spark, stored, as_of, profile)
    staging = f"{publish_location.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    document = snapshot.write_document(spark, snapshot.to_json_document(snap), staging)
    storage.commit_version(spark, report_location, version)
    published = f"{publish_location.rstrip('/')}/{snapshot.DOCUMENT_NAME}"
    storage.replace_file(spark, document, published)
    storage.remove_own_folder(spark, staging)
    if after_publish is not None:
        try:
            after_publish(published)
        except Exception as exc:
            warnings.warn(f"snapshot published at {published}, but a follow-up step failed: {exc}")

    # Totals are read from the stored version, so they describe this run even
    # if another run commits a newer report later.
    aggs = [F.count("*").cast("bigint").alias("total_vins")]
    aggs += [F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f.replace("_flag", "_count"))
             for f in profile.flag_columns]
    if {"dms", "floorplan"} <= set(profile.feeds):
        aggs.append(F.count_if(F.expr(FLOORPLAN_RISK.condition)).cast("bigint")
                    .alias("floorplan_gap_count"))
    totals = stored.agg(*aggs)
    return totals.select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"), *totals.columns)


def refresh_locations(spark: SparkSession, profile: Profile) -> dict[str, str]:
    """Default locations for ``profile``, the same in every run of a cluster."""
    root = f"{storage.lasting_root(spark)}/vinrecon/{profile.name}"
    return {"publish_location": f"{root}/published",
            "report_location": f"{root}/exception_report",
            "quarantine_location": f"{root}/quarantine"}
