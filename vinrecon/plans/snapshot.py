"""Dashboard snapshots: every section from one reconciled report, as one row,
as one JSON document, and published atomically.

A snapshot is assembled without collecting anything to the driver and
without cross joins. Sections that read only flags, status and counts are
computed from the report's roll-up by flags and status (at most one row per
flag combination), which Spark builds with one scan and one small shuffle and
reuses across those sections; only the attribute sections scan the report. Each section is reduced to a one-row frame holding
one column (a list section becomes an ordered ``array<struct>`` through
``sort_array(collect_list(struct(position, ...)))``, bounded by its top-k),
the one-row frames are unioned, and a final global ``first(ignorenulls)``
gathers the columns side by side.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.operators import metrics
from vinrecon.plans import storage
from vinrecon.profiles import Profile

#: Format of the run time in the snapshot (ISO-8601, microseconds, no zone).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

DOCUMENT_NAME = "dashboard_data.json"

#: List sections that are ordered by a position, which the snapshot itself leaves out.
POSITIONED = ("exception_summary", "combination_matrix", "make_distribution", "aging")


def _list_section(df: DataFrame, name: str, columns: Sequence[str], order: str = "position") -> DataFrame:
    packed = df.agg(F.sort_array(F.collect_list(F.struct(order, *[c for c in columns if c != order])))
                    .alias("items"))
    return packed.select(F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in columns]))
                         .alias(name))


def _record_section(df: DataFrame, name: str, fields: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    if fields is None:
        fields = [(c, c) for c in df.columns]
    return df.select(F.struct(*[F.col(src).alias(dst) for dst, src in fields]).alias(name))


def _literal_section(spark: SparkSession, name: str, value: Column) -> DataFrame:
    return spark.range(1).select(value.alias(name))


def _gather(spark: SparkSession, sections: list[DataFrame], order: Sequence[str]) -> DataFrame:
    """Put several one-row, one-column frames side by side in one row."""
    union = None
    for s in sections:
        union = s if union is None else union.unionByName(s, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in order])


def _as_of_text(as_of: dt.datetime) -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp_ntz"), TIMESTAMP_FORMAT)


def dashboard(spark: SparkSession, report: DataFrame, as_of: dt.datetime, profile: Profile) -> DataFrame:
    """The dashboard row of ``profile``: its ``sections``, in that order.

    ``exposures`` stands for one ``{count, value}`` record per exposure, while
    ``impact`` holds all of them in one record.
    """
    flags = profile.flag_columns
    rollup, w = metrics.flag_rollup(report, flags), "vehicles"
    sample = [F.coalesce(c, F.lit(metrics.UNKNOWN)).alias(c) if c in ("make", "model") else F.col(c)
              for c in profile.sample_columns]
    builders: dict[str, Callable[[str], DataFrame]] = {
        "exception_summary": lambda name: _list_section(
            metrics.exception_summary(rollup, w), name, ["position", "status", "priority", "vehicle_count", "percentage"]),
        "summary": lambda name: _record_section(metrics.source_totals(rollup, flags, w), name),
        "combination_matrix": lambda name: _list_section(
            metrics.top_combinations(rollup, flags, profile.top_combinations, w), name,
            ["position", *flags, "vehicle_count"]),
        "make_distribution": lambda name: _list_section(
            metrics.make_distribution(report, profile.top_makes), name,
            ["position", "make", "total_vehicles", "high_priority_exceptions"]),
        "financial": lambda name: _record_section(metrics.financial_metrics(report), name),
        "aging": lambda name: _list_section(
            metrics.aging_distribution(report), name, ["position", "age_bucket", "vehicle_count", "avg_price"]),
        "impact": lambda name: _record_section(metrics.impact_summary(rollup, profile.exposures, w), name),
        "critical_vins": lambda name: _list_section(
            metrics.critical_sample(report, profile.critical_sample, sample), name, profile.sample_columns, order="vin"),
        "last_updated": lambda name: _literal_section(spark, name, _as_of_text(as_of)),
        "generated_by": lambda name: _literal_section(spark, name, F.lit(profile.generated_by)),
        "sources": lambda name: _literal_section(spark, name, F.array(*[F.lit(f) for f in profile.feeds])),
    }
    impact = metrics.impact_summary(rollup, profile.exposures, w) if profile.exposures else None
    sections: dict[str, DataFrame] = {}
    for name in profile.sections:
        if name == "exposures":
            for e in profile.exposures:
                sections[e.name] = _record_section(impact, e.name, [("count", f"{e.name}_count"),
                                                                    ("value", f"{e.name}_value")])
        else:
            sections[name] = builders[name](name)
    row = _gather(spark, list(sections.values()), list(sections))
    return _strip_positions(row, [c for c in POSITIONED if c in sections])


def _keep_fields(fields: Sequence[str]):
    # A one-argument function: transform() passes the index to two-argument ones.
    def keep(x: Column) -> Column:
        return F.struct(*[x[f].alias(f) for f in fields])
    return keep


def _strip_positions(row: DataFrame, lists: Sequence[str]) -> DataFrame:
    cols = []
    for c in row.columns:
        if c in lists:
            fields = [f.name for f in row.schema[c].dataType.elementType.fields if f.name != "position"]
            cols.append(F.transform(c, _keep_fields(fields)).alias(c))
        else:
            cols.append(F.col(c))
    return row.select(*cols)


def to_json_document(snapshot: DataFrame) -> DataFrame:
    """The snapshot row as one JSON object in column ``json``; nested records
    become objects, lists arrays in order, and null fields are kept."""
    return snapshot.select(
        F.to_json(F.struct(*snapshot.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_document(spark: SparkSession, document: DataFrame, folder: str) -> str:
    """Write the one-row ``json`` frame as a single text file in a new folder
    and return that file's path."""
    document.coalesce(1).write.mode("errorifexists").text(folder)
    files = storage.part_files(spark, folder, ".txt")
    if len(files) != 1:
        raise RuntimeError(f"expected one document file in {folder}, found {len(files)}")
    return files[0]


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a document file back as one row, column ``json``."""
    return spark.read.option("wholetext", "true").text(path).select(F.col("value").alias("json"))


def publish(spark: SparkSession, document: DataFrame, location: str,
            name: str = DOCUMENT_NAME) -> str:
    """Replace the document at ``location``/``name`` only once the new one is
    complete: it is written to a staging folder (any failure stops here and
    leaves the published document untouched), then renamed over the
    published file in one step. Returns the published path."""
    staging = f"{location.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    written = write_document(spark, document, staging)
    target = f"{location.rstrip('/')}/{name}"
    storage.replace_file(spark, written, target)
    storage.remove_own_folder(spark, staging)
    return target
