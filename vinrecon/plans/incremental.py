"""Keep the exception report current from new feed rows alone.

What the report needs of a vehicle (which systems know it, its latest dealer
record and listing) merges: the state over old and new rows is made of the state
over each. So the states are stored, and a refresh reads only the rows that came
since, folds them per vehicle and merges them in.

The table is bucketed and sorted by VIN. Spark then shuffles the few new states
to the buckets they belong to and merges bucket by bucket; the stored vehicles,
however many, stay where they are. Every refresh writes a new version and makes
it current in one step, so one that fails or is repeated leaves readers the
version before: merging the same rows twice changes nothing.

Rows that a feed takes back are not undone by later ones; a full refresh, with
:func:`start`, drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.operators.reconcile import enriched, feed_names, vehicle_states, with_status
from vinrecon.plans import storage
from vinrecon.profiles import Profile
from vinrecon.sources.feeds import Sources

#: Buckets of a table of vehicles, each merged by one task; some millions of vehicles a bucket are fine.
BUCKETS = 64


def _place(location: str, buckets: int) -> str:
    """The table's folder; it names the number of buckets, which a reader must know."""
    return f"{location.rstrip('/')}/buckets-{buckets}"


def _write(states: DataFrame, location: str, buckets: int) -> None:
    version, folder = storage.new_version_folder(_place(location, buckets))
    name = f"vehicle_states_{uuid.uuid4().hex}"
    states.write.bucketBy(buckets, "vin").sortBy("vin").format("parquet").option("path", folder).saveAsTable(name)
    states.sparkSession.sql(f"DROP TABLE {name}")  # only the name: the files belong to the version
    storage.commit_version(states.sparkSession, _place(location, buckets), version)


def stored_states(spark: SparkSession, location: str, buckets: int = BUCKETS) -> DataFrame:
    """The current states at ``location``, known to Spark as bucketed by VIN."""
    folder = storage.current_version(spark, _place(location, buckets))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
    name = f"vehicle_states_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (vin) SORTED BY (vin) "
              f"INTO {buckets} BUCKETS LOCATION '{folder}'")
    states = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return states


def start(sources: Sources, profile: Profile, location: str, buckets: int = BUCKETS) -> None:
    """Store the states over all rows of ``sources`` anew."""
    _write(vehicle_states(sources, feed_names(profile)).repartition(buckets, "vin"), location, buckets)


def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The states over the rows behind ``stored`` or ``new``.

    Where ``new`` is partitioned as ``stored`` is bucketed, only it is shuffled.
    """
    old, add = (states.select("vin", F.struct("mask", "dms_rec", "lst_rec").alias(name))
                for states, name in ((stored, "old"), (new, "add")))
    mask = F.coalesce("old.mask", F.lit(0)).bitwiseOR(F.coalesce("add.mask", F.lit(0)))
    return old.join(add, "vin", "full").select(
        "vin", mask.alias("mask"), *[F.greatest(f"old.{r}", f"add.{r}").alias(r) for r in ("dms_rec", "lst_rec")])


def refresh(new_rows: Sources, profile: Profile, location: str, buckets: int = BUCKETS) -> None:
    """Merge the rows that came since the last refresh into the states at ``location``."""
    new = vehicle_states(new_rows, feed_names(profile)).repartition(buckets, "vin")
    _write(merged(stored_states(new_rows.spark, location, buckets), new), location, buckets)


def current_report(spark: SparkSession, profile: Profile, location: str, buckets: int = BUCKETS) -> DataFrame:
    """The exception report of the states at ``location``; a scan without a shuffle."""
    return with_status(enriched(stored_states(spark, location, buckets), feed_names(profile)), profile)
