"""The reconciliation: which systems know each vehicle, and what they say.

Every feed is reduced to ``(vin, bit, dms record, listing record)`` rows and
all feeds are unioned, so the whole reconciliation is one ``groupBy("vin")``:
one shuffle, whatever the number of feeds. ``bit_or`` builds the presence
mask, and ``max`` over a struct whose leading fields are the ordering keys
picks each vehicle's latest dealer-system record and listing state in the same
aggregate. Both aggregates are partial on the map side, so a vehicle that
holds a large share of one feed's rows (a relisted demo car) reaches the
shuffle as one row per map task, not as millions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinrecon.functions.keys import clean_key
from vinrecon.profiles import ALL_SOURCES, DMS, FEEDS, LISTING, UNIVERSE, Profile, Rule
from vinrecon.sources.feeds import Sources
from vinrecon.sources.schemas import TABLES

#: Fields of the dealer-system record kept per vehicle; the first two order it.
DMS_RECORD = ("updated_at", "stock_row_id", "dealer_id", "stock_no", "make", "model",
              "model_year", "new_used", "unit_cost", "received_on")

#: Fields of the listing state kept per vehicle; the first three order it.
LISTING_STATE = ("updated_at", "list_price", "age_days", "listing_id", "dealer_id")

#: What the report itself needs of both, ordering fields included.
REPORT_FIELDS = {"dms_rec": ("updated_at", "stock_row_id", "make", "model", "model_year"),
                 "lst_rec": ("updated_at", "list_price", "age_days")}
ALL_FIELDS = {"dms_rec": DMS_RECORD, "lst_rec": LISTING_STATE}

#: The report's attributes and the record each is taken from.
ATTRIBUTES = {"make": "dms_rec", "model": "dms_rec", "model_year": "dms_rec",
              "list_price": "lst_rec", "age_days": "lst_rec"}


def listing_state(df: DataFrame) -> Column:
    """Struct whose ``max`` is the surviving listing: first by updated_at, then
    list_price, then age_days, each descending with nulls last."""
    return F.struct(*[F.col(c) for c in LISTING_STATE])


def _feed_names(profile: Profile | None, feeds: Iterable[str] | None,
                universe: bool) -> list[str]:
    names = list(profile.feeds) if profile is not None else list(feeds or FEEDS)
    use_universe = profile.use_universe if profile is not None else universe
    ordered = sorted(names, key=lambda n: FEEDS[n].bit)
    return ordered + ([UNIVERSE.name] if use_universe else [])


def _presence_rows(sources: Sources, names: list[str],
                   fields: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Union of ``(vin, bit[, dms_rec, lst_rec])`` over the keyed rows of ``names``.

    The record columns are only built for the feeds among ``names``; their
    types come from the declared schemas, so other tables are never read."""
    owners = {"dms_rec": DMS, "lst_rec": LISTING}
    records = {col: own for col, own in (fields or {}).items() if owners[col].name in names}
    frames = []
    for name in names:
        feed = ALL_SOURCES[name]
        df = sources.feed(feed)
        cols = [clean_key("vin").alias("vin"), F.lit(feed.bit).alias("bit")]
        for col, own in records.items():
            value = (F.struct(*own) if feed == owners[col]
                     else F.lit(None).cast(_struct_type(own, owners[col].table)))
            cols.append(value.alias(col))
        frames.append(df.select(*cols).where(F.col("vin").isNotNull()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _struct_type(fields: tuple[str, ...], table: str) -> T.StructType:
    declared = {f.name: f.dataType for f in TABLES[table].fields}
    return T.StructType([T.StructField(f, declared[f]) for f in fields])


def _flag_columns(names: list[str]) -> list[Column]:
    return [((F.col("mask").bitwiseAND(F.lit(FEEDS[n].bit)) != 0).cast("int")).alias(f"{n}_flag")
            for n in names if n in FEEDS]


def key_universe(sources: Sources, feeds: Iterable[str] | None = None,
                 universe: bool = True) -> DataFrame:
    """Every clean key known to ``feeds`` (and the VIN master), once."""
    names = _feed_names(None, feeds, universe)
    return _presence_rows(sources, names).select("vin").distinct()


def presence_flags(sources: Sources, profile: Profile | None = None,
                   feeds: Iterable[str] | None = None, universe: bool = True) -> DataFrame:
    """One row per known key: a 0/1 flag per feed and the bit ``mask``.

    A flag is 1 when any row of the feed carries the key, whatever the row's
    other columns say; the VIN master adds keys and sets no flag.
    """
    names = _feed_names(profile, feeds, universe)
    grouped = (_presence_rows(sources, names)
               .groupBy("vin").agg(F.bit_or("bit").cast("int").alias("mask")))
    return grouped.select("vin", *_flag_columns(names), "mask")


def attribute_enrichment(sources: Sources, profile: Profile | None = None,
                         feeds: Iterable[str] | None = None, universe: bool = True,
                         keep_records: bool = False, attributes: Iterable[str] = tuple(ATTRIBUTES)) -> DataFrame:
    """Presence flags plus make, model and year from the vehicle's latest
    dealer-system record and price and age from its surviving listing.

    Attributes stay null when the owning feed lacks the key or is not among
    the feeds; no default label is applied here. With ``keep_records`` the whole chosen records
    are kept as ``dms_rec`` and ``lst_rec`` for callers that need more fields;
    callers that need less name their ``attributes``, and only those are read.
    """
    unread = set(ATTRIBUTES) - set(attributes) - {"list_price", "age_days"}  # those two order the listings
    fields = ALL_FIELDS if keep_records else {
        record: tuple(f for f in own if f not in unread) for record, own in REPORT_FIELDS.items()}
    names = _feed_names(profile, feeds, universe)
    return enriched(vehicle_states(sources, names, fields), names, attributes, keep_records)


def vehicle_states(sources: Sources, names: list[str],
                   fields: dict[str, tuple[str, ...]] = REPORT_FIELDS) -> DataFrame:
    """``vin, mask, dms_rec, lst_rec``: all that the report needs of each key known to the feeds ``names``.

    The states of one key over different rows merge into its state over all of
    them: the masks by ``bit_or``, the records by ``max``.
    """
    aggs = [F.bit_or("bit").cast("int").alias("mask")]
    if DMS.name in names:
        aggs.append(F.max("dms_rec").alias("dms_rec"))
    if LISTING.name in names:
        aggs.append(F.max("lst_rec").alias("lst_rec"))
    grouped = _presence_rows(sources, names, fields).groupBy("vin").agg(*aggs)
    # A profile without the dealer system or the listing feed has null attributes.
    if DMS.name not in names:
        grouped = grouped.withColumn("dms_rec", F.lit(None).cast(_struct_type(fields["dms_rec"], DMS.table)))
    if LISTING.name not in names:
        grouped = grouped.withColumn(
            "lst_rec", F.lit(None).cast(_struct_type(fields["lst_rec"], LISTING.table)))
    return grouped


def enriched(states: DataFrame, names: list[str], attributes: Iterable[str] = tuple(ATTRIBUTES),
             keep_records: bool = False) -> DataFrame:
    """Flags per feed and attributes from the ``states`` of :func:`vehicle_states`."""
    cols = ["vin", *_flag_columns(names), *[F.col(f"{ATTRIBUTES[a]}.{a}").alias(a) for a in attributes]]
    if keep_records:
        cols += ["dms_rec", "lst_rec"]
    return states.select(*cols)


def status_columns(rules: Iterable[Rule]) -> tuple[Column, Column]:
    """First-match ``status`` and ``priority`` columns folded from ``rules``."""
    rules = list(rules)
    status = priority = None
    for rule in rules[:-1]:
        cond = F.expr(rule.condition)
        if status is None:
            status = F.when(cond, F.lit(rule.status))
            priority = F.when(cond, F.lit(rule.priority))
        else:
            status = status.when(cond, F.lit(rule.status))
            priority = priority.when(cond, F.lit(rule.priority))
    last = rules[-1]
    if status is None:
        return F.lit(last.status), F.lit(last.priority).cast("int")
    return status.otherwise(F.lit(last.status)), priority.otherwise(F.lit(last.priority)).cast("int")


def exception_report(sources: Sources, profile: Profile, keep_records: bool = False,
                     attributes: Iterable[str] = tuple(ATTRIBUTES)) -> DataFrame:
    """The reconciled report of ``profile``: one row per key with flags,
    attributes, and the first matching status rule with its priority."""
    vehicles = attribute_enrichment(sources, profile, keep_records=keep_records, attributes=attributes)
    return with_status(vehicles, profile, attributes, keep_records)


def with_status(vehicles: DataFrame, profile: Profile, attributes: Iterable[str] = tuple(ATTRIBUTES),
                keep_records: bool = False) -> DataFrame:
    """The report's columns: flags and attributes of ``vehicles``, then the first matching rule's status and priority."""
    status, priority = status_columns(profile.rules)
    report_cols = ["vin", *profile.flag_columns, *attributes]
    extra = ["dms_rec", "lst_rec"] if keep_records else []
    return vehicles.select(*report_cols, status.alias("status"), priority.alias("priority"), *extra)


def feed_names(profile: Profile) -> list[str]:
    """The sources that ``profile`` reads, the VIN master last."""
    return _feed_names(profile, None, profile.use_universe)


def apply_rules(flags: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add status and priority to any frame carrying the flag columns."""
    status, priority = status_columns(rules)
    return flags.withColumn("status", status).withColumn("priority", priority)
