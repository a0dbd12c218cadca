"""Feeds, status rules, exposures and the two standard reconciliation profiles.

Everything that differs between the four-system and the five-system report is
configuration held here; the operators take a :class:`Profile` and never branch
on which one it is.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """One source system's export.

    ``bit`` is the feed's weight in the presence mask; the VIN master sets no
    bit (0): it only adds keys.
    """

    name: str
    table: str
    row_id: str | None
    bit: int


# Source systems, in mask-bit order: dealer stock, online listings, GPS units,
# factory allocations, floorplan financing; then the VIN master.
DMS = Feed("dms", "dms_stock", "stock_row_id", 1)
LISTING = Feed("listing", "web_listings", "listing_row_id", 2)
TRACKER = Feed("tracker", "gps_units", "unit_row_id", 4)
OEM = Feed("oem", "oem_allocations", "allocation_id", 8)
FLOORPLAN = Feed("floorplan", "floorplan_notes", "note_id", 16)
UNIVERSE = Feed("universe", "vin_master", None, 0)

FEEDS: dict[str, Feed] = {f.name: f for f in (DMS, LISTING, TRACKER, OEM, FLOORPLAN)}
ALL_SOURCES: dict[str, Feed] = {**FEEDS, UNIVERSE.name: UNIVERSE}


@dataclass(frozen=True)
class Rule:
    """A status assigned when ``condition`` holds and no earlier rule did.

    ``condition`` is a Spark SQL predicate over the ``<feed>_flag`` columns;
    ``None`` marks the catch-all rule, which must come last.
    """

    status: str
    priority: int
    condition: str | None


@dataclass(frozen=True)
class Exposure:
    """A money exposure: vehicles matching ``condition`` times ``unit_value``.

    Exposures test flags, not statuses, so two exposures can count the same
    vehicle and are never added together.
    """

    name: str
    condition: str
    unit_value: int


# The four-system status rules, first match wins.
FOUR_SOURCE_RULES: tuple[Rule, ...] = (
    Rule("allocated_not_in_dms", 1, "dms_flag = 0 AND oem_flag = 1"),
    Rule("not_listed", 2, "dms_flag = 1 AND listing_flag = 0"),
    Rule("ghost_listing", 2, "dms_flag = 0 AND listing_flag = 1"),
    Rule("not_tracked", 3, "dms_flag = 1 AND tracker_flag = 0"),
    Rule("aligned", 4, "dms_flag = 1 AND listing_flag = 1 AND tracker_flag = 1"),
    Rule("review", 4, None),
)

# Five systems: financed vehicles missing from stock rank ahead of every other rule.
FIVE_SOURCE_RULES: tuple[Rule, ...] = (
    Rule("financed_not_in_dms", 1, "dms_flag = 0 AND floorplan_flag = 1"),
) + FOUR_SOURCE_RULES

# Dollar values per vehicle used to price each gap.
NOT_MARKETED = Exposure("not_marketed", "dms_flag = 1 AND listing_flag = 0", 35000)
NO_TRACKING = Exposure("no_tracking", "dms_flag = 1 AND tracker_flag = 0", 45000)
OEM_RISK = Exposure("oem_risk", "dms_flag = 0 AND oem_flag = 1", 40000)
FLOORPLAN_RISK = Exposure("floorplan_risk", "dms_flag = 0 AND floorplan_flag = 1", 35000)

#: Monthly financing rate applied to unmarketed stock value.
MONTHLY_CARRYING_RATE = 0.015

#: Inclusive upper bounds, in days, of the listing age buckets.
AGE_BUCKET_BOUNDS: tuple[int, ...] = (30, 60, 90)


@dataclass(frozen=True)
class Profile:
    """A reconciliation: which feeds, which rules, and what its dashboard shows.

    ``sections`` names the dashboard's sections in order (see
    :func:`vinrecon.plans.snapshot.dashboard`), ``sample_columns`` what its
    critical sample shows of each vehicle.
    """

    name: str
    feeds: tuple[str, ...]
    rules: tuple[Rule, ...]
    exposures: tuple[Exposure, ...] = ()
    use_universe: bool = True
    top_combinations: int = 15
    critical_sample: int = 20
    top_makes: int = 10
    generated_by: str = "vinrecon"
    sections: tuple[str, ...] = ("exception_summary", "summary", "combination_matrix", "exposures",
                                 "critical_vins", "last_updated", "generated_by", "sources")
    sample_columns: tuple[str, ...] = ("vin", "status")

    def __post_init__(self) -> None:
        unknown = [f for f in self.feeds if f not in FEEDS]
        if unknown:
            raise ValueError(f"unknown feeds {unknown}; known: {list(FEEDS)}")
        if not self.rules or self.rules[-1].condition is not None:
            raise ValueError("the last rule must be the catch-all (condition=None)")
        if any(r.condition is None for r in self.rules[:-1]):
            raise ValueError("only the last rule may be the catch-all")

    @property
    def feed_objects(self) -> list[Feed]:
        return sorted((FEEDS[f] for f in self.feeds), key=lambda f: f.bit)

    @property
    def flag_columns(self) -> list[str]:
        return [f"{f.name}_flag" for f in self.feed_objects]

    @property
    def tables(self) -> list[str]:
        tables = [f.table for f in self.feed_objects]
        return tables + ([UNIVERSE.table] if self.use_universe else [])


FOUR_SOURCE = Profile(
    name="four_source",
    feeds=("dms", "listing", "tracker", "oem"),
    rules=FOUR_SOURCE_RULES,
    exposures=(NOT_MARKETED, NO_TRACKING, OEM_RISK),
    top_combinations=15,
    critical_sample=20,
    sections=("exception_summary", "summary", "combination_matrix", "make_distribution", "financial",
              "aging", "impact", "critical_vins", "last_updated", "generated_by"),
    sample_columns=("vin", "make", "model", "model_year", "status"),
)

FIVE_SOURCE = Profile(
    name="five_source",
    feeds=("dms", "listing", "tracker", "oem", "floorplan"),
    rules=FIVE_SOURCE_RULES,
    exposures=(FLOORPLAN_RISK, NOT_MARKETED, NO_TRACKING, OEM_RISK),
    top_combinations=20,
    critical_sample=25,
    sample_columns=("vin", "floorplan_flag", "oem_flag", "status"),
)
