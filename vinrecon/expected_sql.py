"""Expected results of the jobs, stated as plain SQL (DuckDB dialect).

Each constant is a self-contained query over the raw tables registered as
views under their table names. The statements are written straight from the
definitions of the results, with window functions and joins instead of the
single-aggregate plans of :mod:`vinrecon.operators`, so a test that compares
a job with its statement checks the job against an independent formulation.
"""

from __future__ import annotations

# Characters trimmed from keys: space, tab, CR, LF.
_PAD = "' ' || chr(9) || chr(13) || chr(10)"


def _clean(col: str) -> str:
    return f"nullif(upper(trim({col}, {_PAD})), '')"


# Feed tables with their presence bits; the VIN master sets no bit.
_FEED_BITS = {
    "dms_stock": 1, "web_listings": 2, "gps_units": 4, "oem_allocations": 8,
    "floorplan_notes": 16, "vin_master": 0,
}
_FOUR = ("dms_stock", "web_listings", "gps_units", "oem_allocations", "vin_master")
_FIVE = tuple(_FEED_BITS)


def _flags_cte(tables: tuple[str, ...]) -> str:
    union = "\n    UNION ALL ".join(
        f"SELECT {_clean('vin')} AS vin, {_FEED_BITS[t]} AS bit FROM {t}" for t in tables)
    return f"""keyed AS (
    {union}
),
flags AS (
    SELECT vin,
           max(CASE WHEN bit = 1 THEN 1 ELSE 0 END) AS dms_flag,
           max(CASE WHEN bit = 2 THEN 1 ELSE 0 END) AS listing_flag,
           max(CASE WHEN bit = 4 THEN 1 ELSE 0 END) AS tracker_flag,
           max(CASE WHEN bit = 8 THEN 1 ELSE 0 END) AS oem_flag,
           max(CASE WHEN bit = 16 THEN 1 ELSE 0 END) AS floorplan_flag
    FROM keyed WHERE vin IS NOT NULL GROUP BY vin
)"""


_DMS_LATEST = f"""dms_ranked AS (
    SELECT *, {_clean('vin')} AS cvin,
           row_number() OVER (PARTITION BY {_clean('vin')}
                              ORDER BY updated_at DESC NULLS LAST, stock_row_id DESC) AS rn,
           count(DISTINCT stock_row_id) OVER (PARTITION BY {_clean('vin')}) AS record_count
    FROM dms_stock WHERE {_clean('vin')} IS NOT NULL
),
dms_latest AS (SELECT * EXCLUDE (vin, rn) RENAME (cvin AS vin) FROM dms_ranked WHERE rn = 1)"""

_LISTING_LATEST = f"""listing_ranked AS (
    SELECT *, {_clean('vin')} AS cvin,
           row_number() OVER (PARTITION BY {_clean('vin')}
                              ORDER BY updated_at DESC NULLS LAST, list_price DESC NULLS LAST,
                                       age_days DESC NULLS LAST) AS rn,
           count(DISTINCT listing_row_id) OVER (PARTITION BY {_clean('vin')}) AS update_count
    FROM web_listings WHERE {_clean('vin')} IS NOT NULL
),
listing_latest AS (SELECT * EXCLUDE (vin, rn) RENAME (cvin AS vin) FROM listing_ranked WHERE rn = 1)"""

_RULES_4 = """
        WHEN dms_flag = 0 AND oem_flag = 1 THEN 'allocated_not_in_dms|1'
        WHEN dms_flag = 1 AND listing_flag = 0 THEN 'not_listed|2'
        WHEN dms_flag = 0 AND listing_flag = 1 THEN 'ghost_listing|2'
        WHEN dms_flag = 1 AND tracker_flag = 0 THEN 'not_tracked|3'
        WHEN dms_flag = 1 AND listing_flag = 1 AND tracker_flag = 1 THEN 'aligned|4'
        ELSE 'review|4'"""
_RULES_5 = """
        WHEN dms_flag = 0 AND floorplan_flag = 1 THEN 'financed_not_in_dms|1'""" + _RULES_4


def _report_ctes(tables: tuple[str, ...], rules: str, flag_cols: str) -> str:
    return f"""{_flags_cte(tables)},
{_DMS_LATEST},
{_LISTING_LATEST},
ruled AS (
    SELECT f.vin, {flag_cols}, d.make, d.model, d.model_year, l.list_price, l.age_days,
           CASE {rules}
           END AS rule
    FROM flags f LEFT JOIN dms_latest d ON d.vin = f.vin LEFT JOIN listing_latest l ON l.vin = f.vin
),
report AS (
    SELECT * EXCLUDE (rule), split_part(rule, '|', 1) AS status,
           CAST(split_part(rule, '|', 2) AS INTEGER) AS priority
    FROM ruled
)"""


_FLAGS_4 = "f.dms_flag, f.listing_flag, f.tracker_flag, f.oem_flag"
_FLAGS_5 = _FLAGS_4 + ", f.floorplan_flag"
_REPORT_4 = "WITH " + _report_ctes(_FOUR, _RULES_4, _FLAGS_4) + "\n"
_REPORT_5 = "WITH " + _report_ctes(_FIVE, _RULES_5, _FLAGS_5) + "\n"


def _pct(num: str, den: str) -> str:
    # Exact decimal arithmetic, rounded half away from zero to 2 places.
    return (f"CAST(round(CAST({num} AS DECIMAL(38,10)) * 100 / nullif({den}, 0), 2) AS DOUBLE)")


# Keys and flags ------------------------------------------------------------------

KEY_UNIVERSE_SQL = "WITH " + _flags_cte(_FIVE) + "\nSELECT vin FROM flags"

PRESENCE_FLAGS_SQL = "WITH " + _flags_cte(_FIVE) + """
SELECT vin, dms_flag, listing_flag, tracker_flag, oem_flag, floorplan_flag,
       dms_flag + 2 * listing_flag + 4 * tracker_flag + 8 * oem_flag + 16 * floorplan_flag AS mask
FROM flags"""

DMS_LATEST_RECORD_SQL = "WITH " + _DMS_LATEST + """
SELECT vin, stock_row_id, dealer_id, stock_no, make, model, model_year, new_used, unit_cost,
       updated_at, record_count
FROM dms_latest"""

LISTING_LATEST_STATE_SQL = "WITH " + _LISTING_LATEST + """
SELECT vin, list_price, age_days, updated_at, update_count FROM listing_latest"""

ATTRIBUTE_ENRICHMENT_SQL = _REPORT_5 + """
SELECT vin, dms_flag, listing_flag, tracker_flag, oem_flag, floorplan_flag, make, model,
       model_year, list_price, age_days
FROM report"""

# Reports -------------------------------------------------------------------------

EXCEPTION_REPORT_4_SQL = _REPORT_4 + "SELECT * FROM report"
EXCEPTION_REPORT_5_SQL = _REPORT_5 + "SELECT * FROM report"
CRITICAL_EXCEPTIONS_4_SQL = _REPORT_4 + "SELECT * FROM report WHERE priority = 1"
CRITICAL_EXCEPTIONS_5_SQL = _REPORT_5 + "SELECT * FROM report WHERE priority = 1"
REVIEW_QUEUE_4_SQL = _REPORT_4 + "SELECT * FROM report WHERE status = 'review'"
REVIEW_QUEUE_5_SQL = _REPORT_5 + "SELECT * FROM report WHERE status = 'review'"


def _summary(report: str) -> str:
    return report + f""", counts AS (
    SELECT status, priority, count(*) AS vehicle_count FROM report GROUP BY status, priority
)
SELECT CAST(row_number() OVER (ORDER BY priority, vehicle_count DESC, status) AS INTEGER) AS position,
       status, priority, vehicle_count,
       {_pct('vehicle_count', '(SELECT sum(vehicle_count) FROM counts)')} AS percentage
FROM counts"""


EXCEPTION_SUMMARY_4_SQL = _summary(_REPORT_4)
EXCEPTION_SUMMARY_5_SQL = _summary(_REPORT_5)

SOURCE_TOTALS_4_SQL = _REPORT_4 + """
SELECT count(*) AS total_vins, coalesce(sum(dms_flag), 0)::BIGINT AS dms_count,
       coalesce(sum(listing_flag), 0)::BIGINT AS listing_count,
       coalesce(sum(tracker_flag), 0)::BIGINT AS tracker_count,
       coalesce(sum(oem_flag), 0)::BIGINT AS oem_count
FROM report"""

SOURCE_TOTALS_5_SQL = _REPORT_5 + """
SELECT count(*) AS total_vins, coalesce(sum(dms_flag), 0)::BIGINT AS dms_count,
       coalesce(sum(listing_flag), 0)::BIGINT AS listing_count,
       coalesce(sum(tracker_flag), 0)::BIGINT AS tracker_count,
       coalesce(sum(oem_flag), 0)::BIGINT AS oem_count,
       coalesce(sum(floorplan_flag), 0)::BIGINT AS floorplan_count
FROM report"""

_F4 = "dms_flag, listing_flag, tracker_flag, oem_flag"
_F5 = _F4 + ", floorplan_flag"

COMBINATION_MATRIX_4_SQL = _REPORT_4 + f"SELECT {_F4}, count(*) AS vehicle_count FROM report GROUP BY {_F4}"
COMBINATION_MATRIX_5_SQL = _REPORT_5 + f"SELECT {_F5}, count(*) AS vehicle_count FROM report GROUP BY {_F5}"


def _top_combinations(report: str, flags: str, k: int) -> str:
    return report + f""", combos AS (SELECT {flags}, count(*) AS vehicle_count FROM report GROUP BY {flags}),
numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY vehicle_count DESC, {flags}) AS INTEGER) AS position, *
    FROM combos
)
SELECT position, {flags}, vehicle_count FROM numbered WHERE position <= {k}"""


TOP_COMBINATIONS_4_SQL = _top_combinations(_REPORT_4, _F4, 15)
TOP_COMBINATIONS_5_SQL = _top_combinations(_REPORT_5, _F5, 20)

# Dashboard figures ------------------------------------------------------------------

HEADLINE_KPIS_SQL = _REPORT_4 + f"""
SELECT count(*) AS total_vins, 4 AS feed_count,
       count(*) FILTER (WHERE status = 'aligned') AS aligned_count,
       coalesce({_pct("count(*) FILTER (WHERE status = 'aligned')", 'count(*)')}, 0) AS aligned_pct,
       count(*) FILTER (WHERE priority = 1) AS critical_count
FROM report"""

MAKE_DISTRIBUTION_SQL = _REPORT_4 + """, makes AS (
    SELECT make, count(*) AS total_vehicles,
           count(*) FILTER (WHERE priority IN (1, 2)) AS high_priority_exceptions
    FROM report WHERE dms_flag = 1 GROUP BY make
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY total_vehicles DESC, make ASC NULLS FIRST) AS INTEGER)
               AS position, *
    FROM makes
)
SELECT position, coalesce(make, 'Unknown') AS make, total_vehicles, high_priority_exceptions
FROM numbered WHERE position <= 10"""

FINANCIAL_METRICS_SQL = _REPORT_4 + """, priced AS (SELECT * FROM report WHERE list_price > 0)
SELECT coalesce(CAST(round(avg(CAST(list_price AS DECIMAL(38,10))), 0) AS DOUBLE), 0) AS avg_price,
       coalesce(CAST(round(sum(list_price) FILTER (WHERE dms_flag = 1), 0) AS DOUBLE), 0)
           AS marketed_value,
       coalesce(CAST(round(avg(CAST(age_days AS DECIMAL(38,10))), 1) AS DOUBLE), 0) AS avg_age_days
FROM priced"""

AGING_DISTRIBUTION_SQL = _REPORT_4 + """, bucketed AS (
    SELECT CASE WHEN age_days <= 30 THEN 1 WHEN age_days <= 60 THEN 2
                WHEN age_days <= 90 THEN 3 ELSE 4 END AS position, list_price
    FROM report WHERE list_price > 0 AND age_days IS NOT NULL
)
SELECT CAST(position AS INTEGER) AS position,
       CASE position WHEN 1 THEN '0-30 days' WHEN 2 THEN '31-60 days'
                     WHEN 3 THEN '61-90 days' ELSE '90+ days' END AS age_bucket,
       count(*) AS vehicle_count,
       CAST(round(avg(CAST(list_price AS DECIMAL(38,10))), 0) AS DOUBLE) AS avg_price
FROM bucketed GROUP BY position"""


def _exposure(report: str, condition: str, unit: int) -> str:
    return report + f"""
SELECT count(*) FILTER (WHERE {condition}) AS vehicle_count,
       CAST(count(*) FILTER (WHERE {condition}) * {unit} AS BIGINT) AS value
FROM report"""


EXPOSURE_NOT_MARKETED_SQL = _exposure(_REPORT_4, "dms_flag = 1 AND listing_flag = 0", 35000)
EXPOSURE_NO_TRACKING_SQL = _exposure(_REPORT_4, "dms_flag = 1 AND tracker_flag = 0", 45000)
EXPOSURE_OEM_SQL = _exposure(_REPORT_4, "dms_flag = 0 AND oem_flag = 1", 40000)
EXPOSURE_FLOORPLAN_SQL = _exposure(_REPORT_5, "dms_flag = 0 AND floorplan_flag = 1", 35000)

IMPACT_SUMMARY_SQL = _REPORT_4 + """, c AS (
    SELECT count(*) FILTER (WHERE dms_flag = 1 AND listing_flag = 0) AS nm,
           count(*) FILTER (WHERE dms_flag = 1 AND tracker_flag = 0) AS nt,
           count(*) FILTER (WHERE dms_flag = 0 AND oem_flag = 1) AS oe
    FROM report
)
SELECT nm AS not_marketed_count, CAST(nm * 35000 AS BIGINT) AS not_marketed_value,
       nt AS no_tracking_count, CAST(nt * 45000 AS BIGINT) AS no_tracking_value,
       oe AS oem_risk_count, CAST(oe * 40000 AS BIGINT) AS oem_risk_value
FROM c"""

CARRYING_COST_SQL = _REPORT_4 + """, c AS (
    SELECT CAST(count(*) FILTER (WHERE dms_flag = 1 AND listing_flag = 0) * 35000 AS BIGINT) AS value
    FROM report
)
SELECT value, 0.015::DOUBLE AS monthly_rate, value * 0.015::DOUBLE AS monthly_cost FROM c"""

CRITICAL_SAMPLE_4_SQL = _REPORT_4 + """
SELECT vin, coalesce(make, 'Unknown') AS make, coalesce(model, 'Unknown') AS model, model_year, status
FROM report WHERE priority = 1 ORDER BY vin LIMIT 20"""

CRITICAL_SAMPLE_5_SQL = _REPORT_5 + """
SELECT vin, floorplan_flag, oem_flag, status FROM report WHERE priority = 1 ORDER BY vin LIMIT 25"""

STATUS_BY_MAKE_SQL = _REPORT_4 + """
SELECT make, status, priority, count(*) AS vehicle_count FROM report GROUP BY make, status, priority"""

# Gaps and work lists -------------------------------------------------------------------

_P5 = "WITH " + _flags_cte(_FIVE) + "\n"

NOT_MARKETED_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 1 AND listing_flag = 0"
NO_TRACKING_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 1 AND tracker_flag = 0"
OEM_NOT_RECEIVED_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 0 AND oem_flag = 1"
FLOORPLAN_WITHOUT_DMS_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 0 AND floorplan_flag = 1"
GHOST_LISTINGS_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 0 AND oem_flag = 0 AND listing_flag = 1"
CORE_ALIGNED_SQL = _P5 + "SELECT vin FROM flags WHERE dms_flag = 1 AND listing_flag = 1 AND tracker_flag = 1"

NOT_MARKETED_WORKLIST_SQL = "WITH " + _flags_cte(_FIVE) + ",\n" + _DMS_LATEST + """
SELECT f.vin, d.dealer_id, d.stock_no, d.make, d.model, d.model_year, d.new_used, d.received_on
FROM flags f JOIN dms_latest d ON d.vin = f.vin
WHERE f.dms_flag = 1 AND f.listing_flag = 0"""

NO_TRACKING_WORKLIST_SQL = "WITH " + _flags_cte(_FIVE) + ",\n" + _DMS_LATEST + """
SELECT f.vin, d.dealer_id, d.stock_no, d.make, d.model, d.model_year, f.listing_flag = 1 AS listed
FROM flags f JOIN dms_latest d ON d.vin = f.vin
WHERE f.dms_flag = 1 AND f.tracker_flag = 0"""

OEM_NOT_RECEIVED_DETAIL_SQL = "WITH " + _flags_cte(_FIVE) + f""",
alloc AS (
    SELECT *, {_clean('vin')} AS cvin,
           row_number() OVER (PARTITION BY {_clean('vin')}
                              ORDER BY allocated_at DESC, allocation_id DESC) AS rn,
           count(DISTINCT allocation_id) OVER (PARTITION BY {_clean('vin')}) AS allocations
    FROM oem_allocations WHERE {_clean('vin')} IS NOT NULL
)
SELECT f.vin, a.allocation_id, a.order_no, {_clean('a.dealer_code')} AS dealer_code, a.alloc_status,
       a.eta, a.make, a.model, a.model_year, a.allocations
FROM flags f JOIN alloc a ON a.cvin = f.vin AND a.rn = 1
WHERE f.dms_flag = 0 AND f.oem_flag = 1"""

FLOORPLAN_WITHOUT_DMS_DETAIL_SQL = "WITH " + _flags_cte(_FIVE) + f""",
notes AS (
    SELECT DISTINCT ON (cvin, note_id) * FROM (
        SELECT *, {_clean('vin')} AS cvin FROM floorplan_notes WHERE {_clean('vin')} IS NOT NULL)
),
per_vin AS (
    SELECT cvin, arg_max(note_id, (funded_at, note_id)) AS note_id,
           arg_max(lender, (funded_at, note_id)) AS lender,
           arg_max(dealer_id, (funded_at, note_id)) AS dealer_id,
           max(funded_at) AS funded_at,
           count(*) AS note_count,
           count(*) FILTER (WHERE paid_off_at IS NULL) AS open_notes,
           CAST(coalesce(sum(principal) FILTER (WHERE paid_off_at IS NULL), 0) AS DECIMAL(28,2))
               AS open_principal
    FROM notes GROUP BY cvin
)
SELECT f.vin, p.note_id, p.lender, p.dealer_id, p.funded_at, p.note_count, p.open_notes,
       p.open_principal
FROM flags f JOIN per_vin p ON p.cvin = f.vin
WHERE f.dms_flag = 0 AND f.floorplan_flag = 1"""

TRACKER_ONLY_UNITS_SQL = "WITH " + _flags_cte(_FIVE) + f""",
units AS (SELECT DISTINCT ON (unit_row_id) *, {_clean('vin')} AS cvin FROM gps_units)
SELECT u.unit_row_id, u.cvin AS vin, u.unit_serial, u.dealer_id, u.unit_state, u.installed_at,
       u.last_report_at
FROM units u JOIN flags f ON f.vin = u.cvin
WHERE f.tracker_flag = 1 AND f.dms_flag = 0 AND f.listing_flag = 0 AND f.oem_flag = 0
  AND f.floorplan_flag = 0"""

# Audits -----------------------------------------------------------------------------

# Feed name, table and row-id column of each feed; the VIN master has no row id.
_FEED_ROWS = (
    ("dms", "dms_stock", "stock_row_id"),
    ("listing", "web_listings", "listing_row_id"),
    ("tracker", "gps_units", "unit_row_id"),
    ("oem", "oem_allocations", "allocation_id"),
    ("floorplan", "floorplan_notes", "note_id"),
)
_UNIVERSE_ROWS = ("universe", "vin_master", None)


def _tagged(feeds) -> str:
    parts = []
    for name, table, row_id in feeds:
        rid = f"CAST({row_id} AS BIGINT)" if row_id else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{name}' AS feed, {rid} AS row_id, {_clean('vin')} AS vin, "
                     f"vin AS raw_vin FROM {table}")
    return "tagged AS (\n    " + "\n    UNION ALL ".join(parts) + "\n)"


FEED_SCAN_SQL = "WITH " + _tagged(_FEED_ROWS + (_UNIVERSE_ROWS,)) + """
SELECT DISTINCT feed, row_id, vin FROM tagged WHERE vin IS NOT NULL"""

FEED_KEY_QUARANTINE_SQL = "WITH " + _tagged(_FEED_ROWS) + """
SELECT DISTINCT ON (feed, row_id) feed, row_id, raw_vin FROM tagged WHERE vin IS NULL"""

FEED_PROFILE_SQL = "WITH " + _tagged(_FEED_ROWS + (_UNIVERSE_ROWS,)) + """,
names AS (SELECT unnest(['dms', 'listing', 'tracker', 'oem', 'floorplan', 'universe']) AS feed),
records AS (SELECT DISTINCT feed, coalesce(CAST(row_id AS VARCHAR), 'v:' || vin) AS rid, vin
            FROM tagged WHERE row_id IS NOT NULL OR vin IS NOT NULL),
raw AS (SELECT feed, count(*) AS raw_rows FROM tagged GROUP BY feed),
per_record AS (
    SELECT feed, count(DISTINCT rid) AS distinct_records,
           count(DISTINCT rid) FILTER (WHERE vin IS NULL) AS unkeyed_rows,
           count(DISTINCT rid) FILTER (WHERE vin IS NOT NULL) AS keyed_rows,
           count(DISTINCT vin) AS distinct_vins
    FROM records GROUP BY feed
),
multi AS (
    SELECT feed, count(*) AS multi_row_vins FROM (
        SELECT feed, vin FROM records WHERE vin IS NOT NULL GROUP BY feed, vin
        HAVING count(DISTINCT rid) >= 2) GROUP BY feed
)
SELECT n.feed, coalesce(r.raw_rows, 0) AS raw_rows,
       coalesce(r.raw_rows, 0) - coalesce(p.distinct_records, 0)
           - coalesce((SELECT count(*) FROM tagged t WHERE t.feed = n.feed
                       AND t.row_id IS NULL AND t.vin IS NULL), 0) AS repeated_rows,
       coalesce(p.unkeyed_rows, 0) AS unkeyed_rows, coalesce(p.keyed_rows, 0) AS keyed_rows,
       coalesce(p.distinct_vins, 0) AS distinct_vins, coalesce(m.multi_row_vins, 0) AS multi_row_vins
FROM names n LEFT JOIN raw r USING (feed) LEFT JOIN per_record p USING (feed)
LEFT JOIN multi m USING (feed)"""

FEED_REPEATED_KEYS_SQL = "WITH " + _tagged(_FEED_ROWS) + """
SELECT feed, vin, count(DISTINCT row_id) AS record_count, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id
FROM tagged WHERE vin IS NOT NULL GROUP BY feed, vin HAVING count(DISTINCT row_id) >= 2"""

KEY_SPELLING_VARIANTS_SQL = "WITH " + _tagged(_FEED_ROWS + (_UNIVERSE_ROWS,)) + """
SELECT vin, count(DISTINCT raw_vin) AS spellings, count(*) AS rows,
       list_sort(list_distinct(list(feed))) AS feeds
FROM tagged WHERE vin IS NOT NULL GROUP BY vin HAVING count(DISTINCT raw_vin) >= 2"""

VIN_TRACE_SQL = "WITH " + _tagged(_FEED_ROWS + (_UNIVERSE_ROWS,)) + """
SELECT vin,
       count(DISTINCT row_id) FILTER (WHERE feed = 'dms') AS dms_records,
       count(DISTINCT row_id) FILTER (WHERE feed = 'listing') AS listing_updates,
       count(DISTINCT row_id) FILTER (WHERE feed = 'tracker') AS tracker_units,
       count(DISTINCT row_id) FILTER (WHERE feed = 'oem') AS oem_allocations,
       count(DISTINCT row_id) FILTER (WHERE feed = 'floorplan') AS floorplan_notes,
       bool_or(feed = 'universe') AS in_master
FROM tagged WHERE vin IS NOT NULL GROUP BY vin"""


def _store_refs(name: str, table: str, row_id: str, ref: str, known: str) -> str:
    return (f"SELECT '{name}' AS feed, count(DISTINCT {row_id}) AS rows, "
            f"count(DISTINCT {row_id}) FILTER (WHERE ref IS NULL) AS null_refs, "
            f"count(DISTINCT {row_id}) FILTER (WHERE ref IS NOT NULL AND ref NOT IN "
            f"(SELECT {known} FROM dealers)) AS unmatched_refs "
            f"FROM (SELECT {row_id}, {ref} AS ref FROM {table})")


DEALER_REFERENCE_CHECK_SQL = "\nUNION ALL ".join([
    _store_refs("dms", "dms_stock", "stock_row_id", "dealer_id", "dealer_id"),
    _store_refs("listing", "web_listings", "listing_row_id", "dealer_id", "dealer_id"),
    _store_refs("tracker", "gps_units", "unit_row_id", "dealer_id", "dealer_id"),
    _store_refs("oem", "oem_allocations", "allocation_id", _clean("dealer_code"), "dealer_code"),
    _store_refs("floorplan", "floorplan_notes", "note_id", "dealer_id", "dealer_id"),
])


def _pair(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS feed_a, '{b}' AS feed_b, "
            f"count(*) FILTER (WHERE {a}_flag = 1 AND {b}_flag = 1) AS both, "
            f"count(*) FILTER (WHERE {a}_flag = 1 AND {b}_flag = 0) AS only_a, "
            f"count(*) FILTER (WHERE {a}_flag = 0 AND {b}_flag = 1) AS only_b FROM flags")


_PAIR_FEEDS = ("dms", "listing", "tracker", "oem", "floorplan")
FEED_OVERLAP_PAIRS_SQL = "WITH " + _flags_cte(_FIVE) + "\n" + "\nUNION ALL ".join(
    _pair(a, b) for i, a in enumerate(_PAIR_FEEDS) for b in _PAIR_FEEDS[i + 1:])

# Stores and lenders ------------------------------------------------------------------

STATUS_BY_DEALER_SQL = _REPORT_5 + """
SELECT d.dealer_id, k.dealer_name, r.status, r.priority, count(*) AS vehicle_count
FROM report r LEFT JOIN dms_latest d ON d.vin = r.vin LEFT JOIN dealers k ON k.dealer_id = d.dealer_id
GROUP BY d.dealer_id, k.dealer_name, r.status, r.priority"""

EXPOSURE_BY_DEALER_SQL = _REPORT_4 + """, stock AS (
    SELECT d.dealer_id, r.listing_flag, r.tracker_flag
    FROM report r JOIN dms_latest d ON d.vin = r.vin WHERE r.dms_flag = 1
), per_store AS (
    SELECT dealer_id, count(*) AS stock_vehicles,
           count(*) FILTER (WHERE listing_flag = 0) AS not_marketed_count,
           count(*) FILTER (WHERE tracker_flag = 0) AS no_tracking_count
    FROM stock GROUP BY dealer_id
)
SELECT p.dealer_id, k.dealer_name, p.stock_vehicles, p.not_marketed_count,
       CAST(p.not_marketed_count * 35000 AS BIGINT) AS not_marketed_value, p.no_tracking_count,
       CAST(p.no_tracking_count * 45000 AS BIGINT) AS no_tracking_value
FROM per_store p LEFT JOIN dealers k ON k.dealer_id = p.dealer_id"""

OEM_GAP_BY_DEALER_CODE_SQL = "WITH " + _flags_cte(_FIVE) + f""",
gap AS (
    SELECT DISTINCT {_clean('a.dealer_code')} AS dealer_code, f.vin
    FROM oem_allocations a JOIN flags f ON f.vin = {_clean('a.vin')}
    WHERE f.dms_flag = 0 AND f.oem_flag = 1
), per_code AS (SELECT dealer_code, count(*) AS vehicle_count FROM gap GROUP BY dealer_code)
SELECT p.dealer_code, k.dealer_id, k.dealer_name, p.vehicle_count,
       CAST(p.vehicle_count * 40000 AS BIGINT) AS value
FROM per_code p LEFT JOIN dealers k ON k.dealer_code = p.dealer_code"""

FLOORPLAN_PRINCIPAL_AT_RISK_SQL = "WITH " + _flags_cte(_FIVE) + f""",
open_notes AS (
    SELECT DISTINCT n.note_id, n.lender, n.principal, f.vin
    FROM floorplan_notes n JOIN flags f ON f.vin = {_clean('n.vin')}
    WHERE f.dms_flag = 0 AND f.floorplan_flag = 1 AND n.paid_off_at IS NULL
)
SELECT lender, count(DISTINCT vin) AS vehicle_count, count(*) AS note_count,
       CAST(sum(principal) AS DECIMAL(28,2)) AS open_principal
FROM open_notes GROUP BY lender"""

_NOTES = f"""notes AS (
    SELECT DISTINCT {_clean('vin')} AS vin, note_id, lender, dealer_id, principal, funded_at, paid_off_at,
           paid_off_at IS NULL AND note_id NOT IN (SELECT note_id FROM floorplan_payoffs WHERE note_id IS NOT NULL) AS is_open
    FROM floorplan_notes WHERE {_clean('vin')} IS NOT NULL
)"""

REALLOCATED_VEHICLES_SQL = f"""WITH allocations AS (
    SELECT {_clean('vin')} AS vin, {_clean('dealer_code')} AS code, alloc_status IS NOT DISTINCT FROM 'CANCELLED' AS cancelled
    FROM oem_allocations
    UNION ALL SELECT {_clean('vin')}, {_clean('dealer_code')}, true FROM oem_cancellations
)
SELECT DISTINCT c.vin, c.code AS cancelled_code, a.code AS active_code
FROM allocations c JOIN allocations a ON a.vin = c.vin AND a.code <> c.code
WHERE c.cancelled AND NOT a.cancelled"""

REPAID_NOTE_STILL_LISTED_SQL = f"""WITH {_DMS_LATEST}, {_NOTES}, paid AS (
    SELECT n.vin, max(paid_at) AS paid_at FROM notes n JOIN floorplan_payoffs USING (note_id) GROUP BY n.vin
)
SELECT d.vin, d.dealer_id, d.stock_no, count(*) AS note_count,
       arg_max(n.lender, (n.funded_at, n.note_id)) AS lender, greatest(max(n.paid_off_at), any_value(p.paid_at)) AS last_paid_at
FROM dms_latest d JOIN notes n ON n.vin = d.vin LEFT JOIN paid p ON p.vin = d.vin
GROUP BY d.vin, d.dealer_id, d.stock_no HAVING NOT bool_or(n.is_open)"""


def _last_store(table: str, time: str, row_id: str, vin: str) -> str:
    return (f"SELECT {vin} AS vin, dealer_id FROM {table} WHERE {vin} IS NOT NULL QUALIFY row_number() OVER "
            f"(PARTITION BY {vin} ORDER BY {time} DESC NULLS LAST, {row_id} DESC) = 1")


STORE_CONFLICTS_SQL = f"""WITH {_NOTES}, open_notes AS (SELECT * FROM notes WHERE is_open),
d AS ({_last_store('dms_stock', 'updated_at', 'stock_row_id', _clean('dms_stock.vin'))}),
l AS ({_last_store('web_listings', 'updated_at', 'listing_row_id', _clean('web_listings.vin'))}),
t AS ({_last_store('gps_units', 'installed_at', 'unit_row_id', _clean('gps_units.vin'))}),
f AS ({_last_store('open_notes', 'funded_at', 'note_id', 'open_notes.vin')})
SELECT d.vin, d.dealer_id AS dms_dealer_id, l.dealer_id AS listing_dealer_id,
       t.dealer_id AS tracker_dealer_id, f.dealer_id AS floorplan_dealer_id
FROM d LEFT JOIN l ON l.vin = d.vin LEFT JOIN t ON t.vin = d.vin LEFT JOIN f ON f.vin = d.vin
WHERE l.dealer_id <> d.dealer_id OR t.dealer_id <> d.dealer_id OR f.dealer_id <> d.dealer_id"""

SOLD_VEHICLE_FOLLOWUP_SQL = f"""WITH {_NOTES}, sales AS (
    SELECT {_clean('vehicle_sales.vin')} AS vin, sale_id, dealer_id, sold_at FROM vehicle_sales
    WHERE unwound_at IS NULL AND {_clean('vehicle_sales.vin')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_clean('vehicle_sales.vin')} ORDER BY sold_at DESC NULLS LAST, sale_id DESC) = 1
), counted AS (
    SELECT s.*,
        (SELECT count(DISTINCT listing_row_id) FROM web_listings w
         WHERE {_clean('w.vin')} = s.vin AND w.updated_at > s.sold_at) AS advert_updates,
        (SELECT count(DISTINCT unit_row_id) FROM gps_units g
         WHERE {_clean('g.vin')} = s.vin AND g.unit_state IS DISTINCT FROM 'INACTIVE') AS fitted_units,
        (SELECT count(*) FROM notes n WHERE n.vin = s.vin AND n.is_open) AS open_notes,
        (SELECT coalesce(sum(principal), 0) FROM notes n WHERE n.vin = s.vin AND n.is_open) AS open_principal
    FROM sales s
    WHERE NOT EXISTS (SELECT 1 FROM dms_stock d WHERE {_clean('d.vin')} = s.vin AND d.received_on > s.sold_at::DATE)
)
SELECT * FROM counted WHERE advert_updates + fitted_units + open_notes > 0"""

# History -------------------------------------------------------------------------

_SINCE = {"dms_stock": "received_on", "web_listings": "ingested_at", "gps_units": "installed_at",
          "oem_allocations": "allocated_at", "floorplan_notes": "funded_at", "vin_master": "first_seen_at"}

EXCEPTION_HISTORY_SQL = "WITH entered AS (" + " UNION ALL ".join(
    f"SELECT {_clean('vin')} AS vin, {_FEED_BITS[t]} AS bit, {day}::DATE AS day FROM {t}"
    for t, day in _SINCE.items()) + f"""
), daily AS (
    SELECT d.vin, d.day,
           max((e.bit = 1)::INT) AS dms_flag, max((e.bit = 2)::INT) AS listing_flag, max((e.bit = 4)::INT) AS tracker_flag,
           max((e.bit = 8)::INT) AS oem_flag, max((e.bit = 16)::INT) AS floorplan_flag
    FROM (SELECT DISTINCT vin, day FROM entered WHERE vin IS NOT NULL AND day IS NOT NULL) d
    JOIN (SELECT DISTINCT vin, bit, day FROM entered) e ON e.vin = d.vin AND e.day <= d.day
    GROUP BY d.vin, d.day
), ruled AS (
    SELECT vin, day, CASE {_RULES_5} END AS rule FROM daily
), begun AS (
    SELECT * FROM ruled QUALIFY rule IS DISTINCT FROM lag(rule) OVER (PARTITION BY vin ORDER BY day)
)
SELECT vin, split_part(rule, '|', 1) AS status, split_part(rule, '|', 2)::INTEGER AS priority, day AS valid_from,
       lead(day) OVER (PARTITION BY vin ORDER BY day) AS valid_to
FROM begun"""

_SYSTEMS = {"dms_stock": "dms", "web_listings": "listing", "gps_units": "tracker", "oem_allocations": "oem",
            "floorplan_notes": "floorplan", "vehicle_sales": "sales"}

VIN_TYPO_CANDIDATES_SQL = f"""WITH known AS (
    SELECT DISTINCT {_clean('vin')} AS candidate_vin FROM vin_master WHERE {_clean('vin')} IS NOT NULL
), reported AS (""" + " UNION ALL ".join(
    f"SELECT {_clean('vin')} AS vin, '{system}' AS system FROM {t}" for t, system in _SYSTEMS.items()) + """
), suspects AS (
    SELECT vin, list_sort(list(DISTINCT system)) AS systems FROM reported
    WHERE vin IS NOT NULL AND vin NOT IN (SELECT candidate_vin FROM known) GROUP BY vin
), close AS (
    SELECT * FROM suspects JOIN known
    ON CASE WHEN strlen(vin) = strlen(candidate_vin) THEN hamming(vin, candidate_vin) <= 2 ELSE false END
), compared AS (
    SELECT *, [k FOR k IN range(1, length(vin) + 1) IF substr(vin, k, 1) <> substr(candidate_vin, k, 1)] AS places FROM close
)
SELECT vin, candidate_vin, CASE len(places) WHEN 1 THEN 'replaced' ELSE 'swapped' END AS error,
       places[1]::INTEGER AS position, systems
FROM compared
WHERE len(places) = 1 OR (len(places) = 2 AND places[2] = places[1] + 1
    AND substr(vin, places[1], 1) = substr(candidate_vin, places[2], 1)
    AND substr(vin, places[2], 1) = substr(candidate_vin, places[1], 1))"""

# Financing and prices ----------------------------------------------------------------

_ENDED_NOTES = f"""ended AS (
    SELECT n.*, {_clean('n.vin')} AS cvin, least(n.paid_off_at, p.paid_at) AS repaid_at,
           n.note_id IN (SELECT note_id FROM floorplan_payoffs) AS confirmed
    FROM (SELECT DISTINCT * FROM floorplan_notes) n
    LEFT JOIN (SELECT note_id, min(paid_at) AS paid_at FROM floorplan_payoffs GROUP BY note_id) p ON p.note_id = n.note_id
)"""

DOUBLE_FINANCING_SQL = f"""WITH {_ENDED_NOTES}, runs AS (
    SELECT cvin AS vin, lender, principal, funded_at AS a, coalesce(repaid_at, 'infinity'::TIMESTAMP) AS b
    FROM ended WHERE cvin IS NOT NULL AND coalesce(repaid_at, 'infinity'::TIMESTAMP) > funded_at
), moments AS (
    SELECT vin, moment, lead(moment) OVER (PARTITION BY vin ORDER BY moment) AS until
    FROM (SELECT vin, a AS moment FROM runs UNION SELECT vin, b FROM runs)
), states AS (
    SELECT m.vin, m.moment, m.until, count(DISTINCT r.lender) >= 2 AS double, sum(r.principal) AS principal,
           list(DISTINCT r.lender) AS lenders
    FROM moments m JOIN runs r ON r.vin = m.vin AND r.a <= m.moment AND r.b > m.moment
    WHERE m.until IS NOT NULL GROUP BY m.vin, m.moment, m.until
), marked AS (
    SELECT *, moment IS DISTINCT FROM lag(until) OVER (PARTITION BY vin ORDER BY moment) AS fresh FROM states WHERE double
), numbered AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY vin ORDER BY moment) AS period FROM marked
)
SELECT vin, min(moment) AS starts_at, nullif(max(until), 'infinity'::TIMESTAMP) AS ends_at,
       list_sort(list_distinct(flatten(list(lenders)))) AS lenders, CAST(max(principal) AS DECIMAL(28,2)) AS max_principal
FROM numbered GROUP BY vin, period"""

FLOORPLAN_AUDIT_SQL = f"""WITH {_ENDED_NOTES}, last_sale AS (
    SELECT {_clean('vehicle_sales.vin')} AS vin, sold_at FROM vehicle_sales
    WHERE unwound_at IS NULL AND {_clean('vehicle_sales.vin')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_clean('vehicle_sales.vin')} ORDER BY sold_at DESC, sale_id DESC) = 1
), found AS (
    SELECT e.*, s.sold_at AS sale_time, CASE
        WHEN e.cvin IS NULL THEN 'no_vin'
        WHEN s.sold_at >= e.funded_at AND NOT EXISTS (
            SELECT 1 FROM dms_stock d WHERE {_clean('d.vin')} = e.cvin AND d.received_on > s.sold_at::DATE) THEN 'sold'
        WHEN e.cvin IN (SELECT {_clean('vin')} FROM dms_stock WHERE {_clean('vin')} IS NOT NULL) THEN 'in_stock'
        WHEN e.cvin IN (SELECT {_clean('vin')} FROM oem_allocations
                        WHERE alloc_status <> 'CANCELLED' AND {_clean('vin')} IS NOT NULL) THEN 'allocated'
        WHEN e.cvin IN (SELECT {_clean('vin')} FROM gps_units
                        WHERE unit_state <> 'INACTIVE' AND {_clean('vin')} IS NOT NULL) THEN 'tracked'
        WHEN e.cvin IN (SELECT {_clean('vin')} FROM web_listings WHERE {_clean('vin')} IS NOT NULL) THEN 'advertised'
        ELSE 'unaccounted' END AS finding
    FROM ended e LEFT JOIN last_sale s ON s.vin = e.cvin WHERE e.paid_off_at IS NULL AND NOT e.confirmed
)
SELECT note_id, cvin AS vin, lender, dealer_id, principal, finding, CASE WHEN finding = 'sold' THEN sale_time END AS sold_at
FROM found"""

FLOORPLAN_INTEREST_MONTHLY_SQL = f"""WITH {_ENDED_NOTES}, advert AS (
    SELECT {_clean('vin')} AS vin, min(updated_at)::DATE AS day FROM web_listings GROUP BY 1
), days AS (
    SELECT e.note_id, e.dealer_id, e.principal, a.day AS advertised, unnest(generate_series(
        e.funded_at::DATE, least(e.repaid_at::DATE - 1, e.as_of::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM ended e LEFT JOIN advert a ON a.vin = e.cvin
), priced AS (
    SELECT *, date_trunc('month', day)::DATE AS month, 0.015::DOUBLE / day(last_day(day)) AS rate FROM days
)
SELECT dealer_id, month, count(DISTINCT note_id) AS note_count, sum(principal)::DOUBLE * any_value(rate) AS interest,
       coalesce(sum(principal) FILTER (WHERE advertised IS NULL OR day < advertised), 0)::DOUBLE * any_value(rate) AS unlisted_interest
FROM priced GROUP BY dealer_id, month"""

LATE_PAYOFFS_STREAM_SQL = f"""WITH {_ENDED_NOTES}, sales AS (
    SELECT DISTINCT sale_id, {_clean('vin')} AS vin, dealer_id, sold_at FROM vehicle_sales WHERE unwound_at IS NULL
), sold AS (
    SELECT e.note_id, e.cvin AS vin, e.lender, e.principal, s.sale_id, s.dealer_id, s.sold_at, e.repaid_at
    FROM ended e JOIN sales s ON s.vin = e.cvin AND s.sold_at >= e.funded_at
    QUALIFY row_number() OVER (PARTITION BY e.note_id ORDER BY s.sold_at, s.sale_id) = 1
)
SELECT * FROM sold WHERE repaid_at IS NULL OR repaid_at > sold_at + INTERVAL 10 DAY"""

PRICE_AT_SALE_SQL = f"""WITH sales AS (
    SELECT DISTINCT ON (sale_id) sale_id, {_clean('vin')} AS vin, dealer_id, sold_at, sale_price
    FROM vehicle_sales WHERE unwound_at IS NULL AND {_clean('vin')} IS NOT NULL
), updates AS (
    SELECT {_clean('vin')} AS vin, listing_row_id, list_price, updated_at
    FROM web_listings WHERE list_price > 0 AND updated_at IS NOT NULL
), asked AS (
    SELECT s.sale_id, arg_max(u.list_price, (u.updated_at, u.listing_row_id)) AS asking_price, max(u.updated_at) AS asked_at
    FROM sales s JOIN updates u ON u.vin = s.vin AND u.updated_at <= s.sold_at GROUP BY s.sale_id
)
SELECT s.sale_id, s.vin, s.dealer_id, s.sold_at, s.sale_price, a.asking_price, a.asked_at,
       a.asking_price - s.sale_price AS discount
FROM sales s LEFT JOIN asked a ON a.sale_id = s.sale_id"""

PRICE_OUTLIERS_SQL = f"""WITH {_DMS_LATEST}, {_LISTING_LATEST}, priced AS (
    SELECT d.vin, d.dealer_id, d.make, d.model, d.model_year, l.list_price, l.list_price::DECIMAL(22,4) AS p,
           upper(d.make) AS ma, upper(d.model) AS mo
    FROM dms_latest d JOIN listing_latest l ON l.vin = d.vin
    WHERE l.list_price > 0 AND d.make IS NOT NULL AND d.model IS NOT NULL AND d.model_year <> 0 AND upper(d.make) <> 'UNKNOWN'
), usual AS (
    SELECT *, (quantile_disc(p, 0.5) OVER g - quantile_disc(-p, 0.5) OVER g) / 2 AS usual_price
    FROM priced WINDOW g AS (PARTITION BY ma, mo, model_year)
), away AS (SELECT *, abs(p - usual_price) AS away FROM usual), spreads AS (
    SELECT *, (quantile_disc(away, 0.5) OVER g - quantile_disc(-away, 0.5) OVER g) / 2 AS spread
    FROM away WINDOW g AS (PARTITION BY ma, mo, model_year)
)
SELECT vin, dealer_id, make, model, model_year, list_price, usual_price::DOUBLE AS usual_price, spread::DOUBLE AS spread
FROM spreads WHERE away > 5 * spread"""

DAYS_TO_LIST_CURVE_SQL = f"""WITH {_DMS_LATEST}, received AS (
    SELECT {_clean('vin')} AS vin, min(received_on) AS day FROM dms_stock GROUP BY 1
), advert AS (
    SELECT {_clean('vin')} AS vin, min(updated_at)::DATE AS day FROM web_listings GROUP BY 1
), waits AS (
    SELECT d.dealer_id, coalesce(a.day <= t.day, false) AS listed,
           greatest(0, CASE WHEN a.day <= t.day THEN a.day ELSE t.day END - r.day)::INTEGER AS wait_days
    FROM dms_latest d JOIN received r ON r.vin = d.vin LEFT JOIN advert a ON a.vin = d.vin
    CROSS JOIN (SELECT max(exported_at)::DATE AS day FROM dms_stock) t WHERE r.day <= t.day
), steps AS (
    SELECT w.dealer_id, w.wait_days, count(*) FILTER (WHERE w.listed) AS listed_count,
           (SELECT count(*) FROM waits o WHERE o.dealer_id = w.dealer_id AND o.wait_days >= w.wait_days) AS at_risk
    FROM waits w GROUP BY w.dealer_id, w.wait_days HAVING listed_count > 0
)
SELECT s.*, (SELECT product(1 - e.listed_count / e.at_risk) FROM steps e
             WHERE e.dealer_id = s.dealer_id AND e.wait_days <= s.wait_days) AS share_unlisted
FROM steps s"""


def _km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return (f"2 * 6371 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) * "
            f"cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))")


UNITS_FAR_FROM_STORE_SQL = f"""WITH {_DMS_LATEST}, unit AS (
    SELECT {_clean('gps_units.vin')} AS vin, unit_row_id, latitude, longitude FROM gps_units
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND unit_state <> 'INACTIVE' AND {_clean('gps_units.vin')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_clean('gps_units.vin')} ORDER BY last_report_at DESC NULLS LAST, unit_row_id DESC) = 1
), placed AS (SELECT u.*, d.dealer_id FROM dms_latest d JOIN unit u ON u.vin = d.vin), site AS (
    SELECT dealer_id, median(latitude) AS lat, median(longitude) AS lon FROM placed GROUP BY dealer_id
), every AS (
    SELECT p.*, s.dealer_id AS other, {_km('p.latitude', 'p.longitude', 's.lat', 's.lon')} AS km FROM placed p CROSS JOIN site s
)
SELECT vin, dealer_id, unit_row_id, latitude, longitude, max(km) FILTER (WHERE other = dealer_id) AS distance_km,
       arg_min(other, (km, other)) AS nearest_dealer_id
FROM every GROUP BY vin, dealer_id, unit_row_id, latitude, longitude HAVING distance_km > 50"""

_ATTRIBUTES = ("dms_flag", "listing_flag", "tracker_flag", "oem_flag", "floorplan_flag", "make", "model", "model_year",
               "list_price", "age_days", "status", "priority")


def _earlier(statement: str, day: str) -> str:
    """``statement`` over only the rows that count from before ``day``."""
    for table, since in _SINCE.items():
        statement = statement.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {since}::DATE < '{day}')")
    return statement


REPORT_CHANGES_SQL = f"""WITH old AS ({_earlier(EXCEPTION_REPORT_5_SQL, '2026-06-01')}), new AS ({EXCEPTION_REPORT_5_SQL}), both_reports AS (
    SELECT coalesce(o.vin, n.vin) AS vin,
           CASE WHEN o.vin IS NULL THEN 'added' WHEN n.vin IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN o.vin IS NULL OR n.vin IS NULL THEN [] ELSE list_sort(list_filter([{', '.join(
               f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _ATTRIBUTES)}], lambda x: x IS NOT NULL)) END
               AS changed_columns,
           o.status AS status_before, n.status AS status_after, o.list_price AS price_before, n.list_price AS price_after
    FROM old o FULL JOIN new n ON n.vin = o.vin
)
SELECT * FROM both_reports WHERE change <> 'changed' OR len(changed_columns) > 0"""


COVERAGE_CUBE_SQL = _REPORT_5 + """, placed AS (
    SELECT k.state, k.franchise, d.dealer_id, r.status, r.priority
    FROM report r LEFT JOIN dms_latest d ON d.vin = r.vin LEFT JOIN dealers k ON k.dealer_id = d.dealer_id
), levels AS (
    SELECT 'store' AS level, * FROM placed
    UNION ALL SELECT 'state', state, NULL, NULL, status, priority FROM placed
    UNION ALL SELECT 'franchise', NULL, franchise, NULL, status, priority FROM placed
    UNION ALL SELECT 'group', NULL, NULL, NULL, status, priority FROM placed
), counts AS (
    SELECT level, state, franchise, dealer_id, status, priority, count(*) AS vehicle_count FROM levels GROUP BY ALL
)
SELECT *, vehicle_count / sum(vehicle_count) OVER (PARTITION BY level, state, franchise, dealer_id) AS share FROM counts"""

# Counts the vehicles anew for every store and day.
STOCK_LEVEL_DAILY_SQL = f"""WITH {_DMS_LATEST}, advert AS (
    SELECT {_clean('vin')} AS vin, min(updated_at)::DATE AS day FROM web_listings GROUP BY 1
), sale AS (
    SELECT {_clean('vin')} AS vin, max(sold_at)::DATE AS day FROM vehicle_sales WHERE unwound_at IS NULL GROUP BY 1
), stays AS (
    SELECT d.dealer_id, d.received_on AS came, a.day AS advert, CASE WHEN s.day >= d.received_on THEN s.day END AS gone
    FROM dms_latest d LEFT JOIN advert a ON a.vin = d.vin LEFT JOIN sale s ON s.vin = d.vin
), days AS (
    SELECT dealer_id, unnest(generate_series(min(came), (SELECT max(exported_at)::DATE FROM dms_stock), INTERVAL 1 DAY))::DATE AS day
    FROM stays GROUP BY dealer_id
)
SELECT y.dealer_id, y.day, count(s.came) AS stock_count, count(s.came) FILTER (WHERE s.advert IS NULL OR s.advert > y.day) AS unlisted_count
FROM days y LEFT JOIN stays s ON s.dealer_id = y.dealer_id AND s.came <= y.day AND (s.gone IS NULL OR s.gone > y.day)
GROUP BY y.dealer_id, y.day"""
