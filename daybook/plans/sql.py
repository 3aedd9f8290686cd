"""Shared SQL fragments for the queries, in the DuckDB dialect."""

HAS_FIELDS = "event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL"
DATE_MATCHES_PARTITION = "event_date = dt::VARCHAR"
HAS_KNOWN_TYPE = "event_type IN ('click', 'view', 'purchase')"
IS_VALID = f"({HAS_FIELDS} AND {DATE_MATCHES_PARTITION} AND {HAS_KNOWN_TYPE})"
HAS_USABLE_TIME = "(event_ts > 0 AND event_ts < 4e9 AND NOT isnan(event_ts))"

EVENT_COLUMNS = "dt, event_id, user_id, event_type, event_ts, event_date"

RAW_DAYS = "(SELECT DISTINCT dt FROM raw_events)"
VALID_RAW = f"(FROM raw_events WHERE {IS_VALID})"
TIMED_EVENTS = f"(FROM curated_store WHERE {HAS_USABLE_TIME})"

CALENDAR = """(
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM curated_store
)"""

# Non-blank lines with an `items` list: the JSON object itself, the array's elements, or null.
LINE_ITEMS = """(
    SELECT *, CASE json_type(doc) WHEN 'OBJECT' THEN [doc]
                                  WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END AS items
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc FROM raw_lines
          WHERE trim(line_text, ' ' || chr(9)) <> '')
)"""
_OBJECTS = "[x FOR x IN items IF json_type(x) = 'OBJECT']"
HOLDS_ONLY_OBJECTS = f"coalesce(len({_OBJECTS}) = len(items), false)"

# One row per JSON record `r`, with fields parsed the same way as in the ingest job.
PARSED_RECORDS = f"""(
    SELECT dt, line_text, r,
        CASE WHEN json_type(r, 'event_id') LIKE '%BIGINT'
             THEN TRY_CAST(r ->> 'event_id' AS BIGINT) END AS event_id,
        CASE WHEN json_type(r, 'user_id') LIKE '%BIGINT'
             THEN TRY_CAST(r ->> 'user_id' AS BIGINT) END AS user_id,
        r ->> 'event_type' AS event_type,
        CASE WHEN json_type(r, 'event_ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (r ->> 'event_ts') = 'NaN'
             THEN TRY_CAST(r ->> 'event_ts' AS DOUBLE) END AS event_ts,
        r ->> 'event_date' AS event_date
    FROM (SELECT *, unnest(CASE WHEN {HOLDS_ONLY_OBJECTS} THEN items ELSE [NULL] END) AS r
          FROM {LINE_ITEMS})
)"""
PARSED_LINES = f"(SELECT {EVENT_COLUMNS} FROM {PARSED_RECORDS})"


def kept(source: str) -> str:
    """Build a subquery that deduplicates ``source``, keeping the earliest valid row per event."""
    return f"""(
        SELECT {EVENT_COLUMNS} FROM {source} WHERE {IS_VALID}
        QUALIFY row_number() OVER (
            PARTITION BY dt, event_id ORDER BY event_ts, user_id, event_type) = 1
    )"""


def totals(events: str, days: str) -> str:
    """Build a subquery counting events and distinct users for each of ``days``, zero if empty."""
    return f"""(
        SELECT dt, count(event_id) AS total_events, count(DISTINCT user_id) AS dau
        FROM {days} LEFT JOIN {events} USING (dt) GROUP BY dt
    )"""


def is_complete(layer: str) -> str:
    """Build a predicate that checks whether partition ``dt`` of a layer has a completion marker."""
    return (
        f"(dt IN (SELECT dt FROM day_folders WHERE layer = '{layer}' AND has_marker))"
    )


MERGED_EVENTS = kept(
    f"(SELECT {EVENT_COLUMNS} FROM curated_store UNION ALL SELECT {EVENT_COLUMNS} FROM late_events)"
)
