"""Request validation and the request and prediction-log views stated in DuckDB SQL."""

from __future__ import annotations

from tripwise.schemas import REQUEST_DECIMAL_FIELDS, REQUEST_FIELDS, REQUEST_WHOLE_FIELDS

_EDGE = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NAN = r"'(?i)[+-]?(nan|inf|infinity)'"
_WHOLE = r"'[+-]?[0-9]+(\.0*)?'"


def _kind(field: str, whole: bool) -> str:
    t = f"t_{field}"
    v = f"TRY_CAST({t} AS DOUBLE)"
    sql = (f"CASE WHEN {field} IS NULL OR {t} = '' THEN 'missing' "
           f"WHEN regexp_full_match({t}, {_NAN}) THEN 'nan_or_infinite' "
           f"WHEN NOT regexp_full_match({t}, {_DECIMAL}) THEN 'not_a_number' "
           f"WHEN isinf({v}) THEN 'nan_or_infinite' ")
    if whole:
        is_whole = (f"CASE WHEN regexp_matches({t}, '[eE]') THEN {v} = floor({v}) "
                    f"ELSE regexp_full_match({t}, {_WHOLE}) END")
        sql += (f"WHEN NOT ({is_whole}) OR {v} < -2147483648 OR {v} > 2147483647 "
                f"THEN 'not_whole' ")
    return sql + "END"


_TRIMMED = ", ".join(
    f"regexp_replace({f}, {_EDGE}, '', 'g') AS t_{f}" for f in REQUEST_FIELDS)
_REASON = "coalesce(" + ", ".join(
    f"'{f}:' || ({_kind(f, f in REQUEST_WHOLE_FIELDS)})" for f in REQUEST_FIELDS) + ")"
_TYPED = ", ".join(
    [f"CASE WHEN reason IS NULL THEN TRY_CAST(t_{f} AS DOUBLE) END AS {f}"
     for f in REQUEST_DECIMAL_FIELDS]
    + [f"CASE WHEN reason IS NULL THEN CAST(TRY_CAST(t_{f} AS DOUBLE) AS INTEGER) END AS {f}"
       for f in REQUEST_WHOLE_FIELDS])

# Every request row with validity, first failure reason and typed fields.
REQUEST_VALIDATION_SQL = f"""
WITH trimmed AS (SELECT request_id, received_at, {', '.join(REQUEST_FIELDS)}, {_TRIMMED}
                 FROM trip_requests),
reasoned AS (SELECT *, {_REASON} AS reason FROM trimmed)
SELECT request_id, received_at, reason IS NULL AS valid, reason, {_TYPED}
FROM reasoned
"""

REQUEST_REJECTION_SUMMARY_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL})
SELECT coalesce(reason, 'valid') AS reason, count(*) AS rows FROM v GROUP BY 1
"""

REQUEST_RETRY_SUMMARY_SQL = f"""
SELECT request_id, count(*) AS rows,
       count(DISTINCT ({', '.join(f"coalesce({f}, chr(0) || 'null')" for f in REQUEST_FIELDS)}))
         AS distinct_bodies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trip_requests GROUP BY request_id HAVING count(*) >= 2
"""

# One row per request id with a valid row: its earliest valid row (ties by field values).
FIRST_VALID_REQUESTS_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at, {', '.join(REQUEST_FIELDS)}) AS rn
  FROM v WHERE valid
)
SELECT request_id, received_at, {', '.join(REQUEST_FIELDS)} FROM ranked WHERE rn = 1
"""

LATEST_PREDICTION_PER_REQUEST_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS entries
  FROM eta_predictions WHERE request_id IS NOT NULL
)
SELECT request_id, id, predicted_trip_duration, model_version, created_at, entries
FROM ranked WHERE rn = 1
"""

DUPLICATE_PREDICTION_ENTRIES_SQL = """
SELECT request_id, count(*) AS entries,
       count(DISTINCT predicted_trip_duration) AS distinct_predictions,
       count(DISTINCT model_version) AS versions,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM eta_predictions WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2
"""

PREDICTION_REQUEST_COVERAGE_SQL = f"""
WITH first_valid AS ({FIRST_VALID_REQUESTS_SQL}),
logged AS (SELECT DISTINCT request_id FROM eta_predictions WHERE request_id IS NOT NULL)
SELECT CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS valid_requests,
       count(l.request_id) AS scored_requests,
       count(l.request_id) / count(*) AS scored_share
FROM first_valid f LEFT JOIN logged l ON f.request_id = l.request_id
GROUP BY 1
"""

# Requests, logged requests and mean delay (seconds) per UTC day of first arrival.
REQUEST_LATENCY_MEAN_SQL = """
WITH arrived AS (SELECT request_id, min(received_at) AS arrived FROM trip_requests
                 GROUP BY request_id),
logged AS (SELECT request_id, min(created_at) AS logged FROM eta_predictions
           WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT CAST(a.arrived AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(l.logged) AS logged_requests,
       avg(epoch_us(l.logged) - epoch_us(a.arrived)) / 1e6 AS mean_delay_seconds
FROM arrived a LEFT JOIN logged l ON a.request_id = l.request_id
GROUP BY 1
"""
