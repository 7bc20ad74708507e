"""Exact model-input and drift views stated in DuckDB SQL, each named for what it computes."""

from __future__ import annotations

from tripwise.plans.requests_sql import FIRST_VALID_REQUESTS_SQL
from tripwise.plans.silver_sql import COMPLETE_ROW_SQL, RAW_COLUMN_LIST_SQL, SILVER_CTE_SQL
from tripwise.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES

_W = f"WITH {SILVER_CTE_SQL}"

MONTHLY_FEATURE_PROFILE_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS column_name, count(*) AS rows, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev FROM silver GROUP BY month"
    for c in NUMERIC_FEATURES + [LABEL]
)

REQUEST_FEATURE_DRIFT_SQL = f"""{_W},
first_valid AS ({FIRST_VALID_REQUESTS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, s.m AS silver_mean, s.sd AS silver_stddev, "
    f"r.m AS request_mean, r.sd AS request_stddev, "
    f"CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (r.m - s.m) / s.sd END AS shift "
    f"FROM (SELECT avg({c}) AS m, stddev_samp({c}) AS sd FROM silver) s, "
    f"(SELECT avg({c}) AS m, stddev_samp({c}) AS sd FROM first_valid) r"
    for c in NUMERIC_FEATURES
)


def _shares(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS category, CAST({c} AS VARCHAR) AS value, "
        f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY {c}"
        for c in CATEGORY_FEATURES)


REQUEST_CATEGORY_DRIFT_SQL = f"""{_W},
first_valid AS ({FIRST_VALID_REQUESTS_SQL}),
s AS ({_shares("silver")}),
r AS ({_shares("first_valid")})
SELECT coalesce(s.category, r.category) AS category, coalesce(s.value, r.value) AS value,
       coalesce(s.share, 0.0) AS silver_share, coalesce(r.share, 0.0) AS request_share,
       r.share IS NOT NULL AND s.share IS NULL AS unseen
FROM s FULL OUTER JOIN r ON s.category = r.category AND s.value = r.value
"""

CATEGORY_INDEX_MAPPING_SQL = f"""{_W},
counts AS ({"UNION ALL ".join(
    f"SELECT '{c}' AS category, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM silver GROUP BY {c} " for c in CATEGORY_FEATURES)})
SELECT category, value, rows,
       CAST(row_number() OVER (PARTITION BY category ORDER BY rows DESC, value) - 1 AS INTEGER)
         AS category_index
FROM counts
UNION ALL
SELECT category, NULL, CAST(0 AS BIGINT), CAST(count(*) AS INTEGER) FROM counts
GROUP BY category
"""

_SILVER_COMPLETE = COMPLETE_ROW_SQL + (
    " AND trip_duration IS NOT NULL AND lower(CAST(trip_duration AS VARCHAR)) NOT LIKE '%nan%'"
    " AND pickuphour IS NOT NULL AND dayof_week IS NOT NULL AND month IS NOT NULL")

SILVER_RULE_CHECK_SQL = f"""{_W}
SELECT 'complete' AS check_name,
       count(*) FILTER (WHERE NOT ({_SILVER_COMPLETE})) AS violations FROM silver
UNION ALL SELECT 'passengers', count(*) FILTER (WHERE NOT passenger_count > 0) FROM silver
UNION ALL SELECT 'distance', count(*) FILTER (WHERE NOT (trip_distance > 0
    AND trip_distance < 200)) FROM silver
UNION ALL SELECT 'duration', count(*) FILTER (WHERE NOT (trip_duration > 0
    AND trip_duration <= 120)) FROM silver
UNION ALL SELECT 'fare', count(*) FILTER (WHERE NOT (fare_amount > 0
    AND fare_amount <= 500)) FROM silver
UNION ALL SELECT 'rate_code', count(*) FILTER (WHERE NOT RatecodeID <> 99) FROM silver
UNION ALL SELECT 'duration_formula', count(*) FILTER (WHERE trip_duration IS DISTINCT FROM
    round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2))
    FROM silver
UNION ALL SELECT 'calendar', count(*) FILTER (WHERE
    pickuphour IS DISTINCT FROM hour(tpep_pickup_datetime)
    OR dayof_week IS DISTINCT FROM dayofweek(tpep_pickup_datetime) + 1
    OR month IS DISTINCT FROM month(tpep_pickup_datetime)) FROM silver
"""

# Compaction changes no row: the stored trips, every column in declared order.
COMPACT_PARQUET_SQL = f"SELECT {RAW_COLUMN_LIST_SQL} FROM trip_records"

# Per pickup zone and 15-minute window: trips, mean duration, and the same figures of the trips
# that ended 1, 2 and 4 windows earlier and one week (672 windows) earlier.
_LAGS = [("1", 1), ("2", 2), ("4", 4), ("week", 672)]
ZONE_TRAFFIC_FEATURES_SQL = f"""{_W},
per_window AS (
  SELECT PULocationID, CAST(floor(epoch(tpep_pickup_datetime) / 900) AS BIGINT) AS w,
         count(*) AS trips, avg(trip_duration) AS mean_duration
  FROM silver GROUP BY 1, 2
),
ended AS (
  SELECT PULocationID, CAST(floor(epoch(tpep_dropoff_datetime) / 900) AS BIGINT) AS w,
         count(*) AS trips, avg(trip_duration) AS mean_duration
  FROM silver GROUP BY 1, 2
)
SELECT p.PULocationID,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(p.w * 900) AS window_start,
       p.trips, p.mean_duration,
       {", ".join(f"l{n}.trips AS trips_lag_{n}, l{n}.mean_duration AS duration_lag_{n}"
                  for n, _ in _LAGS)}
FROM per_window p
{chr(10).join(f"LEFT JOIN ended l{n} ON l{n}.PULocationID = p.PULocationID "
              f"AND l{n}.w = p.w - {back}" for n, back in _LAGS)}
"""
