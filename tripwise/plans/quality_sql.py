"""The data-quality views stated in DuckDB SQL, each named for what it computes."""

from __future__ import annotations

from tripwise.plans.silver_sql import RAW_COLUMN_LIST_SQL, TIMED_TRIPS_SQL

_FLAGS = f"""
WITH timed AS ({TIMED_TRIPS_SQL}),
flags AS (
  SELECT *,
         is_complete AS p1,
         is_complete AND passenger_count > 0 AS p2,
         is_complete AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 200 AS p3,
         is_complete AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 200
           AND trip_duration > 0 AND trip_duration <= 120 AS p4,
         is_complete AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 200
           AND trip_duration > 0 AND trip_duration <= 120
           AND fare_amount > 0 AND fare_amount <= 500 AS p5,
         is_complete AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 200
           AND trip_duration > 0 AND trip_duration <= 120
           AND fare_amount > 0 AND fare_amount <= 500 AND RatecodeID <> 99 AS p6
  FROM timed
)
"""

CLEANING_FUNNEL_SQL = _FLAGS + """
SELECT CAST(step AS INTEGER) AS step, rule, rows_left FROM (
  SELECT 0 AS step, 'input' AS rule, count(*) AS rows_left FROM flags
  UNION ALL SELECT 1, 'complete', count(*) FILTER (WHERE p1) FROM flags
  UNION ALL SELECT 2, 'passengers', count(*) FILTER (WHERE p2) FROM flags
  UNION ALL SELECT 3, 'distance', count(*) FILTER (WHERE p3) FROM flags
  UNION ALL SELECT 4, 'duration', count(*) FILTER (WHERE p4) FROM flags
  UNION ALL SELECT 5, 'fare', count(*) FILTER (WHERE p5) FROM flags
  UNION ALL SELECT 6, 'rate_code', count(*) FILTER (WHERE p6) FROM flags
)
"""

TRIP_REJECTION_COUNTS_SQL = _FLAGS + """
SELECT 'complete' AS rule, count(*) FILTER (WHERE NOT p1) AS rows FROM flags
UNION ALL SELECT 'passengers', count(*) FILTER (WHERE p1 AND NOT p2) FROM flags
UNION ALL SELECT 'distance', count(*) FILTER (WHERE p2 AND NOT p3) FROM flags
UNION ALL SELECT 'duration', count(*) FILTER (WHERE p3 AND NOT p4) FROM flags
UNION ALL SELECT 'fare', count(*) FILTER (WHERE p4 AND NOT p5) FROM flags
UNION ALL SELECT 'rate_code', count(*) FILTER (WHERE p5 AND NOT p6) FROM flags
UNION ALL SELECT 'kept', count(*) FILTER (WHERE p6) FROM flags
"""

DAILY_QUALITY_SUMMARY_SQL = _FLAGS + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS raw_rows,
       count(*) FILTER (WHERE NOT p1) AS incomplete_rows,
       count(*) FILTER (WHERE p6) AS silver_rows,
       count(*) FILTER (WHERE p6) / count(*) AS kept_share
FROM flags GROUP BY 1
"""

VENDOR_QUALITY_SUMMARY_SQL = _FLAGS + """
SELECT VendorID, count(*) AS raw_rows, count(*) FILTER (WHERE p6) AS silver_rows,
       count(*) FILTER (WHERE p6) / count(*) AS kept_share
FROM flags GROUP BY VendorID
"""

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {RAW_COLUMN_LIST_SQL}, count(*) AS copies
FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""

BRONZE_ROWS_BY_PICKUP_MONTH_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS rows, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS reversed_rows
FROM trip_records GROUP BY 1, 2
"""
