"""Silver cleaning stated in DuckDB SQL, as an independent statement of the cleaning rules.

The tests compare the Spark jobs with these texts run by DuckDB over the same Parquet tables,
registered as views named ``trip_records``, ``trip_requests`` and ``eta_predictions``.
"""

from __future__ import annotations

from tripwise.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_NAMES
from pyspark.sql import types as T


def _complete(alias: str = "") -> str:
    parts = []
    for name, data_type in RAW_TRIP_COLUMNS:
        parts.append(f"{alias}{name} IS NOT NULL")
        if isinstance(data_type, T.DoubleType):
            # Some stored NaN bit patterns escape isnan(); their text form is always 'nan'.
            parts.append(f"lower(CAST({alias}{name} AS VARCHAR)) NOT LIKE '%nan%'")
    return " AND ".join(parts)


# True when a raw trip row has no null and no NaN.
COMPLETE_ROW_SQL = _complete()

RAW_COLUMN_LIST_SQL = ", ".join(RAW_TRIP_NAMES)

# Raw trips with the duration in minutes: whole-second difference over 60, rounded to 2 places.
TIMED_TRIPS_SQL = f"""
SELECT {RAW_COLUMN_LIST_SQL},
       round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2)
         AS trip_duration,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayof_week,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       ({COMPLETE_ROW_SQL}) AS is_complete
FROM trip_records
"""

# Every cleaning rule but the rate-code rule.
PROFILED_RULES_SQL = """
is_complete AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 200
AND trip_duration > 0 AND trip_duration <= 120 AND fare_amount > 0 AND fare_amount <= 500
"""

SILVER_RULES_SQL = PROFILED_RULES_SQL + " AND RatecodeID <> 99"

SILVER_COLUMN_LIST_SQL = RAW_COLUMN_LIST_SQL + ", trip_duration, pickuphour, dayof_week, month"

# The silver table and the profiled trips as common table expressions.
SILVER_CTE_SQL = f"""
timed AS ({TIMED_TRIPS_SQL}),
silver AS (SELECT {SILVER_COLUMN_LIST_SQL} FROM timed WHERE {SILVER_RULES_SQL}),
profiled AS (SELECT {SILVER_COLUMN_LIST_SQL} FROM timed WHERE {PROFILED_RULES_SQL})
"""

# The silver table itself.
SILVER_TRIPS_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"
