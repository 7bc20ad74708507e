"""The silver reports stated in DuckDB SQL, each named for what it computes."""

from __future__ import annotations

from tripwise.plans.silver_sql import SILVER_CTE_SQL
from tripwise.schemas import MONEY_COLUMNS

_W = f"WITH {SILVER_CTE_SQL}"

AVG_DURATION_BY_HOUR_SQL = f"""{_W}
SELECT pickuphour, avg(trip_duration) AS avg_trip_duration
FROM silver GROUP BY pickuphour ORDER BY pickuphour
"""

PAYMENT_ANALYSIS_SQL = f"""{_W}
SELECT payment_type, count(*) AS total_trips, avg(trip_duration) AS avg_duration
FROM silver GROUP BY payment_type
"""

AVG_DURATION_BY_HOUR_WEEKDAY_SQL = f"""{_W}
SELECT dayof_week, pickuphour, count(*) AS trips, avg(trip_duration) AS avg_trip_duration
FROM silver GROUP BY dayof_week, pickuphour
"""

MONTHLY_TRIP_SUMMARY_SQL = f"""{_W}
SELECT month, count(*) AS trips, avg(trip_duration) AS avg_trip_duration,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_amount,
       sum(total_amount) AS total_revenue
FROM silver GROUP BY month
"""

DURATION_BY_PICKUP_ZONE_SQL = f"""{_W}
SELECT PULocationID, count(*) AS trips, avg(trip_duration) AS avg_trip_duration,
       avg(trip_distance) AS avg_trip_distance
FROM silver GROUP BY PULocationID
"""

ROUTE_DURATION_SUMMARY_SQL = f"""{_W}
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_duration) AS avg_trip_duration,
       min(trip_duration) AS min_trip_duration, max(trip_duration) AS max_trip_duration,
       avg(trip_distance) AS avg_trip_distance
FROM silver GROUP BY PULocationID, DOLocationID
"""

TOP_ROUTES_SQL = f"""{_W},
routes AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_duration) AS avg_trip_duration
  FROM silver GROUP BY PULocationID, DOLocationID
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER)
           AS route_rank, *
  FROM routes
)
SELECT route_rank, PULocationID, DOLocationID, trips, avg_trip_duration
FROM ranked WHERE route_rank <= 20
"""

RATE_CODE_DISTRIBUTION_SQL = f"""{_W}
SELECT RatecodeID, count(*) AS trips,
       count(*) * 100.0 / (SELECT count(*) FROM silver) AS share_pct
FROM silver GROUP BY RatecodeID
"""

PAYMENT_DURATION_QUARTILES_SQL = f"""{_W},
ranked AS (
  SELECT payment_type, trip_duration AS v,
         count(*) OVER (PARTITION BY payment_type) AS n,
         count(*) OVER (PARTITION BY payment_type ORDER BY trip_duration
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below
  FROM silver
)
SELECT payment_type, max(n) AS trips,
       min(v) FILTER (WHERE at_or_below >= 0.25 * n) AS q25,
       min(v) FILTER (WHERE at_or_below >= 0.5 * n) AS q50,
       min(v) FILTER (WHERE at_or_below >= 0.75 * n) AS q75
FROM ranked GROUP BY payment_type
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""{_W}
SELECT Airport_fee > 0 AS airport_pickup, count(*) AS trips,
       avg(trip_duration) AS avg_trip_duration, avg(trip_distance) AS avg_trip_distance,
       avg(fare_amount) AS avg_fare_amount
FROM silver GROUP BY Airport_fee > 0
"""

SPEED_BY_HOUR_SQL = f"""{_W}
SELECT pickuphour, count(*) AS trips,
       sum(trip_distance) / (sum(trip_duration) / 60.0) AS avg_speed_mph
FROM silver GROUP BY pickuphour
"""

DURATION_HISTOGRAM_SQL = f"""{_W}
SELECT CAST(floor(trip_duration) AS INTEGER) AS minute, count(*) AS trips
FROM silver GROUP BY 1
"""

NEGATIVE_AMOUNT_COUNTS_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS negative_rows, "
    f"CAST(min({c}) AS DOUBLE) AS min_value FROM silver"
    for c in MONEY_COLUMNS
)
