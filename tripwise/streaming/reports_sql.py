"""Final results of the streaming reports stated in DuckDB SQL over the whole input."""

from __future__ import annotations

from tripwise.plans.silver_sql import SILVER_CTE_SQL

# Trips and mean duration per 15-minute pickup window aligned to midnight.
TRIP_WINDOWS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS trips, avg(trip_duration) AS avg_trip_duration
FROM silver GROUP BY 1, 2
"""

# Daily log entries, distinct keyed requests, mean and negatives per model version (UTC days).
PREDICTION_MONITOR_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, model_version,
       count(*) AS entries, count(DISTINCT request_id) AS keyed_requests,
       avg(predicted_trip_duration) AS mean_prediction,
       count(*) FILTER (WHERE predicted_trip_duration < 0) AS negative_predictions
FROM eta_predictions GROUP BY 1, 2
"""
