"""Column names, types and roles of the trip, request and prediction-log tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns in their canonical order and spelling, with the type each is read as.
RAW_TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
RAW_TRIP_NAMES: list[str] = [name for name, _ in RAW_TRIP_COLUMNS]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_COLUMNS])

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Lineage columns that bronze adds and silver removes.
LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file"]

# Columns that silver adds after the raw ones, in order.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_duration", T.DoubleType()),
    ("pickuphour", T.IntegerType()),
    ("dayof_week", T.IntegerType()),
    ("month", T.IntegerType()),
]
SILVER_NAMES: list[str] = RAW_TRIP_NAMES + [name for name, _ in DERIVED_COLUMNS]

LABEL = "trip_duration"

# Money columns in schema order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]

# Model inputs: six numbers, then three categories.
NUMERIC_FEATURES = [
    "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount", "Airport_fee",
]
CATEGORY_FEATURES = ["RatecodeID", "pickuphour", "dayof_week"]
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORY_FEATURES

# Inputs known before a trip starts (fare, tip, tolls, total and airport fee are known only at
# its end).
PRETRIP_NUMERIC_FEATURES = ["trip_distance"]

# The 15 numeric trip columns whose correlations are profiled, in this order.
CORRELATION_COLUMNS = [
    "passenger_count", "trip_distance", "PULocationID", "DOLocationID", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "trip_duration",
]

# Categories whose per-value median duration is profiled.
PROFILE_CATEGORIES = [
    "VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type", "pickuphour", "dayof_week",
    "month",
]

# Raw category columns whose distinct values are listed.
DISTINCT_VALUE_COLUMNS = [
    "VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type", "cbd_congestion_fee",
]

# Scoring-request fields, in validation order; the last three must be whole numbers.
REQUEST_DECIMAL_FIELDS = NUMERIC_FEATURES
REQUEST_WHOLE_FIELDS = CATEGORY_FEATURES
REQUEST_FIELDS = REQUEST_DECIMAL_FIELDS + REQUEST_WHOLE_FIELDS

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("predicted_trip_duration", T.DoubleType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

DEFAULT_MODEL_VERSION = "1.1"


def numeric_silver_columns() -> list[str]:
    """Silver columns that hold numbers: all but the two timestamps and the flag."""
    skip = {PICKUP, DROPOFF, "store_and_fwd_flag"}
    return [c for c in SILVER_NAMES if c not in skip]
