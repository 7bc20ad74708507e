"""Cleaning rules on small hand-built trips, including the boundary and odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwise.operators.cleaning import cleaning_funnel, clean_trips, rejection_counts
from tripwise.operators.profiling import (
    correlation_matrix,
    distinct_category_values,
    median_duration_by_category,
    null_profile,
)
from tripwise.operators.reports import avg_duration_by_hour, payment_duration_quartiles
from tripwise.schemas import RAW_TRIP_NAMES, RAW_TRIP_SCHEMA
from tripwise.sources.trips import SchemaMismatch, conform

NAN = float("nan")
# A plausible trip made up for the test; each case changes a few of its fields.
BASE = {
    "VendorID": 2, "tpep_pickup_datetime": dt.datetime(2025, 1, 8, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 8, 10, 12, 0), "passenger_count": 1,
    "trip_distance": 2.5, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 132,
    "DOLocationID": 48, "payment_type": 1, "fare_amount": 15.0, "extra": 1.0, "mta_tax": 0.5,
    "tip_amount": 3.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 21.0,
    "congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75,
}


def trip(**changes):
    row = {**BASE, **changes}
    return tuple(row[c] for c in RAW_TRIP_NAMES)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def kept(spark, **changes):
    return clean_trips(frame(spark, [trip(**changes)])).count() == 1


@pytest.mark.parametrize("changes,keep", [
    ({}, True),
    ({"cbd_congestion_fee": None}, False),
    ({"tip_amount": NAN}, False),
    ({"trip_distance": 0.5, "RatecodeID": 7, "tip_amount": -2.0}, True),
    ({"passenger_count": 0}, False),
    ({"trip_distance": 0.0}, False),
    ({"trip_distance": 199.99}, True),
    ({"trip_distance": 200.0}, False),
    ({"fare_amount": 500.0}, True),
    ({"fare_amount": 500.01}, False),
    ({"fare_amount": 0.0}, False),
    ({"RatecodeID": 99}, False),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 8, 12, 0, 0)}, True),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 8, 12, 0, 1)}, False),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 8, 10, 0, 0)}, False),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 8, 9, 0, 0)}, False),
])
def test_rules(spark, changes, keep):
    assert kept(spark, **changes) == keep


def test_duration_cuts_each_time_to_seconds(spark):
    row = trip(tpep_pickup_datetime=dt.datetime(2025, 1, 1, 0, 0, 0, 900000),
               tpep_dropoff_datetime=dt.datetime(2025, 1, 1, 0, 0, 1, 100000))
    out = clean_trips(frame(spark, [row])).first()
    assert out["trip_duration"] == 0.02


def test_wall_clock_duration_across_clock_change(spark):
    row = trip(tpep_pickup_datetime=dt.datetime(2025, 3, 9, 1, 50),
               tpep_dropoff_datetime=dt.datetime(2025, 3, 9, 3, 10))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert clean_trips(frame(spark, [row])).first()["trip_duration"] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_features(spark):
    row = trip(tpep_pickup_datetime=dt.datetime(2024, 1, 7, 23, 30),
               tpep_dropoff_datetime=dt.datetime(2024, 1, 7, 23, 50))
    out = clean_trips(frame(spark, [row])).first()
    assert (out["pickuphour"], out["dayof_week"], out["month"]) == (23, 1, 1)


def test_repeated_rows_stay_and_cleaning_is_idempotent(spark):
    df = frame(spark, [trip(), trip(), trip(passenger_count=0)])
    once = clean_trips(df)
    assert once.count() == 2
    again = clean_trips(once.select(*RAW_TRIP_NAMES))
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_empty_input_keeps_schemas(spark):
    empty = frame(spark, [])
    silver = clean_trips(empty)
    assert silver.count() == 0
    assert silver.columns[-4:] == ["trip_duration", "pickuphour", "dayof_week", "month"]
    assert avg_duration_by_hour(silver).collect() == []
    assert null_profile(empty).where(F.col("null_pct").isNotNull()).count() == 0


def test_case_insensitive_names_and_missing_columns(spark):
    df = frame(spark, [trip()]).withColumnRenamed("RatecodeID", "RateCodeID")
    assert conform(df).columns == RAW_TRIP_NAMES
    with pytest.raises(SchemaMismatch):
        conform(df.drop("fare_amount"))
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("fare_amount", F.lit("12")))


def test_funnel_and_rejections_add_up(spark):
    rows = [trip(), trip(passenger_count=None), trip(passenger_count=0),
            trip(trip_distance=300.0), trip(RatecodeID=99), trip(fare_amount=-3.0)]
    funnel = [r["rows_left"] for r in cleaning_funnel(frame(spark, rows)).orderBy("step").collect()]
    assert funnel == [6, 5, 4, 3, 3, 2, 1]
    rejected = {r["rule"]: r["rows"] for r in rejection_counts(frame(spark, rows)).collect()}
    assert rejected == {"complete": 1, "passengers": 1, "distance": 1, "duration": 0,
                        "fare": 1, "rate_code": 1, "kept": 1}


def test_observed_median_and_exact_quartiles(spark):
    rows = [trip(tpep_dropoff_datetime=BASE["tpep_pickup_datetime"] + dt.timedelta(minutes=m))
            for m in (1, 2, 3, 4)]
    silver = clean_trips(frame(spark, rows))
    medians = median_duration_by_category(silver, categories=["VendorID"]).first()
    assert medians["median_trip_duration"] == 2.0
    q = payment_duration_quartiles(silver).first()
    assert (q["q25"], q["q50"], q["q75"]) == (1.0, 2.0, 3.0)


def test_constant_column_has_null_correlation(spark):
    rows = [trip(trip_distance=d, fare_amount=5.0 + d) for d in (1.0, 2.0, 3.0)]
    silver = clean_trips(frame(spark, rows))
    corr = {(r["col_a"], r["col_b"]): r["corr"]
            for r in correlation_matrix(silver, ["trip_distance", "fare_amount",
                                                 "mta_tax"]).collect()}
    assert corr[("mta_tax", "mta_tax")] is None
    assert corr[("trip_distance", "mta_tax")] is None
    assert corr[("trip_distance", "trip_distance")] == 1.0
    assert corr[("trip_distance", "fare_amount")] == pytest.approx(1.0)


def test_distinct_values_fold_negative_zero(spark):
    rows = [trip(cbd_congestion_fee=0.0), trip(cbd_congestion_fee=-0.0),
            trip(cbd_congestion_fee=None)]
    got = {(r["value"], r["rows"]) for r in distinct_category_values(
        frame(spark, rows), ["cbd_congestion_fee"]).collect()}
    assert got == {("0.0", 2), (None, 1)}
