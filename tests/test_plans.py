"""Physical plans: filters reach the scan, cleaning stays in one stage, no Python in the work."""

from __future__ import annotations

from conftest import data_dir
from tripwise.plans import trip_reports
from tripwise.operators.cleaning import clean_trips
from tripwise.plans.inputs import trips


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_cleaning_is_one_stage_with_pushed_range_filters(spark):
    plan = plan_of(clean_trips(trips(spark, data_dir("sf0.01"))))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    for pushed in ("GreaterThan(passenger_count,0)", "LessThan(trip_distance,200.0)",
                   "LessThanOrEqual(fare_amount,500.0)", "Not(EqualTo(RatecodeID,99))"):
        assert pushed in plan


def test_reports_aggregate_before_the_shuffle(spark):
    plan = plan_of(trip_reports.duration_by_pickup_zone(spark, data_dir("sf0.01")))
    assert "partial_count(1)" in plan and "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning(PULocationID") == 1


def test_reports_read_only_their_columns_from_stored_trips(spark):
    plan = plan_of(trip_reports.avg_duration_by_hour(spark, data_dir("sf0.01")))
    schema = plan.split("ReadSchema: ", 1)[1].split(">", 1)[0]
    assert schema == "struct<RatecodeID:bigint,trip_duration:double,pickuphour:int"
    assert "Not(EqualTo(RatecodeID,99))" in plan
