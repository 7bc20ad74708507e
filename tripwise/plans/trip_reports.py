"""Reports over silver trips: duration by hour, payment type, zone, route and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import reports
from tripwise.plans.inputs import silver


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per pickup hour, sorted by hour."""
    return reports.avg_duration_by_hour(silver(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean duration per payment type."""
    return reports.payment_analysis(silver(spark, data_dir))


def avg_duration_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean duration per weekday and pickup hour."""
    return reports.avg_duration_by_hour_weekday(silver(spark, data_dir))


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration, distance, fare and revenue per pickup month."""
    return reports.monthly_trip_summary(silver(spark, data_dir))


def duration_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean duration and distance per pickup zone."""
    return reports.duration_by_pickup_zone(silver(spark, data_dir))


def route_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and duration statistics per ordered zone pair."""
    return reports.route_duration_summary(silver(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest zone pairs with their mean duration."""
    return reports.top_routes(silver(spark, data_dir))


def rate_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and share per rate code after cleaning."""
    return reports.rate_code_distribution(silver(spark, data_dir))


def payment_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration quartiles per payment type."""
    return reports.payment_duration_quartiles(silver(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with an airport fee against the others."""
    return reports.airport_trip_summary(silver(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean travel speed per pickup hour (total miles over total hours)."""
    return reports.speed_by_hour(silver(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count per whole minute of duration."""
    return reports.duration_histogram(silver(spark, data_dir))


def negative_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative value per money column, and each column's minimum."""
    return reports.negative_amount_counts(silver(spark, data_dir))
