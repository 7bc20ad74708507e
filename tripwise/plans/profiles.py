"""Profiles of the raw, bronze-stage and silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import profiling
from tripwise.plans.inputs import profiled, raw_trips, silver, trips


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column of the trips as bronze sees them."""
    return profiling.null_profile(trips(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, names and types of the raw trips as stored."""
    return profiling.table_shape(raw_trips(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric silver column."""
    return profiling.describe_columns(silver(spark, data_dir))


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, approximate quartiles and max of every numeric silver column."""
    return profiling.quantile_summary(silver(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the 15 numeric trip columns, before the rate-code rule."""
    return profiling.correlation_matrix(profiled(spark, data_dir))


def label_correlation_rank(spark: SparkSession, data_dir: str, k: int = 14) -> DataFrame:
    """Numeric columns ranked by the strength of their correlation with trip duration."""
    return profiling.label_correlation_rank(profiled(spark, data_dir), k=k)


def median_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median duration per value of seven categories, before the rate-code rule."""
    return profiling.median_duration_by_category(profiled(spark, data_dir))


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, null included, of the raw category columns."""
    return profiling.distinct_category_values(trips(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 silver trips in pickup order."""
    return profiling.silver_preview(silver(spark, data_dir))
