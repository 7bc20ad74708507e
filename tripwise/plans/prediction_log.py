"""Views of the prediction log as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import prediction_log as ops
from tripwise.plans.inputs import prediction_log, requests
from tripwise.plans.requests import first_valid


def latest_prediction_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest log entry per request id, with the number of entries."""
    return ops.latest_per_request(prediction_log(spark, data_dir))


def duplicate_prediction_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids logged more than once."""
    return ops.duplicate_entries(prediction_log(spark, data_dir))


def prediction_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily entries, mean and percentiles of predictions per model version."""
    return ops.daily_monitor(prediction_log(spark, data_dir))


def prediction_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the share of valid requests that have a logged prediction."""
    return ops.request_coverage(first_valid(spark, data_dir), prediction_log(spark, data_dir))


def request_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first arrival, how many requests were logged and how long that took."""
    return ops.scoring_latency(requests(spark, data_dir), prediction_log(spark, data_dir))
