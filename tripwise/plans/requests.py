"""Scoring-request checks: validation with quarantine, rejection and retry summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import requests as ops
from tripwise.plans.inputs import requests
from tripwise.workspace import output_path


def write_quarantine(requests_df: DataFrame, path: str, batch_id: str) -> None:
    """Write the invalid rows, as received and with their reason, to the batch's own folder."""
    ops.rejected_requests(requests_df).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with its validity, rejection reason and typed fields.

    Invalid rows are also written to the workspace's request quarantine table.
    """
    received = requests(spark, data_dir)
    write_quarantine(received, output_path(spark, data_dir, "request_quarantine"),
                     "all")
    return ops.validate_requests(received)


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows counted by rejection reason, valid rows as 'valid'."""
    return ops.rejection_summary(ops.validate_requests(requests(spark, data_dir)))


def request_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids that arrived more than once, and whether their bodies agree."""
    return ops.retry_summary(requests(spark, data_dir))


def first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id with a valid row: the earliest valid one, parsed."""
    return ops.first_valid_requests(ops.validate_requests(requests(spark, data_dir)))
