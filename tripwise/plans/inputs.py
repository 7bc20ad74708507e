"""Readers for the input tables of a data folder, and the silver view derived from them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripwise.functions.trip import DEFAULT_RULES
from tripwise.operators.cleaning import profiled_trips
from tripwise.plans.stored_silver import refresh_from_files
from tripwise.sources.snapshots import PartTable
from tripwise.sources.trips import read_parquet, read_trips, table_path
from tripwise.workspace import output_path

TRIPS = "trip_records"
REQUESTS = "trip_requests"
PREDICTIONS = "eta_predictions"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips as stored, before any conformance (for schema and shape checks)."""
    return read_parquet(spark, table_path(data_dir, TRIPS))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips conformed to the 20 declared columns and types."""
    return read_trips(spark, table_path(data_dir, TRIPS))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing every cleaning rule but the rate-code rule, stored file by file.

    The completeness rule reads every column, so deriving cleaned trips inside each report
    would make even a two-column report scan the whole raw table. Instead the cleaned trips are
    kept under the workspace, where only new and changed input files are cleaned again, and every
    report reads just the columns it needs from that table.
    """
    # Zone-aware input timestamps become wall-clock values in the session zone, so the zone
    # is part of the key.
    zone = spark.conf.get("spark.sql.session.timeZone").replace("/", "_")
    rules = hashlib.sha1(repr(DEFAULT_RULES).encode("utf-8")).hexdigest()[:8]
    table = PartTable(spark, output_path(spark, data_dir, f"cleaned/{zone}-{rules}"))
    return refresh_from_files(table, table_path(data_dir, TRIPS), profiled_trips)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips: the stored cleaned trips without the unknown rate code.

    The rate-code rule is a filter on a stored column, so it reaches the Parquet scan.
    """
    return cleaned(spark, data_dir).where(DEFAULT_RULES.rate_code())


def profiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing every cleaning rule but the rate-code rule."""
    return cleaned(spark, data_dir)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, REQUESTS))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, PREDICTIONS))
