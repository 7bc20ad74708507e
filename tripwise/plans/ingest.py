"""Storage jobs: bronze ingestion, silver cleaning, compaction and the stored-silver check.

The ``*_table`` functions take explicit paths and are what a scheduler calls; the
``(spark, data_dir)`` functions run them against a folder of input tables, writing under the
session's workspace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.cleaning import (clean_trips, count_nulls, rejected_trips,
                                         silver_rule_violations)
from tripwise.sources.sinks import compact_parquet as compact_table
from tripwise.sources.sinks import read_back, write_parquet
from tripwise.sources.trips import conform, read_parquet, read_trips, table_path
from tripwise.workspace import output_path

TRIPS = "trip_records"


class IncompleteSilver(RuntimeError):
    """Raised when a written silver table holds a null or NaN."""


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ingest_bronze_table(
    spark: SparkSession,
    input_path: str,
    bronze_path: str,
    run_time: dt.datetime | None = None,
    files: int | None = None,
) -> DataFrame:
    """Raw trips plus ingestion time and source file, written to ``bronze_path``.

    The 20 columns are checked (case-insensitive names, usable types) before anything is
    written. ``ingestion_timestamp`` is one literal run time for every row, so retried tasks
    and later reads agree; ``source_file`` comes from the scan's file metadata, which unlike
    ``input_file_name()`` does not block filter pushdown. Returns a scan of the written table.
    """
    run_time = run_time or _utc_now()
    raw = read_parquet(spark, input_path)
    bronze = conform(raw, extra=[
        F.lit(run_time).cast("timestamp").alias("ingestion_timestamp"),
        F.col("_metadata.file_path").alias("source_file"),
    ])
    write_parquet(bronze, bronze_path, files)
    return read_back(spark, bronze_path)


def clean_silver_table(spark: SparkSession, input_path: str, silver_path: str,
                       files: int | None = None) -> DataFrame:
    """Clean raw or bronze trips into ``silver_path`` and verify the written table.

    Cleaning is one narrow stage; the check afterwards rescans the written files and fails the
    job if any value is null or NaN.
    """
    silver = clean_trips(read_trips(spark, input_path))
    write_parquet(silver, silver_path, files)
    written = read_back(spark, silver_path)
    bad = count_nulls(written).first()["incomplete_rows"]
    if bad:
        raise IncompleteSilver(f"{bad} rows of {silver_path} hold a null or NaN")
    return written


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw trips into the workspace's bronze table and return what was written."""
    return ingest_bronze_table(spark, table_path(data_dir, TRIPS),
                               output_path(spark, data_dir, "bronze"))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips into the workspace's silver table and return what was written."""
    return clean_silver_table(spark, table_path(data_dir, TRIPS),
                              output_path(spark, data_dir, "silver"))


def compact_parquet(spark: SparkSession, data_dir: str, files: int = 1) -> DataFrame:
    """Rewrite the raw trips into ``files`` Parquet files and return the rewritten table."""
    trips = read_trips(spark, table_path(data_dir, TRIPS))
    return compact_table(trips, output_path(spark, data_dir, f"compacted_{files}"), files)


def silver_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then count the rows of the stored table breaking each rule or definition."""
    stored = silver_clean(spark, data_dir)
    return silver_rule_violations(stored)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips that cleaning rejects, with the rules they break, and return them."""
    path = output_path(spark, data_dir, "trip_quarantine")
    write_parquet(rejected_trips(read_trips(spark, table_path(data_dir, TRIPS))), path)
    return read_back(spark, path)
