"""The full refresh: bronze ingestion, then silver cleaning, then model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.plans.ingest import clean_silver_table, ingest_bronze_table
from tripwise.plans.modelling import model_path, train_and_save
from tripwise.schemas import DEFAULT_MODEL_VERSION
from tripwise.sources.trips import table_path
from tripwise.workspace import output_path


def refresh(spark: SparkSession, input_path: str, bronze_path: str, silver_path: str,
            model_path: str, version: str = DEFAULT_MODEL_VERSION) -> dict:
    """Run the three stages in order, each reading what the previous one wrote.

    A failing stage raises, so later stages never run on missing or partial input.
    """
    bronze = ingest_bronze_table(spark, input_path, bronze_path)
    bronze_rows = bronze.count()
    silver = clean_silver_table(spark, bronze_path, silver_path)
    silver_rows = silver.count()
    _, metrics = train_and_save(silver, model_path, version=version)
    return {"bronze_rows": bronze_rows, "silver_rows": silver_rows, **metrics}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver and the model from the raw trips; report counts and metrics."""
    out = refresh(
        spark, table_path(data_dir, "trip_records"),
        output_path(spark, data_dir, "refresh/bronze"),
        output_path(spark, data_dir, "refresh/silver"),
        model_path(spark, data_dir),
    )
    cols = ["bronze_rows", "silver_rows", "train_rows", "test_rows", "rmse", "mae", "r2"]
    return spark.createDataFrame(
        [tuple(out[c] for c in cols)],
        "bronze_rows bigint, silver_rows bigint, train_rows bigint, test_rows bigint, "
        "rmse double, mae double, r2 double")
