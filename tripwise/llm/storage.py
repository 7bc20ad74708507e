"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripwise.workspace import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table and read back, so that its lineage ends there.

    The table lies under ``spark.checkpoint.dir``, or the warehouse folder where that is unset.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
