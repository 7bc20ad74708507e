"""Relational-database export of silver and parallel range reads back, via Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_column_types(df: DataFrame, length: int = 255) -> str:
    """``createTableColumnTypes`` value storing every string column as VARCHAR(length)."""
    return ", ".join(f"{f.name} VARCHAR({length})" for f in df.schema.fields
                     if isinstance(f.dataType, T.StringType))


def export_table(df: DataFrame, url: str, table: str, user: str, password: str,
                 batch_size: int = 10_000, writers: int | None = None,
                 driver: str | None = None, text_length: int = 255) -> None:
    """Replace the contents of ``table`` with ``df``.

    Rows are inserted in batches of ``batch_size`` from ``writers`` parallel connections (the
    DataFrame's partitions when not given). The table is truncated rather than dropped when it
    exists, and text columns are created as variable-length character columns.
    """
    props = {
        "user": user, "password": password, "batchsize": str(batch_size), "truncate": "true",
    }
    columns = text_column_types(df, text_length)
    if columns:
        props["createTableColumnTypes"] = columns
    if writers:
        props["numPartitions"] = str(writers)
    if driver:
        props["driver"] = driver
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def read_ranges(spark: SparkSession, url: str, table: str, user: str, password: str,
                column: str = "PULocationID", lower: int = 1, upper: int = 266,
                ranges: int = 8, driver: str | None = None) -> DataFrame:
    """Read ``table`` as ``ranges`` parallel queries over ``column``.

    Spark's JDBC partitioning gives the first range every value below ``lower`` plus nulls, and
    the last range every value above ``upper``, so each row is read exactly once whatever the
    bounds. Timestamps come back as wall-clock values without a zone.
    """
    props = {"user": user, "password": password, "preferTimestampNTZ": "true"}
    if driver:
        props["driver"] = driver
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=ranges, properties=props)


def copy_parquet_to_table(spark: SparkSession, parquet_path: str, url: str, table: str,
                          user: str, password: str, **options) -> None:
    """Copy a stored Parquet table (such as silver) into a database table, replacing it."""
    export_table(spark.read.parquet(parquet_path), url, table, user, password, **options)
