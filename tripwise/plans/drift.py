"""Drift views: scoring requests against the silver trips the model learns from, and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans.inputs import silver
from tripwise.plans.requests import first_valid
from tripwise.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES


def _mean_std(df: DataFrame, columns: list[str]) -> dict:
    row = df.agg(*[agg for c in columns for agg in (
        F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample stddev of each numeric input in silver and in valid requests.

    shift = (request mean - silver mean) / silver stddev, null when that stddev is 0 or null.
    Each side is one aggregate pass; only the twelve pairs of statistics meet on the driver.
    """
    base = _mean_std(silver(spark, data_dir), NUMERIC_FEATURES)
    req = _mean_std(first_valid(spark, data_dir), NUMERIC_FEATURES)
    rows = []
    for c in NUMERIC_FEATURES:
        (sm, ss), (rm, rs) = base[c], req[c]
        shift = (rm - sm) / ss if ss and rm is not None and sm is not None else None
        rows.append((c, sm, ss, rm, rs, shift))
    return spark.createDataFrame(rows, "column_name string, silver_mean double, "
                                       "silver_stddev double, request_mean double, "
                                       "request_stddev double, shift double")


def _category_counts(df: DataFrame, side: str) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value"))
               for c in CATEGORY_FEATURES]
    total = df.agg(F.count(F.lit(1)))
    return (df.select(F.inline(F.array(*entries)))
            .groupBy("category", "value").agg(F.count(F.lit(1)).alias("n"))
            .select("category", "value",
                    (F.col("n") / total.scalar()).alias(f"{side}_share")))


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category value in silver and in valid requests, flagging unseen values.

    Both sides are reduced to (category, value) shares before they are combined with a
    union and a grouping, so no trip-level join happens.
    """
    base = _category_counts(silver(spark, data_dir), "silver").withColumn(
        "request_share", F.lit(None).cast("double"))
    req = _category_counts(first_valid(spark, data_dir), "request").withColumn(
        "silver_share", F.lit(None).cast("double"))
    both = base.unionByName(req).groupBy("category", "value").agg(
        F.max("silver_share").alias("silver_share"), F.max("request_share").alias("request_share"))
    return both.select(
        "category", "value",
        F.coalesce("silver_share", F.lit(0.0)).alias("silver_share"),
        F.coalesce("request_share", F.lit(0.0)).alias("request_share"),
        (F.col("request_share").isNotNull() & F.col("silver_share").isNull()).alias("unseen"),
    )


def monthly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver month and model column: rows, mean and sample stddev (null below 2 rows)."""
    columns = NUMERIC_FEATURES + [LABEL]
    per_month = silver(spark, data_dir).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[agg for i, c in enumerate(columns) for agg in (
            F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"))],
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev")) for i, c in enumerate(columns)]
    return per_month.select("month", "rows", F.inline(F.array(*entries))).select(
        "month", "column_name", "rows", "mean", "stddev")
