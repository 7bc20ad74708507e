"""Trip-duration quartiles for any range of pickup dates, from one small summary for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans.inputs import silver
from tripwise.schemas import LABEL, PICKUP
from tripwise.sources.sinks import read_back, write_parquet
from tripwise.workspace import output_path

#: Size of the sketches; at this size ranks are off by about 0.3% of the trips.
SKETCH_SIZE = 1000


def daily_summaries(trips: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """For each pickup date: trips, shortest, longest, and a mergeable sketch of durations."""
    return trips.groupBy(F.to_date(PICKUP).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.min(LABEL).alias("shortest"),
        F.max(LABEL).alias("longest"), F.kll_sketch_agg_double(LABEL, size).alias("sketch"))


def quartiles_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Quartiles for each ``first_day, last_day`` of ``ranges``, both days included.

    Quartiles are durations that occur in the range. Ranges without trips have 0 trips and nulls.
    """
    days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    merged = ranges.distinct().select("*", F.explode_outer(days).alias("day")).join(
        summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.min("shortest").alias("min_duration"), F.max("longest").alias("max_duration"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = [F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double(
        "sketch", F.lit(p))).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))]
    return merged.select("first_day", "last_day", "trips", "min_duration", *quartiles,
                         "max_duration")


def rolling_duration_quantiles(spark: SparkSession, data_dir: str,
                               ranges: DataFrame | None = None) -> DataFrame:
    """Store one summary for each pickup date of silver and answer ``ranges`` from them alone.

    By default there is a range for every pickup date: the seven days that end with it.
    """
    path = output_path(spark, data_dir, "daily_durations")
    write_parquet(daily_summaries(silver(spark, data_dir)), path)
    summaries = read_back(spark, path)
    if ranges is None:
        ranges = summaries.select(F.date_sub("day", 6).alias("first_day"),
                                  F.col("day").alias("last_day"))
    return quartiles_of_ranges(summaries, ranges)
