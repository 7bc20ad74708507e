"""Grouped reports over silver trips.

Every report is a single hash aggregation: partial aggregates are computed on each input
partition before the shuffle, so a dominant key (an airport zone with a tenth of all trips, a
vendor with three quarters) sends one partial row per partition, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.stats import exact_percentile, rows_from_wide
from tripwise.schemas import LABEL, MONEY_COLUMNS


def _avg(c: str) -> F.Column:
    return F.avg(F.col(c))


def avg_duration_by_hour(silver: DataFrame) -> DataFrame:
    """Mean trip duration per pickup hour, sorted by hour; hours without trips are absent."""
    return (silver.groupBy("pickuphour")
            .agg(_avg(LABEL).alias("avg_trip_duration"))
            .orderBy("pickuphour"))


def payment_analysis(silver: DataFrame) -> DataFrame:
    """Trip count and mean duration per payment type."""
    return silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"), _avg(LABEL).alias("avg_duration"))


def avg_duration_by_hour_weekday(silver: DataFrame) -> DataFrame:
    """Trip count and mean duration per (weekday, pickup hour)."""
    return silver.groupBy("dayof_week", "pickuphour").agg(
        F.count(F.lit(1)).alias("trips"), _avg(LABEL).alias("avg_trip_duration"))


def monthly_trip_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean duration, distance and fare, and revenue (sum of totals) per pickup month."""
    return silver.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        _avg(LABEL).alias("avg_trip_duration"),
        _avg("trip_distance").alias("avg_trip_distance"),
        _avg("fare_amount").alias("avg_fare_amount"),
        F.sum("total_amount").alias("total_revenue"),
    )


def duration_by_pickup_zone(silver: DataFrame) -> DataFrame:
    """Trip count, mean duration and mean distance per pickup zone."""
    return silver.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        _avg(LABEL).alias("avg_trip_duration"),
        _avg("trip_distance").alias("avg_trip_distance"),
    )


def route_duration_summary(silver: DataFrame) -> DataFrame:
    """Per ordered (pickup zone, drop-off zone) pair: count and duration statistics."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        _avg(LABEL).alias("avg_trip_duration"),
        F.min(LABEL).alias("min_trip_duration"),
        F.max(LABEL).alias("max_trip_duration"),
        _avg("trip_distance").alias("avg_trip_distance"),
    )


def top_routes(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` zone pairs with the most trips (ties to smaller zone ids), ranked from 1.

    Pairs are aggregated first; the top-n is then a per-partition top-n plus a small merge.
    """
    routes = silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), _avg(LABEL).alias("avg_trip_duration"))
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = routes.orderBy(*order).limit(n)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("trips")).alias("neg_trips"), "PULocationID", "DOLocationID", "trips",
        "avg_trip_duration"))).alias("routes")).select(F.posexplode("routes"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("route_rank"),
        F.col("col.PULocationID").alias("PULocationID"),
        F.col("col.DOLocationID").alias("DOLocationID"),
        F.col("col.trips").alias("trips"),
        F.col("col.avg_trip_duration").alias("avg_trip_duration"),
    )


def rate_code_distribution(silver: DataFrame) -> DataFrame:
    """Trip count and percentage share per rate code.

    The trips are read once: the total adds up the counts of the few rate codes.
    """
    total = F.sum("trips").over(Window.partitionBy())
    return silver.groupBy("RatecodeID").agg(F.count(F.lit(1)).alias("trips")).select(
        "RatecodeID", "trips",
        (F.col("trips") * F.lit(100.0) / total).alias("share_pct"),
    )


def payment_duration_quartiles(silver: DataFrame) -> DataFrame:
    """Exact quartiles of duration per payment type.

    The quartile for p is the smallest duration v with at least p * n of the group's rows at or
    below v. The exact percentile keeps a count per distinct value, and durations are whole
    hundredths of a minute within cleaning's range, so each group's state stays small however
    many trips it holds.
    """
    return silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_percentile(LABEL, 0.25).alias("q25"),
        exact_percentile(LABEL, 0.5).alias("q50"),
        exact_percentile(LABEL, 0.75).alias("q75"),
    )


def airport_trip_summary(silver: DataFrame) -> DataFrame:
    """Trips with an airport fee (> 0) against the others: count and means."""
    return silver.groupBy((F.col("Airport_fee") > 0).alias("airport_pickup")).agg(
        F.count(F.lit(1)).alias("trips"),
        _avg(LABEL).alias("avg_trip_duration"),
        _avg("trip_distance").alias("avg_trip_distance"),
        _avg("fare_amount").alias("avg_fare_amount"),
    )


def speed_by_hour(silver: DataFrame) -> DataFrame:
    """Trips and mean speed per pickup hour, as total miles over total hours."""
    return silver.groupBy("pickuphour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(F.sum("trip_distance"), F.sum(LABEL) / F.lit(60.0)).alias("avg_speed_mph"),
    )


def duration_histogram(silver: DataFrame) -> DataFrame:
    """Trip count per whole minute of duration (floor)."""
    return silver.groupBy(F.floor(LABEL).cast("int").alias("minute")).agg(
        F.count(F.lit(1)).alias("trips"))


def negative_amount_counts(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per money column: rows below zero and the smallest value."""
    columns = columns or MONEY_COLUMNS
    wide = silver.agg(*[
        agg for i, c in enumerate(columns)
        for agg in (F.count_if(F.col(c) < 0).alias(f"__n{i}"), F.min(c).alias(f"__m{i}"))
    ])
    return rows_from_wide(wide, [
        {"column_name": F.lit(c), "negative_rows": F.col(f"__n{i}"),
         "min_value": F.col(f"__m{i}").cast("double")}
        for i, c in enumerate(columns)
    ])
