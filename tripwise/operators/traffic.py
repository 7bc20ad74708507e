"""Recent-traffic features per pickup zone, for a duration model of temporal patterns.

Wall-clock time is cut into windows of ``minutes``. For every (zone, window) the features
describe the trips from that zone that ended 1, 2 and 4 windows earlier and one week earlier:
their count and mean duration. Trips still under way have no known duration and play no part, so
the features are known when a trip starts.

The lagged values come from one aggregation: each (zone, window) summary is emitted once per
lag, keyed by the window it describes, and a single grouping pivots the lags into columns. No
self-joins, and the grouping key (zone, window) spreads even the busiest zone over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.schemas import DROPOFF, LABEL, PICKUP

WEEK_MINUTES = 7 * 24 * 60


def window_index(minutes: int, time: str = PICKUP) -> Column:
    """Whole windows since the epoch of a wall-clock time."""
    return F.floor(F.unix_timestamp(F.col(time)) / F.lit(minutes * 60)).cast("bigint")


def lag_names(minutes: int) -> list[tuple[str, int]]:
    """(feature suffix, windows back) for the lags used."""
    return [("1", 1), ("2", 2), ("4", 4), ("week", WEEK_MINUTES // minutes)]


def traffic_features(silver: DataFrame, minutes: int = 15, zone: str = "PULocationID"
                     ) -> DataFrame:
    """Per (zone, window): counts and mean durations of the trips that ended in earlier ones."""
    per_window = silver.groupBy(zone, window_index(minutes, DROPOFF).alias("window")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(LABEL).alias("mean_duration"))
    lags = lag_names(minutes)
    shifted = per_window.select(
        zone, "trips", "mean_duration",
        F.explode(F.array(*[F.struct(F.lit(name).alias("lag"),
                                     (F.col("window") + F.lit(back)).alias("window"))
                            for name, back in lags])).alias("s"),
    ).select(zone, F.col("s.window").alias("window"), F.col("s.lag").alias("lag"),
             "trips", "mean_duration")
    aggs = []
    for name, _ in lags:
        here = F.col("lag") == F.lit(name)
        aggs += [F.max(F.when(here, F.col("trips"))).alias(f"trips_lag_{name}"),
                 F.max(F.when(here, F.col("mean_duration"))).alias(f"duration_lag_{name}")]
    return shifted.groupBy(zone, "window").agg(*aggs)


def feature_columns(minutes: int = 15) -> list[str]:
    return [c for name, _ in lag_names(minutes)
            for c in (f"trips_lag_{name}", f"duration_lag_{name}")]


def with_traffic(trips: DataFrame, minutes: int = 15, zone: str = "PULocationID"
                 ) -> DataFrame:
    """Trips with the traffic features of their zone and pickup window.

    Windows with no earlier traffic get 0 trips and a duration of -1 (a value trees can split
    on), since the model's assembler accepts no nulls.
    """
    features = traffic_features(trips, minutes, zone)
    joined = trips.withColumn("window", window_index(minutes)).join(
        features, [zone, "window"], "left")
    return joined.select(*trips.columns, *[
        F.coalesce(F.col(c), F.lit(0 if c.startswith("trips") else -1)).cast("double").alias(c)
        for c in feature_columns(minutes)])


def zone_traffic(silver: DataFrame, minutes: int = 15, zone: str = "PULocationID") -> DataFrame:
    """Per zone and pickup window with trips: count, mean duration and the lagged features.

    ``window_start`` is the window's first instant (wall clock, no zone). Lags with no earlier
    traffic are null here; the model fills them when it assembles features.
    """
    per_window = silver.groupBy(zone, window_index(minutes).alias("window")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(LABEL).alias("mean_duration"))
    joined = per_window.join(traffic_features(silver, minutes, zone), [zone, "window"], "left")
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    start = F.timestamp_add("SECOND", F.col("window") * F.lit(minutes * 60), epoch)
    return joined.select(zone, start.alias("window_start"), "trips", "mean_duration",
                         *feature_columns(minutes))
