"""Trip expressions: duration, calendar parts and the cleaning rules as named predicates.

Every expression here is a built-in Spark function, so cleaning stays inside whole-stage codegen
and the range rules on stored columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.schemas import DROPOFF, PICKUP


def trip_duration_minutes(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Minutes from pickup to drop-off, rounded to 2 places half away from zero.

    Each time is cut to whole seconds before subtracting. On TIMESTAMP_NTZ columns
    ``unix_timestamp`` reads the wall clock, so no time-zone shift enters the difference.
    """
    seconds = F.unix_timestamp(F.col(dropoff)) - F.unix_timestamp(F.col(pickup))
    return F.round(seconds / F.lit(60.0), 2)


def calendar_columns(pickup: str = PICKUP) -> list[Column]:
    """Pickup hour (0-23), weekday (1 Sunday to 7 Saturday) and month (1-12)."""
    ts = F.col(pickup)
    return [
        F.hour(ts).alias("pickuphour"),
        F.dayofweek(ts).alias("dayof_week"),
        F.month(ts).alias("month"),
    ]


def not_missing(name: str, data_type: T.DataType) -> Column:
    """True when the value is neither null nor, for floating point, NaN."""
    present = F.col(name).isNotNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return present & ~F.isnan(F.col(name))
    return present


def complete_row(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """True when no column (or none of ``columns``) holds a null or a NaN."""
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    cond = F.lit(True)
    for f in fields:
        cond = cond & not_missing(f.name, f.dataType)
    return cond


def has_null_or_nan(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """True when some column holds a null or a NaN."""
    return ~complete_row(schema, columns)


@dataclass(frozen=True)
class CleaningRules:
    """Bounds of the silver cleaning rules.

    A trip is kept when it is complete, has passengers, lies in the open distance range, the
    half-open duration range (lower end open, upper closed), the half-open fare range, and does
    not carry the unknown rate code.
    """

    min_passengers_exclusive: int = 0
    min_distance_exclusive: float = 0.0
    max_distance_exclusive: float = 200.0
    min_duration_exclusive: float = 0.0
    max_duration_inclusive: float = 120.0
    min_fare_exclusive: float = 0.0
    max_fare_inclusive: float = 500.0
    unknown_rate_code: int = 99

    def passengers(self) -> Column:
        return F.col("passenger_count") > F.lit(self.min_passengers_exclusive)

    def distance(self) -> Column:
        d = F.col("trip_distance")
        return (d > F.lit(self.min_distance_exclusive)) & (d < F.lit(self.max_distance_exclusive))

    def duration(self) -> Column:
        d = F.col("trip_duration")
        return (d > F.lit(self.min_duration_exclusive)) & (d <= F.lit(self.max_duration_inclusive))

    def fare(self) -> Column:
        f = F.col("fare_amount")
        return (f > F.lit(self.min_fare_exclusive)) & (f <= F.lit(self.max_fare_inclusive))

    def rate_code(self) -> Column:
        return F.col("RatecodeID") != F.lit(self.unknown_rate_code)


DEFAULT_RULES = CleaningRules()

# Rule names in the order cleaning applies them.
RULE_NAMES = ["complete", "passengers", "distance", "duration", "fare", "rate_code"]


def rule_predicates(
    schema: T.StructType, rules: CleaningRules = DEFAULT_RULES
) -> list[tuple[str, Column]]:
    """The cleaning rules in order, as (name, predicate) pairs.

    ``schema`` is that of the raw columns; completeness covers every one of them. The duration
    rule reads the ``trip_duration`` column, so add it before using these predicates.
    """
    return [
        ("complete", complete_row(schema)),
        ("passengers", rules.passengers()),
        ("distance", rules.distance()),
        ("duration", rules.duration()),
        ("fare", rules.fare()),
        ("rate_code", rules.rate_code()),
    ]


def all_of(predicates: list[Column]) -> Column:
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cond


def first_failed_rule(predicates: list[tuple[str, Column]], kept: str = "kept") -> Column:
    """Name of the first rule a row fails, or ``kept`` when it passes them all.

    A null predicate counts as a failure, which only happens before completeness is known.
    """
    expr = None
    for name, pred in predicates:
        fails = ~F.coalesce(pred, F.lit(False))
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr.otherwise(F.lit(kept))
