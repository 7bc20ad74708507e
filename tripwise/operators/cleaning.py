"""Silver cleaning and the views of it that explain what cleaning removed.

Cleaning is row-local: a projection and one filter, planned as a single stage with no shuffle.
The explanatory views (funnel, first failed rule, stage summaries, per-day and per-vendor
quality) evaluate every rule as a flag in the same pass and aggregate the flags, so each reads
the raw table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.stats import PERCENTILE_ACCURACY, rows_from_wide
from tripwise.functions.trip import (
    DEFAULT_RULES,
    CleaningRules,
    all_of,
    calendar_columns,
    complete_row,
    first_failed_rule,
    rule_predicates,
    trip_duration_minutes,
)
from tripwise.schemas import LINEAGE_COLUMNS, PICKUP, SILVER_NAMES


def with_duration(trips: DataFrame) -> DataFrame:
    """Raw trips without lineage columns, plus ``trip_duration`` in minutes."""
    trips = trips.drop(*LINEAGE_COLUMNS)
    return trips.withColumn("trip_duration", trip_duration_minutes())


def clean_trips(
    trips: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    skip: tuple[str, ...] = (),
) -> DataFrame:
    """Complete, plausible trips with duration and calendar features (the silver table).

    ``trips`` holds the raw columns (lineage columns are dropped if present). A row is kept when
    it passes every rule of ``rules`` not named in ``skip``; repeated rows stay repeated and raw
    values are not changed. The duration is rounded before it is range-checked.
    """
    base = trips.drop(*LINEAGE_COLUMNS)
    raw_schema = base.schema
    timed = base.withColumn("trip_duration", trip_duration_minutes())
    keep = all_of([p for name, p in rule_predicates(raw_schema, rules) if name not in skip])
    return timed.where(keep).select(*base.columns, "trip_duration", *calendar_columns())


def profiled_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips passing every cleaning rule but the rate-code rule, as the profiles see them."""
    return clean_trips(trips, rules, skip=("rate_code",))


def _cumulative_flags(trips: DataFrame, rules: CleaningRules) -> tuple[DataFrame, list[str]]:
    """Add ``pass_<rule>`` columns: true when the row passes that rule and every earlier one."""
    base = trips.drop(*LINEAGE_COLUMNS)
    timed = base.withColumn("trip_duration", trip_duration_minutes())
    preds = rule_predicates(base.schema, rules)
    names = []
    running = None
    cols = []
    for name, pred in preds:
        running = pred if running is None else running & pred
        cols.append(F.coalesce(running, F.lit(False)).alias(f"pass_{name}"))
        names.append(name)
    return timed.select("*", *cols), names


def cleaning_funnel(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each rule in turn: step 0 'input', then one step per rule."""
    flagged, names = _cumulative_flags(trips, rules)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("input"),
        *[F.count_if(F.col(f"pass_{n}")).alias(n) for n in names],
    )
    rows = [{"step": F.lit(i), "rule": F.lit(n), "rows_left": F.col(n)}
            for i, n in enumerate(["input", *names])]
    return rows_from_wide(counts, rows)


def rejection_counts(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows per first failed rule, plus 'kept'; every rule appears, with 0 when none fail it."""
    base = trips.drop(*LINEAGE_COLUMNS)
    timed = base.withColumn("trip_duration", trip_duration_minutes())
    preds = rule_predicates(base.schema, rules)
    labelled = timed.select(first_failed_rule(preds).alias("rule"))
    names = [n for n, _ in preds] + ["kept"]
    counts = labelled.agg(*[F.count_if(F.col("rule") == F.lit(n)).alias(n) for n in names])
    rows = [{"rule": F.lit(n), "rows": F.col(n).cast("bigint")} for n in names]
    return rows_from_wide(counts, rows)


def rejected_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The trips that cleaning does not keep, unchanged, with every rule they break.

    ``failed_rules`` lists the rules in cleaning's order. Each is judged on its own value alone and
    is not broken by a null or NaN, which only breaks ``complete``.
    """
    base = trips.drop(*LINEAGE_COLUMNS)
    timed = base.withColumn("trip_duration", trip_duration_minutes())
    judged = {"passengers": "passenger_count", "distance": "trip_distance",
              "duration": "trip_duration", "fare": "fare_amount", "rate_code": "RatecodeID"}
    broken = []
    for name, pred in rule_predicates(base.schema, rules):
        if name in judged:
            value = F.col(judged[name])
            pred = pred | value.isNull() | F.isnan(value.cast("double"))
        broken.append(F.when(~pred, F.lit(name)))
    return timed.withColumn("failed_rules", F.array_compact(F.array(*broken))).where(
        F.size("failed_rules") > 0).select(*base.columns, "failed_rules")


def filter_stage_summary(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Distance, duration and fare summarised just before and just after their own rule.

    One aggregate computes all six summaries: each is a conditional count, min, max and
    approximate quartiles over the rows reaching (or passing) that rule.
    """
    flagged, _ = _cumulative_flags(trips, rules)
    stages = [
        ("trip_distance", "pass_passengers", "pass_distance"),
        ("trip_duration", "pass_distance", "pass_duration"),
        ("fare_amount", "pass_duration", "pass_fare"),
    ]
    aggs = []
    keys = []
    for column, before, after in stages:
        for stage, flag in (("before", before), ("after", after)):
            key = f"{column}__{stage}"
            value = F.when(F.col(flag), F.col(column).cast("double"))
            aggs += [
                F.count_if(F.col(flag)).alias(f"{key}__n"),
                F.min(value).alias(f"{key}__min"),
                F.max(value).alias(f"{key}__max"),
                F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias(f"{key}__q"),
            ]
            keys.append((column, stage, key))
    wide = flagged.agg(*aggs)
    rows = [
        {
            "column_name": F.lit(column),
            "stage": F.lit(stage),
            "count": F.col(f"{key}__n"),
            "min": F.col(f"{key}__min"),
            "q25": F.col(f"{key}__q")[0],
            "q50": F.col(f"{key}__q")[1],
            "q75": F.col(f"{key}__q")[2],
            "max": F.col(f"{key}__max"),
        }
        for column, stage, key in keys
    ]
    return rows_from_wide(wide, rows)


def daily_quality_summary(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per pickup date: raw rows, rows with a null or NaN, rows kept by cleaning, kept share."""
    flagged, names = _cumulative_flags(trips, rules)
    out = (
        flagged.groupBy(F.to_date(F.col(PICKUP)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~F.col("pass_complete")).alias("incomplete_rows"),
            F.count_if(F.col(f"pass_{names[-1]}")).alias("silver_rows"),
        )
    )
    return out.withColumn("kept_share", F.col("silver_rows") / F.col("raw_rows"))


def vendor_quality_summary(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per VendorID (null as its own group): raw rows, silver rows and the kept share."""
    flagged, names = _cumulative_flags(trips, rules)
    out = flagged.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(f"pass_{names[-1]}")).alias("silver_rows"),
    )
    return out.withColumn("kept_share", F.col("silver_rows") / F.col("raw_rows"))


def silver_rule_violations(silver: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows of a stored silver table that break each cleaning rule or derived-column definition."""
    full_schema = silver.select(*SILVER_NAMES).schema
    hour, dow, month = calendar_columns()
    checks = [
        ("complete", complete_row(full_schema)),
        ("passengers", rules.passengers()),
        ("distance", rules.distance()),
        ("duration", rules.duration()),
        ("fare", rules.fare()),
        ("rate_code", rules.rate_code()),
        ("duration_formula", F.col("trip_duration").eqNullSafe(trip_duration_minutes())),
        ("calendar", F.col("pickuphour").eqNullSafe(hour)
         & F.col("dayof_week").eqNullSafe(dow) & F.col("month").eqNullSafe(month)),
    ]
    counts = silver.agg(*[
        F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks
    ])
    rows = [{"check_name": F.lit(n), "violations": F.col(n)} for n, _ in checks]
    return rows_from_wide(counts, rows)


def count_nulls(df: DataFrame) -> DataFrame:
    """One row: the number of rows holding a null or NaN in any column."""
    return df.agg(F.count_if(~complete_row(df.schema)).alias("incomplete_rows"))


__all__ = [
    "clean_trips", "profiled_trips", "with_duration", "cleaning_funnel", "rejection_counts",
    "rejected_trips", "filter_stage_summary", "daily_quality_summary", "vendor_quality_summary",
    "silver_rule_violations", "count_nulls",
]
