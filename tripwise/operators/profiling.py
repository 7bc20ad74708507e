"""Profiles of trip tables: nulls, shape, summaries, quantiles, correlations and medians.

Each profile reads its input once. Per-column statistics are computed as one wide aggregate
(partial aggregation on every partition, one tiny final merge) and then turned into one row per
column, so the cost does not grow with the number of columns profiled. These aggregates are
CPU-heavy per row, so an input arriving in fewer partitions than the cluster has cores is
spread first (``operators.layout``); large inputs pass through unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.stats import (
    PERCENTILE_ACCURACY,
    approx_quartiles,
    correlation_from_moments,
    centred_moments,
    rows_from_wide,
)
from tripwise.schemas import (
    CORRELATION_COLUMNS,
    DISTINCT_VALUE_COLUMNS,
    DROPOFF,
    LABEL,
    PICKUP,
    PROFILE_CATEGORIES,
    numeric_silver_columns,
)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share (percent of rows) per column, in schema order.

    NaN is a value, not a null. The share is null when the table has no rows.
    """
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    rows = [
        {
            "position": F.lit(i + 1),
            "column_name": F.lit(c),
            "null_count": F.col(f"__n{i}"),
            "null_pct": F.try_divide(F.col(f"__n{i}") * F.lit(100.0), F.col("__rows")),
        }
        for i, c in enumerate(names)
    ]
    return rows_from_wide(wide, rows)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type name, row count and column count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        {
            "position": F.lit(i + 1),
            "column_name": F.lit(f.name),
            "data_type": F.lit(f.dataType.simpleString()),
        }
        for i, f in enumerate(fields)
    ]
    out = rows_from_wide(wide, rows, keep=["row_count"])
    return out.select(
        "position", "column_name", "data_type", "row_count",
        F.lit(len(fields)).alias("column_count"),
    )


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column, typed.

    Standard deviation is null for fewer than two values. Defaults to the numeric silver
    columns, which hold no nulls. All statistics come from two passes (see
    ``centred_moments``); only the resulting scalars reach the driver.
    """
    columns = columns or numeric_silver_columns()
    m = centred_moments(df, columns, [(i, i) for i in range(len(columns))])
    rows = []
    for i, c in enumerate(columns):
        n = m["count"][i]
        if n < 2:
            stddev = None
        elif m["constant"][i]:
            stddev = 0.0
        else:
            stddev = math.sqrt(m["comoment"][(i, i)] / (n - 1))
        rows.append((c, n, m["mean"][i], stddev, m["min"][i], m["max"][i]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, stddev double, min double, "
              "max double")


def quantile_summary(
    df: DataFrame, columns: list[str] | None = None, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Exact count, min and max with approximate quartiles of each numeric column.

    Quartiles are observed values whose rank is within count / ``accuracy`` of the exact rank.
    """
    columns = columns or numeric_silver_columns()
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"__c{i}"), F.min(x).alias(f"__lo{i}"),
            approx_quartiles(x, accuracy).alias(f"__q{i}"), F.max(x).alias(f"__hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        {
            "column_name": F.lit(c), "count": F.col(f"__c{i}"), "min": F.col(f"__lo{i}"),
            "q25": F.col(f"__q{i}")[0], "q50": F.col(f"__q{i}")[1], "q75": F.col(f"__q{i}")[2],
            "max": F.col(f"__hi{i}"),
        }
        for i, c in enumerate(columns)
    ]
    return rows_from_wide(wide, rows)


def _correlations(df: DataFrame, columns: list[str], pairs: list[tuple[int, int]]) -> dict:
    """Pearson correlations for ``pairs`` of ``columns``: {(i, j): value or None}.

    Two aggregate passes over the data (see ``centred_moments``); only the resulting sums come
    back to the driver.
    """
    squares = sorted({(i, i) for pair in pairs for i in pair})
    m = centred_moments(df, columns, sorted(set(pairs) | set(squares)))
    return {(i, j): correlation_from_moments(m, i, j) for i, j in pairs}


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, long format (col_a, col_b, corr).

    Each unordered pair is computed once and emitted both ways, so the matrix is exactly
    symmetric. The diagonal is 1, and any pair involving a constant column is null.
    """
    columns = columns or CORRELATION_COLUMNS
    k = len(columns)
    corr = _correlations(df, columns, [(i, j) for i in range(k) for j in range(i, k)])
    rows = [(a, b, corr[(min(i, j), max(i, j))])
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def label_correlation_rank(
    df: DataFrame, candidates: list[str] | None = None, label: str = LABEL, k: int | None = None
) -> DataFrame:
    """Candidates ranked by |Pearson correlation| with the label; ties by name, nulls last.

    ``k`` keeps ranks 1 to k.
    """
    candidates = candidates or [c for c in CORRELATION_COLUMNS if c != label]
    columns = [label, *candidates]
    corr = _correlations(df, columns, [(0, i) for i in range(1, len(columns))])
    scored = [(c, corr[(0, i)]) for i, c in enumerate(candidates, start=1)]
    scored.sort(key=lambda t: (t[1] is None, -abs(t[1]) if t[1] is not None else 0.0,
                               t[0].encode("utf-8")))
    if k is not None:
        scored = scored[:k]
    return df.sparkSession.createDataFrame(
        [(r + 1, c, v) for r, (c, v) in enumerate(scored)],
        "feature_rank int, column_name string, corr double")


def median_duration_by_category(
    df: DataFrame,
    categories: list[str] | None = None,
    label: str = LABEL,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate median of the label for each value of each category, in one shuffle.

    The categories are unpivoted to (dimension, value) rows and aggregated together; the
    percentile sketches combine map-side, so a dominant value does not concentrate rows.
    value_order keeps the numeric order of numeric categories (null for text ones).
    """
    categories = categories or PROFILE_CATEGORIES
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in categories:
        numeric = isinstance(types[c], T.NumericType)
        entries.append(F.struct(
            F.lit(c).alias("dimension"),
            F.col(c).cast("string").alias("value"),
            (F.col(c).cast("bigint") if numeric else F.lit(None).cast("bigint")).alias(
                "value_order"),
            F.col(label).cast("double").alias("y"),
        ))
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("dimension", "value", "value_order").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("y", 0.5, accuracy).alias("median_trip_duration"),
    )


def distinct_category_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct value (null included) of each column, as exact text, with its row count."""
    columns = columns or DISTINCT_VALUE_COLUMNS
    types = {f.name: f.dataType for f in df.schema.fields}

    def text(c: str):
        x = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            # -0.0 equals 0.0: one value, written as '0.0'.
            x = F.when(x == 0, F.lit(0.0).cast(types[c])).otherwise(x)
        return x.cast("string")

    entries = [F.struct(F.lit(c).alias("column_name"), text(c).alias("value"))
               for c in columns]
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def silver_preview(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by pickup, drop-off, then every other column, numbered from 1.

    The limit runs as a per-partition top-n followed by one small merge; only the ``n`` chosen
    rows are numbered.
    """
    others = [c for c in silver.columns if c not in (PICKUP, DROPOFF)]
    order = [F.col(PICKUP).asc(), F.col(DROPOFF).asc()] + [F.col(c).asc() for c in others]
    top = silver.orderBy(*order).limit(n)
    numbered = top.withColumn("preview_rank", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col("preview_rank").cast("int"), *silver.columns)
