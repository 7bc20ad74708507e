"""Statistical expressions and the long-format helpers used by the profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative accuracy of percentile_approx: rank error is at most n / ACCURACY, inside the
# n / 1000 that the quantile reports promise.
PERCENTILE_ACCURACY = 4000


def approx_quartiles(c: Column, accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """Observed values near the 25th, 50th and 75th percentiles, as an array of three."""
    return F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)


def exact_percentile(column: str, p: float) -> Column:
    """Smallest observed value v with at least p * n of the n values at or below v."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def centred_moments(df: DataFrame, columns: list[str], pairs: list[tuple[int, int]]) -> dict:
    """Count, mean, min, max and co-moments of ``columns`` in two passes over all rows.

    The first pass takes the stored minima and maxima and the means; the second sums products of
    values centred on those means. Plain sums run as fused generated code, far faster than Spark's
    central-moment aggregates, and centring keeps them numerically stable. Rows where a column
    is null are left out of that column's sums, so the inputs should be complete for pairwise
    results (profiles run after the null drop).

    Returns ``{"n": rows, "count": [...], "mean": [...], "min": [...], "max": [...],
    "comoment": {(i, j): sum of (x_i - mean_i)(x_j - mean_j)}}``.
    """
    k = range(len(columns))
    x = df.select(*[F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate(columns)])
    first = x.agg(F.count(F.lit(1)).alias("n"), *[agg for i in k for agg in (
        F.count(f"__x{i}").alias(f"c{i}"), F.avg(f"__x{i}").alias(f"m{i}"),
        F.min(f"__x{i}").alias(f"lo{i}"), F.max(f"__x{i}").alias(f"hi{i}"))]).first()
    count, mean, lo, hi = ([first[f"{name}{i}"] for i in k] for name in ("c", "m", "lo", "hi"))
    d = x.select(*[(F.col(f"__x{i}") - F.lit(mean[i] or 0.0)).alias(f"__d{i}") for i in k])
    row = d.agg(
        *[F.sum(f"__d{i}").alias(f"s{i}") for i in k],
        *[F.sum(F.col(f"__d{i}") * F.col(f"__d{j}")).alias(f"p{i}_{j}") for i, j in pairs],
    ).first()
    total = [row[f"s{i}"] or 0.0 for i in k]
    n = first["n"]
    comoment = {}
    for i, j in pairs:
        if not n:
            comoment[(i, j)] = None
            continue
        value = row[f"p{i}_{j}"] - total[i] * total[j] / n
        comoment[(i, j)] = max(value, 0.0) if i == j else value
    return {"n": n, "count": count, "mean": mean, "min": lo, "max": hi, "comoment": comoment,
            "constant": [lo[i] == hi[i] for i in k]}


def correlation_from_moments(m: dict, i: int, j: int) -> float | None:
    """Pearson correlation of columns i and j; None when either is constant or n < 2."""
    if not m["n"] or m["n"] < 2 or m["constant"][i] or m["constant"][j]:
        return None
    if i == j:
        return 1.0
    denom = math.sqrt(m["comoment"][(i, i)] * m["comoment"][(j, j)])
    return m["comoment"][(i, j)] / denom if denom > 0 else None


def rows_from_wide(df: DataFrame, rows: list[dict[str, Column]], keep: list[str] = ()) -> DataFrame:
    """Turn one wide row into many: each dict of named values becomes one output row.

    Used after a single aggregate pass that computes every statistic at once, so a profile of
    k columns scans the data once instead of k times. Each output field is gathered into one
    array (all elements cast to the field's first type) and indexed by an exploded position,
    which keeps analysis cheap even for hundreds of output rows.
    """
    if not rows:
        raise ValueError("no rows to produce")
    names = list(rows[0])
    probe = df.select(*[rows[0][n].alias(n) for n in names]).schema
    types = {f.name: f.dataType for f in probe.fields}
    arrays = [F.array(*[r[n].cast(types[n]) for r in rows]).alias(f"__a_{n}") for n in names]
    pos = F.explode(F.sequence(F.lit(0), F.lit(len(rows) - 1))).alias("__pos")
    spread = df.select(*keep, *arrays).select(*keep, *[f"__a_{n}" for n in names], pos)
    return spread.select(*keep, *[F.col(f"__a_{n}")[F.col("__pos")].alias(n) for n in names])
