"""Approximate quantiles are observed values within the promised rank error."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck
from tripwise.plans import prediction_log, profiles
from tripwise.plans.silver_sql import SILVER_CTE_SQL
from tripwise.schemas import PROFILE_CATEGORIES, numeric_silver_columns


def rank_ok(con, table_sql: str, column: str, value: float, p: float, per: int,
            where: str = "TRUE") -> bool:
    """True when ``value`` occurs and one of its ranks r has |r - p*n| <= max(1, n/per)."""
    n, below, at_or_below = con.execute(f"""
        WITH t AS ({table_sql})
        SELECT count(*), count(*) FILTER (WHERE {column} < {value!r}),
               count(*) FILTER (WHERE {column} <= {value!r})
        FROM t WHERE {where}""").fetchone()
    tol = max(1.0, n / per)
    return at_or_below > below and below + 1 - tol <= p * n <= at_or_below + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_summary_rank_error(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    silver_sql = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"
    rows = {r["column_name"]: r for r in profiles.quantile_summary(spark, path).collect()}
    assert list(rows) == numeric_silver_columns()
    for c, r in rows.items():
        assert r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert rank_ok(con, silver_sql, f"CAST({c} AS DOUBLE)", r[key], p, 1000), (c, key)


def test_median_by_category_rank_error(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    profiled_sql = f"WITH {SILVER_CTE_SQL} SELECT * FROM profiled"
    rows = profiles.median_duration_by_category(spark, path).collect()
    assert {r["dimension"] for r in rows} == set(PROFILE_CATEGORIES)
    for r in rows:
        cond = (f"CAST({r['dimension']} AS VARCHAR) = '{r['value']}'" if r["value"] is not None
                else f"{r['dimension']} IS NULL")
        assert rank_ok(con, profiled_sql, "trip_duration", r["median_trip_duration"], 0.5,
                       1000, cond)


def test_daily_monitor_rank_error(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    for r in prediction_log.prediction_daily_monitor(spark, path).collect():
        cond = (f"CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '{r['day']}' "
                f"AND model_version = {r['model_version']!r}")
        for p, key in ((0.5, "p50"), (0.9, "p90")):
            assert rank_ok(con, "SELECT * FROM eta_predictions", "predicted_trip_duration",
                           r[key], p, 100, cond)
