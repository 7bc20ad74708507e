"""Request validation, retries and prediction-log views."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tripwise.plans import prediction_log, requests, requests_sql

CASES = [
    (requests.request_validation, requests_sql.REQUEST_VALIDATION_SQL),
    (requests.request_rejection_summary, requests_sql.REQUEST_REJECTION_SUMMARY_SQL),
    (requests.request_retry_summary, requests_sql.REQUEST_RETRY_SUMMARY_SQL),
    (requests.first_valid, requests_sql.FIRST_VALID_REQUESTS_SQL),
    (prediction_log.latest_prediction_per_request,
     requests_sql.LATEST_PREDICTION_PER_REQUEST_SQL),
    (prediction_log.duplicate_prediction_entries,
     requests_sql.DUPLICATE_PREDICTION_ENTRIES_SQL),
    (prediction_log.prediction_request_coverage, requests_sql.PREDICTION_REQUEST_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got_cols, got = rows_of_spark(job(spark, path))
    want_cols, want = rows_of_duck(duck(path), sql)
    assert got_cols == want_cols
    assert_same_rows(got, want)


FIELDS = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
          "Airport_fee", "RatecodeID", "pickuphour", "dayof_week"]
T0 = dt.datetime(2025, 4, 1, 12, 0, 0)


def _frame(spark, rows):
    schema = "request_id bigint, received_at timestamp, " + ", ".join(
        f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema)


def _req(rid, *fields, at=T0):
    return (rid, at, *fields)


# Request field texts here, clean and deliberately malformed, are made up for the test.
GOOD = ["1.5", "12.0", "3", "0", "18", "0", "1", "8", "3"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_summary_matches_duckdb(spark, folder):
    path = data_dir(folder)
    got = prediction_log.request_latency_summary(spark, path)
    for r in got.collect():
        if r["logged_requests"]:
            assert r["p50_delay_seconds"] <= r["p90_delay_seconds"]
    got_cols, got_rows = rows_of_spark(got.select("day", "requests", "logged_requests",
                                                  "mean_delay_seconds"))
    want_cols, want = rows_of_duck(duck(path), requests_sql.REQUEST_LATENCY_MEAN_SQL)
    assert got_cols == want_cols
    assert_same_rows(got_rows, want, rel=1e-9)
