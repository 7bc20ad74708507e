"""Input importance, staged errors, time windows, sketches and rejected trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tripwise.functions.trip import RULE_NAMES
from tripwise.operators import features
from tripwise.operators.cleaning import rejected_trips, rejection_counts
from tripwise.operators.importance import exchanged, input_importance
from tripwise.operators.model import ModelSettings, fit_model, predict, regression_metrics
from tripwise.plans.duration_quantiles import daily_summaries, quartiles_of_ranges
from tripwise.plans.ingest import trip_quarantine
from tripwise.plans.inputs import silver, trips
from tripwise.schemas import LABEL, MODEL_INPUTS


@pytest.fixture(scope="module")
def split(spark):
    return features.train_test(silver(spark, data_dir("sf0.001")))


@pytest.fixture(scope="module")
def model(split):
    return fit_model(split[0], ModelSettings(rounds=8, depth=3))


def test_exchange_moves_every_row_once(spark, scratch_dir):
    rows = spark.range(1000, numPartitions=7).withColumn("value", F.col("id") % 10)
    out = exchanged(rows, ["id", "value"], scratch_dir).select("id", "value", "donor.*").toDF(
        "id", "value", "from", "brought").collect()
    assert sorted(r["id"] for r in out) == sorted(r["from"] for r in out) == list(range(1000))
    assert all(r["brought"] == r["from"] % 10 for r in out)
    assert sum(r["id"] == r["from"] for r in out) < 20
    order = [r["from"] for r in sorted(out, key=lambda r: r["id"])]
    assert 300 < sum(a < b for a, b in zip(order, order[1:])) < 700


def test_inputs_that_matter_rank_first(spark, split, model, scratch_dir):
    test = split[1].withColumn("Airport_fee", F.lit(1.75))
    rows = input_importance(model, test, MODEL_INPUTS, LABEL, scratch_dir).collect()
    found = {r["column_name"]: r for r in rows}
    assert set(found) == set(MODEL_INPUTS)
    assert found["Airport_fee"]["rmse_increase"] == 0
    assert found["trip_distance"]["importance_rank"] <= 2
    assert found["trip_distance"]["rmse_increase"] > 1
    plain = regression_metrics(predict(model, test)).first()["rmse"]
    assert all(r["scrambled_rmse"] - r["rmse_increase"] == pytest.approx(plain) for r in rows)


def test_quartiles_of_date_ranges_stay_within_rank_error(spark):
    rows = silver(spark, data_dir("odd"))
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 2, 28), dt.date(2019, 1, 1)]
    ranges = spark.createDataFrame([(a, b) for a in days for b in days], "first_day date, "
                                                                        "last_day date")
    known = rows.select(F.to_date("tpep_pickup_datetime").alias("day"), LABEL).toPandas()
    out = quartiles_of_ranges(daily_summaries(rows), ranges).collect()
    assert len(out) == 16
    for r in out:
        values = sorted(known[(known["day"] >= r["first_day"]) & (known["day"] <= r["last_day"])][
            LABEL])
        n = len(values)
        assert r["trips"] == n
        assert (r["min_duration"], r["max_duration"]) == ((values[0], values[-1]) if n else (
            None, None))
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert (q is None and not n) or min(abs(i - p * n) for i in ranks) <= max(1, n / 100)


def test_rejected_and_kept_trips_make_up_the_input(spark):
    raw = trips(spark, data_dir("odd"))
    rejected = trip_quarantine(spark, data_dir("odd"))
    both = rejected.drop("failed_rules").unionByName(silver(spark, data_dir("odd")).select(
        raw.columns))
    assert both.count() == raw.count() and both.exceptAll(raw).isEmpty()
    first = {r[0]: r[1] for r in rejected.groupBy(F.col("failed_rules")[0]).count().collect()}
    counts = {r["rule"]: r["rows"] for r in rejection_counts(raw).collect() if r["rows"]}
    assert first == {k: v for k, v in counts.items() if k != "kept"}
    lists = [r[0] for r in rejected.select("failed_rules").distinct().collect()]
    assert all(x == [n for n in RULE_NAMES if n in x] for x in lists)


def test_rules_are_judged_apart_from_missing_values(spark):
    raw = trips(spark, data_dir("sf0.001")).limit(1)
    row = raw.withColumns({"passenger_count": F.lit(None).cast("long"), "fare_amount": F.lit(
        float("nan")), "trip_distance": F.lit(0.0), "RatecodeID": F.lit(99).cast("long")})
    assert rejected_trips(row).first()["failed_rules"][:2] == ["complete", "distance"]
    assert "fare" not in rejected_trips(row).first()["failed_rules"]
