"""Storage, feature, model and scoring jobs: laws checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripwise.operators import features, traffic
from tripwise.operators.model import (
    ModelSettings,
    fit_model,
    fit_partitions,
    predict,
    regression_metrics,
    score_record,
)
from tripwise.plans import ingest, modelling
from tripwise.plans.inputs import silver, trips
from tripwise.sources.prediction_log import PredictionLog
from tripwise.sources.trips import SchemaMismatch, table_path

from conftest import data_dir

SMALL = "sf0.001"
MID = "sf0.01"


def _same_multiset(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_keeps_rows_and_stamps_lineage(spark):
    path = data_dir("odd")
    bronze = ingest.bronze_ingest(spark, path)
    raw = trips(spark, path)
    assert _same_multiset(bronze.drop("ingestion_timestamp", "source_file"), raw)
    assert bronze.select("ingestion_timestamp").distinct().count() == 1
    names = {r[0].rsplit("/", 1)[-1] for r in bronze.select("source_file").distinct().collect()}
    assert names == {"trip_records.parquet"}


def test_bronze_refuses_unusable_input_before_writing(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    trips(spark, data_dir(SMALL)).withColumn("fare_amount", F.lit("x")).write.parquet(bad)
    target = os.path.join(scratch_dir, "bronze")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_bronze_table(spark, bad, target)
    assert not os.path.exists(target)


def test_silver_job_writes_clean_table(spark):
    written = ingest.silver_clean(spark, data_dir("odd"))
    assert _same_multiset(written, silver(spark, data_dir("odd")))
    checks = {r["check_name"]: r["violations"]
              for r in ingest.silver_rule_check(spark, data_dir("odd")).collect()}
    assert set(checks) == {"complete", "passengers", "distance", "duration", "fare",
                           "rate_code", "duration_formula", "calendar"}
    assert all(v == 0 for v in checks.values())


def test_split_is_repeatable_and_partition_free(spark):
    base = silver(spark, data_dir(MID))
    a = features.with_split(base)
    b = features.with_split(base.repartition(7))
    assert _same_multiset(a, b)
    share = a.where(F.col("split") == "test").count() / a.count()
    assert 0.19 <= share <= 0.21
    assert _same_multiset(a.drop("split"), base)


def test_category_index_mapping_order_and_unseen(spark):
    df = spark.createDataFrame([(1, 5, 2), (1, 5, 2), (2, 5, 3), (10, 6, 3)],
                               "RatecodeID bigint, pickuphour int, dayof_week int")
    got = {(r["category"], r["value"]): (r["rows"], r["category_index"])
           for r in features.category_index_mapping(df).collect()}
    assert got[("RatecodeID", "1")] == (2, 0)
    assert got[("RatecodeID", "10")] == (1, 1)
    assert got[("RatecodeID", "2")] == (1, 2)
    assert got[("RatecodeID", None)] == (0, 3)
    assert got[("dayof_week", "2")] == (2, 0) and got[("dayof_week", "3")] == (2, 1)


def test_feature_vectors_width_and_blocks(spark):
    vectors = modelling.feature_vectors(spark, data_dir(MID))
    widths = {r[0] for r in vectors.select(F.size("features")).distinct().collect()}
    assert widths == {43}
    row = vectors.first()
    assert row["features"][:6] == [row["trip_distance"], row["fare_amount"], row["tip_amount"],
                                   row["tolls_amount"], row["total_amount"], row["Airport_fee"]]
    assert sum(row["features"][6:]) == 3.0


def test_baseline_matches_brute_force(spark):
    base = silver(spark, data_dir(MID))
    marked = features.with_split(base).select("pickuphour", "trip_duration", "split").toPandas()
    train = marked[marked.split == "train"]
    test = marked[marked.split == "test"].copy()
    means = train.groupby("pickuphour").trip_duration.mean()
    test["pred"] = test.pickuphour.map(means).fillna(train.trip_duration.mean())
    e = test.pred - test.trip_duration
    want = ((e ** 2).mean() ** 0.5, e.abs().mean(),
            1 - (e ** 2).sum() / ((test.trip_duration - test.trip_duration.mean()) ** 2).sum())
    got = modelling.baseline_hour_mean_metrics(spark, data_dir(MID)).first()
    assert got["test_rows"] == len(test)
    assert (got["rmse"], got["mae"], got["r2"]) == pytest.approx(want, rel=1e-9)


def test_small_model_learns_and_metrics_agree(spark):
    base = silver(spark, data_dir(MID))
    train, test = features.train_test(base)
    model = fit_model(train, ModelSettings(rounds=10, depth=4))
    scored = predict(model, test).select("trip_duration", "prediction").toPandas()
    e = scored.prediction - scored.trip_duration
    m = regression_metrics(predict(model, test)).first()
    assert m["rmse"] == pytest.approx((e ** 2).mean() ** 0.5, rel=1e-9)
    assert m["mae"] <= m["rmse"]
    assert m["r2"] > 0.5
    record = {"trip_distance": 7.25, "fare_amount": 31.7, "tip_amount": 0.0, "tolls_amount": 6.94,
              "total_amount": 44.14, "Airport_fee": 1.75, "RatecodeID": 2, "pickuphour": 17,
              "dayof_week": 6}  # made up for the test
    one = score_record(spark, model, record)
    batch = predict(model, spark.createDataFrame([tuple(record.values())], list(record))).first()
    assert one == batch["prediction"]
    with pytest.raises(ValueError):
        score_record(spark, model, {**record, "pickuphour": None})
    with pytest.raises(ValueError):
        score_record(spark, model, {**record, "RatecodeID": 1.5})


def test_training_partitions_do_not_grow_with_the_table():
    assert [fit_partitions(rows, 12) for rows in (0, 3_000_000, 3_000_001, 90_000_000)] == [
        12, 12, 24, 360]


def test_log_append_is_once_per_batch(spark, scratch_dir):
    log = PredictionLog(spark, os.path.join(scratch_dir, "log"))
    log.start_from(spark.read.parquet(table_path(data_dir(SMALL), "eta_predictions")))
    batch = spark.createDataFrame(
        pd.DataFrame({"request_id": [1, 2], "predicted_trip_duration": [3.0, 4.0],
                      "model_version": ["1.1", "1.1"],
                      "created_at": pd.to_datetime(["2025-05-01", "2025-05-01"])}))
    before = log.read().count()
    assert log.append(batch, "x") is True
    assert log.append(batch, "x") is False
    assert log.read().count() == before + 2


def test_zone_traffic_matches_brute_force(spark):
    path = data_dir(SMALL)
    got = modelling.zone_traffic_features(spark, path).toPandas()
    base = silver(spark, path).select("PULocationID", "tpep_pickup_datetime",
                                      "tpep_dropoff_datetime", "trip_duration").toPandas()
    begun, over = (base.groupby(["PULocationID", base[c].dt.floor("15min")]).trip_duration.agg(
        ["count", "mean"]) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    assert len(got) == len(begun)
    lookup, ended = begun.to_dict("index"), over.to_dict("index")
    for r in got.itertuples():
        key = (r.PULocationID, r.window_start)
        assert lookup[key]["count"] == r.trips
        assert lookup[key]["mean"] == pytest.approx(r.mean_duration)
        for name, back in (("1", 1), ("2", 2), ("4", 4), ("week", 672)):
            earlier = ended.get((r.PULocationID, r.window_start - pd.Timedelta(minutes=15 * back)))
            want = earlier["count"] if earlier else None
            value = getattr(r, f"trips_lag_{name}")
            assert (pd.isna(value) and want is None) or value == want


def test_zone_traffic_window_start_ignores_session_zone(spark):
    path = data_dir(SMALL)
    utc = modelling.zone_traffic_features(spark, path).select("window_start").collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = modelling.zone_traffic_features(spark, path).select("window_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(r[0] for r in utc) == sorted(r[0] for r in other)


def test_unfinished_trips_do_not_reach_the_traffic_features(spark):
    def features_at_nine(*others):
        rows = [(7, dt.datetime(2025, 1, 6, 9, 1), dt.datetime(2025, 1, 6, 9, 5), 4.0), *others]
        trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz, "
                                            "tpep_dropoff_datetime timestamp_ntz, "
                                            "trip_duration double")
        row = traffic.with_traffic(trips).where("trip_duration = 4.0").first()
        return [row[c] for c in traffic.feature_columns()]

    begun = dt.datetime(2025, 1, 6, 8, 50)
    under_way = (7, begun, dt.datetime(2025, 1, 6, 9, 40), 50.0)
    over = (7, begun, dt.datetime(2025, 1, 6, 8, 58), 8.0)
    assert features_at_nine(under_way) == features_at_nine() == [0, -1, 0, -1, 0, -1, 0, -1]
    assert features_at_nine(over)[:2] == [1, 8]


def test_split_by_time_keeps_the_future_out_of_training(spark):
    base = silver(spark, data_dir(MID))
    train, test = features.train_test_by_time(base)
    last = train.agg(F.max("tpep_dropoff_datetime")).first()[0]
    assert last <= test.agg(F.min("tpep_pickup_datetime")).first()[0]
    assert 0.19 <= test.count() / base.count() <= 0.21
    assert train.count() + test.count() >= 0.99 * base.count()
