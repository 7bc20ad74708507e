"""Jobs over a folder of tables, called as a scheduler calls them, and the laws of their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tripwise.plans import modelling, refresh
from tripwise.plans.inputs import silver, trips

SMALL = "sf0.001"


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_train_test_split_keeps_every_row(spark):
    marked = modelling.train_test_split(spark, data_dir("odd"))
    assert same_rows(marked.drop("split"), silver(spark, data_dir("odd")))
    assert marked.where(~F.col("split").isin("train", "test")).isEmpty()
    sides = marked.groupBy(*marked.columns[:-1]).agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").isEmpty()


@pytest.mark.parametrize("job", [modelling.pretrip_duration_model,
                                 modelling.sequence_duration_model])
def test_model_variants_report_consistent_metrics(spark, job):
    row = job(spark, data_dir(SMALL)).first()
    rows = silver(spark, data_dir(SMALL)).count()
    assert 0.95 * rows <= row["train_rows"] + row["test_rows"] <= rows
    assert 0 < row["mae"] <= row["rmse"] and row["r2"] < 1


def test_full_refresh_updates_the_model_that_scoring_uses(spark):
    path = data_dir(SMALL)
    row = refresh.full_refresh(spark, path).first()
    assert row["bronze_rows"] == trips(spark, path).count()
    assert row["silver_rows"] == silver(spark, path).count()
    assert row["train_rows"] + row["test_rows"] == row["silver_rows"]

    by_hour = modelling.residuals_by_hour(spark, path).collect()
    assert sum(r["test_rows"] for r in by_hour) == row["test_rows"]
    assert all(r["mae"] <= r["rmse"] + 1e-9 for r in by_hour)
    squares = sum(r["test_rows"] * r["rmse"] ** 2 for r in by_hour)
    assert (squares / row["test_rows"]) ** 0.5 == pytest.approx(row["rmse"], rel=1e-9)

    scored = modelling.score_silver_trips(spark, path)
    assert same_rows(scored.drop("prediction"), silver(spark, path))
    assert scored.where("prediction is null").isEmpty()
