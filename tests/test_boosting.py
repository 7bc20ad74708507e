"""The boosted trees equal those of MLlib and read rows as small codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor

from tripwise.operators.boosting import Codes, split_candidates
from tripwise.operators.features import feature_stages
from tripwise.operators.model import ModelSettings, fit_model, predict

SETTINGS = ModelSettings(numeric=("a", "b"), categories=("kind",), label="y", rounds=6, depth=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    table = pd.DataFrame({"a": rng.exponential(3, 3000), "b": rng.integers(0, 6, 3000) / 2.0,
                          "kind": rng.choice([1, 2, 5, 99], 3000, p=[0.6, 0.2, 0.15, 0.05])})
    table["y"] = 3 * table.a + table.b * (table.kind == 2) + 7 * (table.kind == 5) + rng.normal(
        size=3000)
    return spark.createDataFrame(table).repartition(3).cache()


def test_trees_equal_those_of_mllib(rows):
    theirs = Pipeline(stages=[*feature_stages(["a", "b"], ["kind"]), GBTRegressor(
        labelCol="y", maxIter=6, maxDepth=4, stepSize=0.1, seed=42)]).fit(rows)
    ours = fit_model(rows, SETTINGS)
    both = predict(theirs, predict(ours, rows, "ours"), "theirs").toPandas()
    assert both["ours"].nunique() > 50
    assert np.isclose(both["ours"], both["theirs"], rtol=1e-9).mean() > 0.99
    assert ours.stages[-1].featureImportances.toArray() == pytest.approx(
        theirs.stages[-1].featureImportances.toArray(), abs=1e-3)


def test_an_input_of_a_row_takes_one_byte():
    values = np.random.default_rng(1).normal(size=10_000)
    codes = Codes((split_candidates(values),), (24, 7))
    assert 25 <= codes.widths[0] <= 33 and codes.type.itemsize == 1


def test_missing_inputs_and_empty_tables_are_refused(rows):
    with pytest.raises(Exception, match="must not be null"):
        fit_model(rows.selectExpr("if(a > 9, null, a) AS a", "b", "kind", "y"), SETTINGS)
    with pytest.raises(Exception):
        fit_model(rows.where("a < 0"), SETTINGS)
