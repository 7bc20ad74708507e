"""Trip durations as ranges that hold the true duration with a chosen share of trips.

One boosted model predicts the duration, a second one how far the first is usually off for such a
trip. On training rows that neither has seen, misses are measured in units of the second model;
the quantiles of these give the ends of the range. All of it is saved as one pipeline.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import features
from tripwise.operators.model import (DEFAULT_SETTINGS, ModelSettings, fit_boosted,
                                      fit_model)
from tripwise.plans.inputs import silver
from tripwise.plans.modelling import model_path
from tripwise.schemas import DEFAULT_MODEL_VERSION, LABEL, MODEL_INPUTS
from tripwise.sources.snapshots import ModelStore
from tripwise.workspace import ensure_checkpoint_dir

RANGE_SETTINGS = replace(DEFAULT_SETTINGS, rounds=20)
#: The least uncertainty assumed, in minutes.
LEAST_SPREAD = 0.05


def fit_ranges(train: DataFrame, share: float = 0.8, settings: ModelSettings = RANGE_SETTINGS
               ) -> PipelineModel:
    """A pipeline that adds ``lower_duration`` and ``upper_duration`` to model inputs."""
    rows = train.select(*MODEL_INPUTS, LABEL)
    first, rest = features.train_test(rows, seed=44, test_fraction=0.5)
    second, third = features.train_test(rest, seed=45, test_fraction=0.5)
    expected = fit_model(first, settings, "expected")
    off = F.abs(F.col("expected") - F.col(LABEL)).alias("off")
    measured = expected.transform(second).select(*settings.numeric, *settings.categories, off)
    measured = measured.persist()
    try:
        spread = fit_boosted(measured, PipelineModel(expected.stages[:-1]),
                             replace(settings, label="off"), "spread")
    finally:
        measured.unpersist()
    both = [*expected.stages, spread]
    unit = f"greatest(spread, {LEAST_SPREAD})"
    seen = PipelineModel(both).transform(third)
    low, high = seen.agg(F.percentile_approx(
        (F.col(LABEL) - F.col("expected")) / F.expr(unit), [(1 - share) / 2, (1 + share) / 2],
        10_000)).first()[0] or (0.0, 0.0)
    ends = SQLTransformer(statement=(
        f"SELECT *, expected + ({low!r}D) * {unit} AS lower_duration, "
        f"expected + ({high!r}D) * {unit} AS upper_duration FROM __THIS__"))
    return PipelineModel([*both, ends])


def duration_range_model(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Fit and save the range model on the training rows; return the ranges of the test rows."""
    ensure_checkpoint_dir(spark)
    train, test = features.train_test(silver(spark, data_dir))
    store = ModelStore(spark, model_path(spark, data_dir, "duration_range"))
    store.save(fit_ranges(train, share), DEFAULT_MODEL_VERSION)
    model, _ = store.load()
    return model.transform(test.select(*MODEL_INPUTS, LABEL)).select(
        *[F.col(c) for c in MODEL_INPUTS], LABEL, "lower_duration", "upper_duration")
