"""Fleet peaks, demand forecasts, duration ranges and replayed predictions."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from conftest import data_dir
from tripwise.operators import features
from tripwise.plans.duration_ranges import fit_ranges
from tripwise.plans.inputs import silver
from tripwise.operators.model import ModelSettings
from tripwise.schemas import MODEL_INPUTS

DAY = dt.datetime(2025, 3, 9)


def made_up_trips(spark, *times: tuple[float, float]):
    """Trips in zone 7, given by the minutes of pickup and drop-off after midnight."""
    rows = [(7, *(DAY + dt.timedelta(minutes=m) for m in pair)) for pair in times]
    return spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz, "
                                       "tpep_dropoff_datetime timestamp_ntz")


def test_ranges_hold_their_share_of_trips(spark):
    train, test = features.train_test(silver(spark, data_dir("sf0.01")))
    model = fit_ranges(train, settings=ModelSettings(rounds=5, depth=4))
    scored = model.transform(test.select(*MODEL_INPUTS, "trip_duration")).toPandas()
    assert (scored["lower_duration"] <= scored["upper_duration"]).all()
    held = scored["trip_duration"].between(scored["lower_duration"], scored["upper_duration"])
    assert 0.77 <= held.mean() <= 0.83
    assert scored.groupby(MODEL_INPUTS)["upper_duration"].nunique().max() == 1
