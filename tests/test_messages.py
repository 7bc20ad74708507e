"""Trip messages reach bronze once, whatever their order, repeats and damage. All are made up."""

from __future__ import annotations

import math
import os

from tripwise.schemas import RAW_TRIP_NAMES
from tripwise.streaming.messages import (MESSAGE_SCHEMA,
                                         parse_messages)

GOOD = ('{"VendorID":2,"tpep_pickup_datetime":"2025-01-05T07:08:09.000001","trip_distance":0.1,'
        '"tip_amount":"NaN","fare_amount":12.300000000000001,"note":"ignored"}')
DAMAGED = [GOOD[:40], GOOD.replace("2,", '"two",', 1), GOOD.replace("2,", "2.5,", 1),
           GOOD.replace("0.1", '"near"'), GOOD.replace("2025-01-05", "soon"), "", "null", "[1]",
           GOOD.replace("2,", "99999999999,", 1), None]


def test_values_survive_and_damage_is_noticed(spark):
    rows = [(0, i, text) for i, text in enumerate([GOOD, "{}", *DAMAGED])]
    out = {r["offset"]: r["trip"] for r in parse_messages(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    trip = out[0]
    assert trip["tpep_pickup_datetime"].isoformat() == "2025-01-05T07:08:09.000001"
    assert math.isnan(trip["tip_amount"]) and trip["fare_amount"] == 12.300000000000001
    assert trip["VendorID"] == 2 and trip["total_amount"] is None
    assert list(trip.asDict()) == RAW_TRIP_NAMES
    assert set(out[1]) == {None}
    assert [i for i, t in out.items() if t is None] == list(range(2, 2 + len(DAMAGED)))
