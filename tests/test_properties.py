"""Property tests on generated trips and request text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwise.operators.cleaning import clean_trips, rejection_counts
from tripwise.operators.features import with_split
from tripwise.schemas import RAW_TRIP_NAMES, RAW_TRIP_SCHEMA

T0 = dt.datetime(2025, 2, 1)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


money = maybe(st.one_of(st.floats(-600, 600, allow_nan=False), st.just(float("nan"))))

trip_rows = st.lists(st.tuples(
    maybe(st.sampled_from([1, 2, 6, 7])),
    st.integers(-3000, 3000),
    st.integers(-600, 9000),
    maybe(st.integers(0, 9)),
    maybe(st.sampled_from([0.0, 0.5, 2.3, 199.99, 200.0, 450.0, float("nan")])),
    maybe(st.sampled_from([1, 2, 5, 99])),
    maybe(st.sampled_from(["N", "Y"])),
    st.integers(1, 265), st.integers(1, 265),
    st.integers(0, 5),
    money, money, money, money, money, money, money, money, money, money,
), max_size=25)

SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    out = []
    for r in rows:
        pickup = T0 + dt.timedelta(minutes=r[1])
        out.append((r[0], pickup, pickup + dt.timedelta(seconds=r[2]), *r[3:]))
    return spark.createDataFrame(out, RAW_TRIP_SCHEMA)


@SLOW
@given(rows=trip_rows)
def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, rows):
    df = _frame(spark, rows)
    silver = clean_trips(df)
    again = clean_trips(silver.select(*RAW_TRIP_NAMES))
    assert again.exceptAll(silver).count() == 0 and silver.exceptAll(again).count() == 0
    counts = {r["rule"]: r["rows"] for r in rejection_counts(df).collect()}
    assert sum(counts.values()) == len(rows)
    assert counts["kept"] == silver.count()


@SLOW
@given(rows=trip_rows, parts=st.integers(1, 5))
def test_split_is_complete_disjoint_and_partition_free(spark, rows, parts):
    silver = clean_trips(_frame(spark, rows))
    a = with_split(silver)
    b = with_split(silver.repartition(parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.drop("split").exceptAll(silver).count() == 0
    assert a.count() == silver.count()


# Arbitrary text, made up for the test, including spaces, signs, exponents and non-ASCII digits.
field_text = maybe(st.text(alphabet=" +-.eE0123456789naifNINF,１２\t", max_size=8))
