"""Tests comparing column expressions with plain Python. All IDs are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import bit_count, col, dayofmonth, lit

from idcohort.functions.counting import bitset_agg
from idcohort.functions.dates import day_span, in_span, week_ending
from idcohort.functions.device_ids import (
    PLACEHOLDER_ID,
    classify_id_quality,
    rejection_reason,
)
from idcohort.functions.draw import is_sampled
from idcohort.functions.places import grid_cell
from tests.helpers import drawn, md5_key, sept, distinct_values

DEVICE_ID = "0a1b2c3d-0000-4000-8000-00000000abcd"


@pytest.mark.parametrize("fraction", [0, 0.05, 0.5, 1])
def test_sampling_is_reproducible_without_spark(frame, fraction):
    ids = ["", " ", "café", "\U0001f600", *map(str, range(300))]
    df = frame([(did,) for did in [*ids, None]], "did string")
    sampled_ids = distinct_values(df.filter(is_sampled("did", fraction, -7)))
    assert sampled_ids == {did for did in ids if drawn(fraction, -7, did)}


def test_sampling_threshold_is_exclusive(frame):
    hash_value = int(md5_key(42, "a")[:8], 16)
    predicates = [
        is_sampled("did", limit / 2**32, 42) for limit in (hash_value, hash_value + 1)
    ]
    assert tuple(frame([("a",)], "did string").select(predicates).first()) == (
        False,
        True,
    )


def test_weeks_end_on_saturday(frame):
    days = frame([(date(1969, 12, 25) + timedelta(n),) for n in range(14)], "dt date")
    for day, week_end in days.select("dt", week_ending()).collect():
        assert week_end.isoweekday() == 6 and 0 <= (week_end - day).days < 7


def test_day_span_is_inclusive_and_empty_span_matches_nothing(frame):
    days = frame([(sept(n),) for n in range(1, 6)], "dt date")
    span = days.filter(dayofmonth("dt").isin(2, 4)).agg(day_span("dt", "dt")).first()[0]
    empty_span = days.filter(lit(False)).agg(day_span("dt", "dt")).first()[0]
    assert distinct_values(days.filter(in_span(span)), "dt") == {
        sept(2),
        sept(3),
        sept(4),
    }
    assert days.filter(in_span(empty_span)).isEmpty()


def test_id_quality_and_rejection_reason(frame):
    expected = {
        None: ("null", "null_id"),
        PLACEHOLDER_ID: ("placeholder", "placeholder_id"),
        f"{PLACEHOLDER_ID} ": ("fixable", "placeholder_id"),
        DEVICE_ID: ("clean", None),
        f" {DEVICE_ID.upper()} ": ("fixable", None),
        f"{DEVICE_ID}\n": ("junk", "malformed_id"),
        "": ("junk", "malformed_id"),
    }
    ids = frame([(did,) for did in expected], "did string")
    actual = ids.select(
        "did", classify_id_quality("did"), rejection_reason("did")
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_grid_cell_is_null_for_invalid_coordinates(frame):
    coordinates = [None, (None, 1.0), (0.0, 0.0), (999.0, 999.0), (-0.5, 7.0)]
    pings = frame([(geo,) for geo in coordinates], "geo struct<lat:double,lon:double>")
    assert [row[0] for row in pings.select(grid_cell(5)).collect()] == [None] * 4 + [
        "-1,1"
    ]


def test_bitset_counts_distinct_numbers(frame):
    numbers = frame([(0,), (63,), (31,), (31,), (None,)], "n int")
    assert numbers.agg(bit_count(bitset_agg(col("n")))).first()[0] == 3
