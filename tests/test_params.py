"""Test that job parameters are validated on construction."""

from datetime import date, datetime

import pytest

from idcohort.params import DateRange, Draw, parse_day
from tests.helpers import sept

INVALID_DAYS = [
    "",
    "2018-9-15",
    "20180915",
    "2018-02-30",
    "2018-09-15 ",
    "2018-W37-6",
    "0000-01-01",
]


@pytest.mark.parametrize(
    "value", [*INVALID_DAYS, None, 20180915, datetime(2018, 9, 15)]
)
def test_malformed_dates_are_rejected(value):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        parse_day(value)


def test_range_includes_both_ends():
    assert DateRange("2018-09-30", date(2018, 10, 1)).days() == [
        sept(30),
        date(2018, 10, 1),
    ]


def test_reversed_range_is_rejected():
    with pytest.raises(ValueError, match="reversed"):
        DateRange(sept(2), sept(1))


@pytest.mark.parametrize("text", ["2018-09-09", "2018-09-09..2018-09-15"])
def test_range_string_round_trips(text):
    assert str(DateRange.parse(text)) == text


def test_open_ended_range_is_rejected():
    with pytest.raises(ValueError):
        DateRange.parse("2018-09-09..")


@pytest.mark.parametrize(
    "settings",
    [
        {"fraction": -0.1},
        {"fraction": 1.5},
        {"fraction": float("nan")},
        {"fraction": "0.5"},
        {"seed": 4.2},
        {"method": "lottery"},
    ],
)
def test_invalid_sampling_settings_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Draw(**settings)
