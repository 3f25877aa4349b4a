"""Validated job parameters. Invalid values fail fast, before any data is read or written."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from numbers import Integral, Real
from typing import Literal, get_args

# Defaults shared by all jobs.
DEFAULT_ID_COL = "did"
DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42
DEFAULT_MAX_FILES = 50

DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

Day = date | str
DrawMethod = Literal["hash", "rotating", "bernoulli"]
WriteMode = Literal["append", "replace"]


def parse_day(value: Day) -> date:
    """Return ``value`` as a date. Strings must be valid dates in strict yyyy-MM-dd format."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(DAY_PATTERN, value):
        with suppress(ValueError):
            return date.fromisoformat(value)
    raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")


def check_source(src: str) -> None:
    """Validate that ``src`` is a non-empty string, as it names a partition directory."""
    if not isinstance(src, str) or not src:
        raise ValueError(f"source must be non-empty text, got {src!r}")


def check_fraction(fraction: float) -> None:
    """Validate that ``fraction`` is a number in [0, 1]. NaN is rejected."""
    if (
        isinstance(fraction, bool)
        or not isinstance(fraction, Real)
        or not 0 <= fraction <= 1
    ):
        raise ValueError(f"fraction must be a number from 0 to 1, got {fraction!r}")


def check_positive(name: str, value: int) -> None:
    """Validate that ``value`` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, got {value!r}")


def check_mode(mode: str) -> None:
    """Validate that ``mode`` is a supported write mode."""
    if mode not in get_args(WriteMode):
        raise ValueError(f"mode must be one of {get_args(WriteMode)}, got {mode!r}")


@dataclass(frozen=True, init=False)
class DateRange:
    """An inclusive range of calendar days from ``start`` to ``end``."""

    start: date
    end: date

    def __init__(self, start: Day, end: Day) -> None:
        object.__setattr__(self, "start", parse_day(start))
        object.__setattr__(self, "end", parse_day(end))
        if self.start > self.end:
            raise ValueError(
                f"date range is reversed: {self.start} is after {self.end}"
            )

    @classmethod
    def of(cls, days: Day | DateRange) -> DateRange:
        """Convert a single day to a one-day range, or return an existing range unchanged."""
        return days if isinstance(days, cls) else cls(days, days)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse ``start..end`` or a single day."""
        start, separator, end = text.partition("..")
        return cls(start, end if separator else start)

    def days(self) -> list[date]:
        """Return every day in the range in ascending order."""
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def __str__(self) -> str:
        return (
            str(self.start) if self.start == self.end else f"{self.start}..{self.end}"
        )


@dataclass(frozen=True)
class Draw:
    """Sampling config: select each ID with probability ``fraction``, reproducibly per ``seed``.

    ``hash``
        Selection depends only on the seed and the ID, so cohorts form a stable panel across
        weeks and sources, and a smaller fraction gives a subset of a larger one.
    ``rotating``
        The hash also includes the source and cohort date, so each cohort is an independent sample.
    ``bernoulli``
        Spark's seeded sampler. Reproducible only with the same input files and configuration.
    """

    fraction: float = DEFAULT_FRACTION
    seed: int = DEFAULT_SEED
    method: DrawMethod = "hash"

    def __post_init__(self) -> None:
        check_fraction(self.fraction)
        if isinstance(self.seed, bool) or not isinstance(self.seed, Integral):
            raise ValueError(f"seed must be a whole number, got {self.seed!r}")
        if self.method not in get_args(DrawMethod):
            raise ValueError(
                f"method must be one of {get_args(DrawMethod)}, got {self.method!r}"
            )


DEFAULT_DRAW = Draw()
