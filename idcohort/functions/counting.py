"""Helper expressions for counting and aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, coalesce, col, lit, when

BITSET_WIDTH = 64


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over rows matching ``condition``, returning 0 (not null) if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def bit_mask(position: Column) -> Column:
    """Return a ``BITSET_WIDTH``-bit integer with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def bitset_agg(position: Column) -> Column:
    """Aggregate integers in the range [0, ``BITSET_WIDTH``) into a bitset.

    Applying ``bit_count`` to the result gives a distinct count without an extra shuffle.
    """
    return coalesce(bit_or(bit_mask(position)), lit(0))


def floor_div(count: Column, divisor: int) -> Column:
    """Divide a count by ``divisor`` using exact integer division."""
    return call_function("div", count, lit(divisor))
