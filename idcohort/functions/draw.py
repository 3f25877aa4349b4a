"""Deterministic sampling that compares a salted hash of the ID with a fraction-based threshold.

The predicate depends only on the current row, so it is stable across file layouts and task retries
and works in streaming queries. It is applied during the scan, so only sampled IDs are shuffled.
MD5 is used because every SQL engine supports it, which lets others reproduce a cohort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, lower, lpad, md5, when

_HEX_DIGITS = 8
_KEY_UPPER_BOUND = "g"


def sampling_key(id_col: str, *salt: Column | int) -> Column:
    """Return the lowercase hex MD5 of ``<salt>|...|<id>``, or null for a null ID.

    Sorting IDs by this key gives a reproducible pseudorandom order.
    """
    prefix = [expr for part in salt for expr in (lit(part).cast("string"), lit("|"))]
    return md5(concat(*prefix, col(id_col).cast("string")))


def sampling_threshold(fraction: Column | float) -> Column:
    """Return the string threshold below which ``fraction`` of all sampling keys sort.

    The threshold is ``floor(fraction * 2**32)`` as eight hex digits. Fixed-width hex strings sort
    in numeric order, which avoids converting every key to a number.
    """
    fraction_col = lit(fraction).cast("double")
    threshold = lower(
        lpad(F.hex(floor(fraction_col * 16**_HEX_DIGITS)), _HEX_DIGITS, "0")
    )
    return when(fraction_col >= 1, _KEY_UPPER_BOUND).otherwise(threshold)


def is_sampled(id_col: str, fraction: Column | float, *salt: Column | int) -> Column:
    """Check whether the ID is in the sample defined by ``fraction`` and ``salt``."""
    return sampling_key(id_col, *salt) < sampling_threshold(fraction)
