"""Validation and normalization of device IDs, which are expected to be lowercase UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    unhex,
    when,
)

# Sent instead of the device ID when tracking is disabled.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

ID_QUALITIES = ("null", "placeholder", "clean", "fixable", "junk")

_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_CANONICAL_ID_PATTERN = rf"\A{_UUID_PATTERN}\z"
_LENIENT_ID_PATTERN = rf"(?i)\A *{_UUID_PATTERN} *\z"


def normalize_id(id_col: str) -> Column:
    """Convert a valid ID to its canonical form: trimmed and lowercase."""
    return lower(trim(id_col))


def pack_id(id_col: str) -> Column:
    """Encode a valid ID as 16 bytes, ignoring case and padding."""
    return unhex(replace(trim(id_col), lit("-")))


def unpack_id(id_col: str) -> Column:
    """Decode the output of ``pack_id`` into a canonical UUID string."""
    return regexp_replace(
        lower(F.hex(id_col)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )


def classify_id_quality(id_col: str) -> Column:
    """Return the first category in ``ID_QUALITIES`` that matches the raw ID."""
    raw_id = col(id_col)
    return (
        when(raw_id.isNull(), "null")
        .when(raw_id == PLACEHOLDER_ID, "placeholder")
        .when(raw_id.rlike(_CANONICAL_ID_PATTERN), "clean")
        .when(raw_id.rlike(_LENIENT_ID_PATTERN), "fixable")
        .otherwise("junk")
    )


def rejection_reason(id_col: str) -> Column:
    """Return the reason an ID is invalid even after normalization, or null if it is valid."""
    raw_id = col(id_col)
    return (
        when(raw_id.isNull(), "null_id")
        .when(trim(raw_id) == PLACEHOLDER_ID, "placeholder_id")
        .when(~raw_id.rlike(_LENIENT_ID_PATTERN), "malformed_id")
    )
