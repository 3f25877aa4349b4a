"""Geospatial expressions for location pings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, floor, when


def grid_cell(degrees: float, column: str = "geo") -> Column:
    """Return the ID of the grid cell, ``degrees`` on each side, that contains the coordinates.

    Returns null for missing or out-of-range coordinates and for (0, 0), the "no fix" sentinel.
    """
    lat = col(column)["lat"]
    lon = col(column)["lon"]
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return when(is_valid, concat_ws(",", floor(lat / degrees), floor(lon / degrees)))
