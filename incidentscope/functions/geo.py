"""Place keys and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_key(city, state_full) -> Column:
    """City, one space, full state name; null when either part is null.

    ``concat`` (not ``concat_ws``) so that a missing part fails the lookup
    instead of producing a partial key.
    """
    city = F.col(city) if isinstance(city, str) else city
    state_full = F.col(state_full) if isinstance(state_full, str) else state_full
    return F.concat(city, F.lit(" "), state_full)


def round_coordinate(x, digits: int = 3) -> Column:
    """Coordinates from the gazetteer are stored to three decimals, ties to even."""
    x = F.col(x) if isinstance(x, str) else x
    return F.bround(x, digits)


def is_missing(x) -> Column:
    """Null, or NaN for a floating-point value."""
    x = F.col(x) if isinstance(x, str) else x
    return x.isNull() | F.isnan(x)
