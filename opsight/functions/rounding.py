"""Rounding shared by every reported score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding on the shortest decimal form of a double."""
    return F.round(c, places)
