"""Parts of place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region(location: str) -> Column:
    """What follows the last comma, such as the state of ``City, ST``; all of it if there is none."""
    return F.trim(F.substring_index(location, ",", -1))
