"""Calendar tags of a forecast date, relative to an explicit run day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column) -> Column:
    """Full English day name, such as ``Saturday``."""
    return F.date_format(date, "EEEE")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(date).isin(5, 6)


def days_ahead(date: Column, as_of: dt.date | Column) -> Column:
    """Signed whole days from ``as_of`` to ``date``."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(date, ref)
