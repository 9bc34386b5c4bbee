"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Goes through DECIMAL so the result does not depend on binary
    representation quirks (``round(1.005, 2)``), then back to DOUBLE.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,12)"), places).cast("double")
