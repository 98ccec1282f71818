"""Money and ratio helpers built from plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_lookup(code: Column, rates: Mapping[str, float], default: float = 1.0) -> Column:
    """Exchange rate for a currency code by exact text match; ``default`` otherwise (NULL too)."""
    out = F.lit(float(default))
    for cur, rate in reversed(list(rates.items())):
        out = F.when(code == F.lit(cur), F.lit(float(rate))).otherwise(out)
    return out


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded to ``places`` decimals, halves away from zero.

    Exact for non-negative integer counts: the rounding is done in decimal
    arithmetic, so no binary floating-point error moves a half.  NULL when
    ``whole`` is 0 or NULL.
    """
    scale = 10**places
    num = part.cast("decimal(38,0)") * F.lit(200 * scale) + whole.cast("decimal(38,0)")
    den = whole.cast("decimal(38,0)") * F.lit(2)
    hundredths = (num - num % den) / den  # exact: decimal division of a multiple
    return F.when(whole > 0, (hundredths / F.lit(scale)).cast("double"))
