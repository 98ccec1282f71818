"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position in ``rank``.

    ``orderBy(...).limit(n)`` plans as a global top-k (each partition keeps its
    own best ``n`` before one small merge), so no full sort or shuffle of the
    input happens; the rank is then numbered over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), "*")
