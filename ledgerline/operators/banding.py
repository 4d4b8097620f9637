"""Threshold banding: the first band whose lower bound a value reaches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, bands: list[tuple[float, str]], otherwise: str | None) -> Column:
    """``bands`` are (lower bound, label) from highest to lowest; a value at or
    above a bound gets its label, anything else (NULL too) ``otherwise``."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr
