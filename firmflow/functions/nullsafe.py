"""Column rules with the study's missing-value semantics.

Spark's ``CASE WHEN`` sends a null condition to the ELSE branch. The study's
conditionals instead return null when the condition is null, so every rule
below spells out both branches and leaves the null case without a value.
Divisions never produce infinities or NaN: a zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_double() -> Column:
    """A typed null double literal."""
    return F.lit(None).cast("double")


def if_known(cond: Column, yes, no) -> Column:
    """``yes`` where ``cond`` is true, ``no`` where false, null where unknown."""
    return F.when(cond, yes).when(~cond, no)


def nan_to_null(col) -> Column:
    """NaN becomes null (NaN counts as missing throughout the library)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, null_double())


def finite(col) -> Column:
    """NaN and infinite numbers become null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or either side is null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def floor_at(col, lo) -> Column:
    """Values below ``lo`` become ``lo``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < lo, F.lit(lo)).otherwise(c)


def cap_at(col, hi) -> Column:
    """Values above ``hi`` become ``hi``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def clamp(col, lo, hi) -> Column:
    """Clamp into [lo, hi]; null stays null (unlike least/greatest, which skip nulls)."""
    return cap_at(floor_at(col, lo), hi)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 where it fails, null where it is unknown."""
    return cond.cast("int")


def known_flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (unknown counts as 0)."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def sigmoid(x) -> Column:
    """Logistic function 1 / (1 + exp(-x))."""
    c = F.col(x) if isinstance(x, str) else x
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def in_levels(col, levels) -> Column:
    """Value if it is exactly one of ``levels`` (no trimming, no case folding), else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(levels)), c)
