"""The study sample: firms of the base year with their growth, label and full base-year row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.operators.growth import (
    BAND,
    BASE_YEAR,
    FAST_GROWTH_THRESHOLD,
    MEASURES,
    SIZE_HI,
    SIZE_LO,
    TARGET_YEAR,
    change_rows,
    in_band,
    size_window,
)


def study_rows(
    panel: DataFrame,
    base: int = BASE_YEAR,
    target: int = TARGET_YEAR,
    threshold: float | Column = FAST_GROWTH_THRESHOLD,
    band: float = BAND,
    size_lo: float = SIZE_LO,
    size_hi: float = SIZE_HI,
) -> DataFrame:
    """Sample firms with every column of their base-year row, growth values and ``fast_growth``.

    ``sales`` is the sign-adjusted base-year sales; ``year`` is the base year.
    The base row travels through the same aggregate that pairs the two years,
    so no join back to the panel is needed.
    """
    carry = [c for c in panel.columns if c not in ("comp_id", "year", *MEASURES)]
    ch = change_rows(panel, base, target, carry=carry)
    kept = ch.where(in_band("sales_y_on_y", band)).where(size_window("sales_base", size_lo, size_hi))
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return kept.select(
        "comp_id",
        F.lit(base).cast("int").alias("year"),
        F.col("sales_base").alias("sales"),
        F.col("profit_loss_year_base").alias("profit_loss_year"),
        F.col("inc_bef_tax_base").alias("inc_bef_tax"),
        *carry,
        "sales_y_on_y",
        "profit_loss_year_y_on_y",
        "inc_bef_tax_y_on_y",
        (F.col("sales_y_on_y") >= thr).cast("int").alias("fast_growth"),
    )
