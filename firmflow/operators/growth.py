"""Growth samples: base-to-target change per firm, outlier band, size design, label.

The study compares each firm's base year with the following year: sales,
profit and pre-tax income growth, a band that removes extreme growth, a size
window on base-year sales and the fast-growth label at a growth threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.operators.panel import pivot_periods, relative_change

MEASURES = ("sales", "profit_loss_year", "inc_bef_tax")

# Study defaults: base and target year, band, fast-growth threshold (upper quartile
# of banded sales growth in the original sample) and base-year size window in euros.
BASE_YEAR = 2012
TARGET_YEAR = 2013
BAND = 2.0
FAST_GROWTH_THRESHOLD = 0.213
SIZE_LO = 1000.0
SIZE_HI = 10_000_000.0


def adjust_sales(col: str | Column = "sales") -> Column:
    """Negative sales become 1; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(1.0)).otherwise(c)


def change_rows(
    panel: DataFrame,
    base: int = BASE_YEAR,
    target: int = TARGET_YEAR,
    measures: Sequence[str] = MEASURES,
    adjust: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Firms reported in both years with all measures known; growth per measure.

    Output: comp_id, ``<m>_base``, ``<m>_target`` and ``<m>_y_on_y`` per
    measure, plus the ``carry`` columns of the firm's base-year row (taken in
    the same aggregate, so the base row needs no join back).
    """
    rows = panel.where(F.col("year").isin(base, target))
    if adjust:
        rows = rows.withColumn("sales", adjust_sales("sales"))
    for m in measures:
        rows = rows.where(F.col(m).isNotNull())
    wide = pivot_periods(rows, measures, base, target, carry=carry)
    return wide.select(
        "comp_id",
        *[F.col(f"{m}_base") for m in measures],
        *[F.col(f"{m}_target") for m in measures],
        *[relative_change(F.col(f"{m}_base"), F.col(f"{m}_target")).alias(f"{m}_y_on_y") for m in measures],
        *[F.col(c) for c in carry],
    )


def in_band(col: str, band: float = BAND) -> Column:
    """Open band -band < x < band (null is outside)."""
    return (F.col(col) > -band) & (F.col(col) < band)


def size_window(col: str, lo: float = SIZE_LO, hi: float = SIZE_HI) -> Column:
    """Base-year size design: positive and within [lo, hi]."""
    return (F.col(col) > 0) & (F.col(col) >= lo) & (F.col(col) <= hi)


def growth_sample(
    panel: DataFrame,
    base: int = BASE_YEAR,
    target: int = TARGET_YEAR,
    threshold: float | Column = FAST_GROWTH_THRESHOLD,
    band: float = BAND,
    size_lo: float = SIZE_LO,
    size_hi: float = SIZE_HI,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per firm: base-year sales, three growth values and the fast-growth label.

    ``carry`` names base-year columns to keep beside the sample columns.
    """
    ch = change_rows(panel, base, target, carry=carry)
    kept = ch.where(in_band("sales_y_on_y", band)).where(size_window("sales_base", size_lo, size_hi))
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return kept.select(
        "comp_id",
        F.col("sales_base").alias("sales"),
        "sales_y_on_y",
        "profit_loss_year_y_on_y",
        "inc_bef_tax_y_on_y",
        (F.col("sales_y_on_y") >= thr).cast("int").alias("fast_growth"),
        *[F.col(c) for c in carry],
    )


def growth_long(changes: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(comp_id, measure, growth) from the wide change rows."""
    items = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_y_on_y").alias("growth")) for m in measures]
    return changes.select("comp_id", F.explode(F.array(*items)).alias("_g")).select("comp_id", "_g.*")
