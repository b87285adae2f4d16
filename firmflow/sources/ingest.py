"""Validated ingest of raw statement files: declared schema, row rules, quarantine.

Rows are read with the declared schema (no inference). Each row gets the
first rule it fails, in order; valid rows are written as the panel source
table and invalid ones, with their reason, as a quarantine table. Nothing is
trimmed or re-cased; NaN in double columns becomes null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators.panel import normalise_nan
from firmflow.sources.firm_years import FIRM_YEARS_COLUMNS, read_firm_years
from firmflow.sources.store import write_table

FIRST_YEAR = 2005
LAST_YEAR = 2016

# Validation rules in the order they are checked; the first failure is the reason.
RULES: tuple[tuple[str, str], ...] = (
    ("comp_id_null", "comp_id IS NULL"),
    ("year_null", "year IS NULL"),
    ("year_out_of_range", f"year < {FIRST_YEAR} OR year > {LAST_YEAR}"),
    ("filed_at_null", "filed_at IS NULL"),
    ("end_before_begin", "end_date < begin_date"),
)


def reason_column() -> Column:
    """The first failed rule's name, null for a valid row."""
    expr = None
    for name, cond in RULES:
        c = F.expr(f"coalesce({cond}, false)")
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


@dataclass
class IngestResult:
    valid: DataFrame
    quarantine: DataFrame
    n_valid: int
    n_quarantined: int


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with NaN normalised and a ``reason`` column (null when valid)."""
    return normalise_nan(raw).withColumn("reason", reason_column())


def ingest(spark: SparkSession, source_path: str) -> IngestResult:
    """Read ``source_path`` with the declared schema, write valid and quarantined rows, count both."""
    checked = validate(read_firm_years(spark, source_path))
    valid = write_table(checked.where(F.col("reason").isNull()).select(*FIRM_YEARS_COLUMNS), "ingested_firm_years")
    quarantine = write_table(checked.where(F.col("reason").isNotNull()), "quarantined_firm_years")
    return IngestResult(valid, quarantine, valid.count(), quarantine.count())
