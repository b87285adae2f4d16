"""Loading jobs: validated ingest of the raw statement files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from firmflow.plans.sql_parts import CLEAN_COLUMNS
from firmflow.session import table_path
from firmflow.sources.ingest import ingest

log = logging.getLogger(__name__)


def ingest_firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement files with the declared schema, quarantine invalid rows, return the valid table."""
    result = ingest(spark, table_path(data_dir, "firm_years"))
    log.info("ingested %d valid and %d quarantined statements", result.n_valid, result.n_quarantined)
    return result.valid


INGEST_FIRM_YEARS_SQL = f"""
SELECT {CLEAN_COLUMNS} FROM firm_years
WHERE comp_id IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2005 AND 2016 AND filed_at IS NOT NULL
  AND NOT coalesce(end_date < begin_date, false)
"""
