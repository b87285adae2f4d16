"""Shared SQL fragments for the reference queries written beside each job.

The reference queries restate what a job returns in plain SQL (DuckDB
dialect) over the input tables registered as views under their own names.
Tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from firmflow.sources.firm_years import DOUBLE_COLUMNS, FIRM_YEARS_COLUMNS

# Every column in table order, NaN in double columns as null.
CLEAN_COLUMNS = ", ".join(
    f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' if c in DOUBLE_COLUMNS else f'"{c}"'
    for c in FIRM_YEARS_COLUMNS
)


def panel_cte(columns: Iterable[str] = FIRM_YEARS_COLUMNS) -> str:
    """Current panel: latest filing per firm-year, ties to the greater sales (nulls lowest), NaN as null.

    Remaining ties go to the greatest row, column by column in table order, over the ``columns`` a job reads.
    """
    ranked = ["filed_at", "sales", *[c for c in FIRM_YEARS_COLUMNS if c in set(columns) - {"comp_id", "year", "filed_at", "sales"}]]
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in ranked)
    return f"""panel AS (
  SELECT * FROM (SELECT {CLEAN_COLUMNS} FROM firm_years)
  QUALIFY row_number() OVER (PARTITION BY comp_id, year ORDER BY {order}) = 1
)"""


PANEL_CTE = panel_cte()

# Firms with 2012 and 2013 rows holding all three measures; sales sign-adjusted; growth per measure.
CHANGE_CTE = """r AS (
  SELECT comp_id, year, CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS sales, profit_loss_year, inc_bef_tax
  FROM panel
  WHERE year IN (2012, 2013) AND sales IS NOT NULL AND profit_loss_year IS NOT NULL AND inc_bef_tax IS NOT NULL
),
c AS (
  SELECT b.comp_id,
         b.sales AS sales_base,
         (t.sales - b.sales) / NULLIF(b.sales, 0) AS sales_y_on_y,
         (t.profit_loss_year - b.profit_loss_year) / NULLIF(b.profit_loss_year, 0) AS profit_loss_year_y_on_y,
         (t.inc_bef_tax - b.inc_bef_tax) / NULLIF(b.inc_bef_tax, 0) AS inc_bef_tax_y_on_y
  FROM r b JOIN r t ON t.comp_id = b.comp_id AND b.year = 2012 AND t.year = 2013
)"""

# The study sample: change rows in the growth band and the base-year size window, labelled.
SAMPLE_CTE = """sample AS (
  SELECT comp_id, sales_base AS sales, sales_y_on_y, profit_loss_year_y_on_y, inc_bef_tax_y_on_y,
         CASE WHEN sales_y_on_y >= CAST(0.213 AS DOUBLE) THEN 1 ELSE 0 END AS fast_growth
  FROM c
  WHERE sales_y_on_y > -2 AND sales_y_on_y < 2 AND sales_base > 0 AND sales_base >= 1000 AND sales_base <= 10000000
)"""

# Growth of the change rows in long form.
GROWTH_LONG_CTE = """g AS (
  SELECT comp_id, 'sales' AS measure, sales_y_on_y AS growth FROM c
  UNION ALL SELECT comp_id, 'profit_loss_year', profit_loss_year_y_on_y FROM c
  UNION ALL SELECT comp_id, 'inc_bef_tax', inc_bef_tax_y_on_y FROM c
)"""
