"""Jobs on the firm x year panel: reduction, gaps, densifying, lags, age, size, period change.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. ``*_SQL`` constants restate the result in SQL over the
same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmflow.operators import features as feat
from firmflow.operators import panel as pn
from firmflow.operators.growth import MEASURES, adjust_sales
from firmflow.plans.sql_parts import PANEL_CTE, panel_cte
from firmflow.session import table_path
from firmflow.sources.firm_years import load_firm_years, read_firm_years
from firmflow.sources.store import write_table

STUDY_WINDOW = (2011, 2015)


AGE_COLUMNS = ("sales", "founded_year", "balsheet_notfullyear")


def load_panel(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, table: str = "firm_years") -> DataFrame:
    """Current panel of the statements in ``table`` (not written): firm, year and ``columns`` (None: all).

    The reduction packs whole rows, so Spark cannot prune them afterwards. Only
    the named columns and the two that rank filings are read and shuffled. Filings
    that these two cannot tell apart are ranked by the columns read, in table order.
    """
    statements = read_firm_years(spark, table_path(data_dir, table))
    if columns is None:
        return pn.current_panel(statements)
    kept = [c for c in statements.columns if c in {"comp_id", "year", *columns}]
    read = [c for c in statements.columns if c in {*kept, "filed_at", "sales"}]
    return pn.current_panel(statements.select(*read)).select(*kept)


def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce raw statements to one row per firm-year (latest filing wins) and write it as a table.

    The written table is sorted by (comp_id, year) within files, so readers
    filtering on a firm or year skip row groups by their statistics.
    """
    panel = load_panel(spark, data_dir)
    return write_table(panel, "current_panel", sort_by=("comp_id", "year"))


CURRENT_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"


def duplicate_firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years filed more than once, with counts of rows, distinct rows and sales values."""
    return pn.duplicate_keys(load_firm_years(spark, data_dir))


DUPLICATE_FIRM_YEARS_SQL = """
WITH k AS (
  SELECT comp_id, year, count(*) AS n_rows, min(filed_at) AS first_filed, max(filed_at) AS last_filed,
         count(DISTINCT CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS sales_values
  FROM firm_years GROUP BY comp_id, year HAVING count(*) >= 2
),
d AS (SELECT comp_id, year, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM firm_years) GROUP BY comp_id, year)
SELECT k.comp_id, k.year, k.n_rows, d.n_distinct, k.first_filed, k.last_filed, k.sales_values
FROM k JOIN d ON k.comp_id = d.comp_id AND k.year = d.year
"""


def firm_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: first and last reported year, distinct years and missing years inside the span."""
    return pn.period_gaps(load_firm_years(spark, data_dir))


FIRM_YEAR_GAPS_SQL = f"""
WITH {PANEL_CTE}
SELECT comp_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS n_missing,
       max(year) - min(year) + 1 - count(DISTINCT year) > 0 AS has_gap
FROM panel GROUP BY comp_id
"""


def complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firm with every year of the panel; ``present`` marks reported firm-years."""
    return pn.densify(load_panel(spark, data_dir, ["sales"]), "sales")


COMPLETE_PANEL_SQL = f"""
WITH {panel_cte(["sales"])},
f AS (SELECT DISTINCT comp_id FROM panel),
y AS (SELECT DISTINCT year FROM panel)
SELECT f.comp_id, y.year, p.comp_id IS NOT NULL AS present, p.sales
FROM f CROSS JOIN y LEFT JOIN panel p ON p.comp_id = f.comp_id AND p.year = y.year
"""


def window_rows(panel: DataFrame, window=STUDY_WINDOW) -> DataFrame:
    """Panel rows of the study window with log sales in millions and its previous-row difference."""
    lo, hi = window
    rows = panel.where(F.col("year").between(lo, hi)).withColumn("sales_mil_log", feat.sales_mil_log(adjust_sales("sales")))
    return pn.lag_diff(rows, "sales_mil_log", "d1_sales_mil_log", prev_period="prev_year")


def lag_log_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-firm log sales growth from the previous reported year, for firm-years of 2011-2015."""
    rows = window_rows(load_panel(spark, data_dir, ["sales"]))
    return rows.select("comp_id", "year", "sales_mil_log", "prev_year", "d1_sales_mil_log")


_WINDOW_CTE = """w AS (
  SELECT comp_id, year, founded_year, balsheet_notfullyear,
         CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS s
  FROM panel WHERE year BETWEEN 2011 AND 2015
),
l AS (
  SELECT *, CASE WHEN s > 0 THEN ln(s / 1000000.0) WHEN s = 0 THEN 0.0 END AS sales_mil_log FROM w
),
d AS (
  SELECT *, lag(year) OVER (PARTITION BY comp_id ORDER BY year) AS prev_year,
         sales_mil_log - lag(sales_mil_log) OVER (PARTITION BY comp_id ORDER BY year) AS d1
  FROM l
)"""

LAG_LOG_GROWTH_SQL = f"""
WITH {panel_cte(["sales"])}, {_WINDOW_CTE}
SELECT comp_id, year, sales_mil_log, prev_year, d1 AS d1_sales_mil_log FROM d
"""


def age_rows(panel: DataFrame) -> DataFrame:
    """Study-window rows with age, new-firm indicator and the corrected growth value."""
    rows = window_rows(panel)
    return feat.age_and_new(rows, d1="d1_sales_mil_log")


def age_and_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm age, new-firm indicator and growth set to 0 for new firms, in the study's rule order."""
    return age_rows(load_panel(spark, data_dir, AGE_COLUMNS)).select("comp_id", "year", "age", "new", "d1_sales_mil_log")


_AGE_CTE = """a AS (
  SELECT comp_id, year, sales_mil_log, balsheet_notfullyear AS b, d1,
         CASE WHEN year - founded_year < 0 THEN 0 ELSE year - founded_year END AS age
  FROM d
),
n1 AS (SELECT *, CASE WHEN age <= 1 THEN 1 WHEN age > 1 THEN 0 END AS new1 FROM a),
n2 AS (SELECT *, CASE WHEN b = 1 THEN 1 WHEN b <> 1 THEN new1 END AS new2 FROM n1),
n3 AS (SELECT *, CASE WHEN new2 = 1 THEN 0.0 WHEN new2 <> 1 THEN d1 END AS d1b FROM n2),
an AS (
  SELECT comp_id, year, sales_mil_log, age, CASE WHEN d1b IS NULL THEN 1 ELSE new2 END AS new,
         coalesce(d1b, 0.0) AS d1_sales_mil_log
  FROM n3
)"""

AGE_AND_NEW_SQL = f"""
WITH {panel_cte(AGE_COLUMNS)}, {_WINDOW_CTE}, {_AGE_CTE}
SELECT comp_id, year, age, new, d1_sales_mil_log FROM an
"""


def size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted sales, log sales, sales in millions and its log (and square) per current firm-year."""
    return feat.size_features(load_panel(spark, data_dir, ["sales"])).select(
        "comp_id", "year", "sales_adj", "ln_sales", "sales_mil", "sales_mil_log", "sales_mil_log_sq"
    )


SIZE_FEATURES_SQL = f"""
WITH {panel_cte(["sales"])},
s AS (SELECT comp_id, year, CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS sales_adj FROM panel),
f AS (
  SELECT comp_id, year, sales_adj,
         CASE WHEN sales_adj > 0 THEN ln(sales_adj) WHEN sales_adj IS NOT NULL THEN 0.0 END AS ln_sales,
         sales_adj / 1000000.0 AS sales_mil,
         CASE WHEN sales_adj > 0 THEN ln(sales_adj / 1000000.0) WHEN sales_adj IS NOT NULL THEN 0.0 END AS sales_mil_log
  FROM s
)
SELECT comp_id, year, sales_adj, ln_sales, sales_mil, sales_mil_log, sales_mil_log * sales_mil_log AS sales_mil_log_sq FROM f
"""


def size_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared age and size, and growth winsorised at +-1.5 with low/high flags, for window rows."""
    rows = feat.size_growth(age_rows(load_panel(spark, data_dir, AGE_COLUMNS)), d1="d1_sales_mil_log")
    return rows.select(
        "comp_id", "year", "age2", "sales_mil_log_sq", "flag_low_d1", "flag_high_d1", "d1_mod", "d1_mod_sq"
    )


SIZE_GROWTH_FEATURES_SQL = f"""
WITH {panel_cte(AGE_COLUMNS)}, {_WINDOW_CTE}, {_AGE_CTE},
m AS (
  SELECT *, CASE WHEN d1_sales_mil_log < -1.5 THEN -1.5 WHEN d1_sales_mil_log > 1.5 THEN 1.5 ELSE d1_sales_mil_log END AS d1_mod
  FROM an
)
SELECT comp_id, year, CAST(age AS DOUBLE) * age AS age2, sales_mil_log * sales_mil_log AS sales_mil_log_sq,
       CAST(d1_sales_mil_log < -1.5 AS INTEGER) AS flag_low_d1, CAST(d1_sales_mil_log > 1.5 AS INTEGER) AS flag_high_d1,
       d1_mod, d1_mod * d1_mod AS d1_mod_sq
FROM m
"""


def period_change(spark: SparkSession, data_dir: str, base: int = 2012, target: int = 2013, measures=MEASURES) -> DataFrame:
    """Relative change of each measure from base to target year, for firms reported in both."""
    return pn.period_change(load_panel(spark, data_dir, measures), measures, base, target)


PERIOD_CHANGE_SQL = f"""
WITH {panel_cte(MEASURES)},
b AS (SELECT * FROM panel WHERE year = 2012),
t AS (SELECT * FROM panel WHERE year = 2013),
m AS (
  SELECT b.comp_id, 'sales' AS measure, b.sales AS base_value, t.sales AS target_value FROM b JOIN t ON b.comp_id = t.comp_id
  UNION ALL
  SELECT b.comp_id, 'profit_loss_year', b.profit_loss_year, t.profit_loss_year FROM b JOIN t ON b.comp_id = t.comp_id
  UNION ALL
  SELECT b.comp_id, 'inc_bef_tax', b.inc_bef_tax, t.inc_bef_tax FROM b JOIN t ON b.comp_id = t.comp_id
)
SELECT comp_id, measure, base_value, target_value, (target_value - base_value) / NULLIF(base_value, 0) AS change FROM m
"""


def consecutive_pairs(panel: DataFrame, cols) -> DataFrame:
    """Rows paired with the firm's next row when that row is the following year.

    A window on the firm (one row per year after the panel reduction)
    replaces a self-join of year t with year t + 1.
    """
    w = Window.partitionBy("comp_id").orderBy("year")
    out = panel.select("comp_id", "year", *cols)
    out = out.withColumn("_next_year", F.lead("year").over(w))
    for c in cols:
        out = out.withColumn(f"{c}_next", F.lead(c).over(w))
    return out.where(F.col("_next_year") == F.col("year") + 1).drop("_next_year")
