"""Jobs on saved coefficient sets: term counts, design matrix, scoring and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators import design as dz
from firmflow.operators import evaluate as ev
from firmflow.plans.panel_jobs import load_panel
from firmflow.plans.sql_parts import CHANGE_CTE, PANEL_CTE, SAMPLE_CTE
from firmflow.plans.study import study_rows
from firmflow.sources.firm_years import DOUBLE_COLUMNS, FIRM_YEARS_COLUMNS, INT_COLUMNS
from firmflow.sources.firm_years import load_table


def load_coef_sets(spark: SparkSession, data_dir: str) -> dict[str, list[tuple[str, float]]]:
    """The saved coefficient sets of ``data_dir`` as {set_name: [(term, coef)]}."""
    return dz.collect_coef_sets(load_table(spark, data_dir, "coef_terms"))


def coef_nonzero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms, non-zero coefficients, products and level dummies per saved coefficient set."""
    return dz.coef_counts(load_table(spark, data_dir, "coef_terms"))


COEF_NONZERO_COUNTS_SQL = """
SELECT set_name, count(*) AS n_terms,
       count(*) FILTER (WHERE term <> '(Intercept)' AND coef <> 0) AS n_nonzero,
       count(*) FILTER (WHERE contains(term, ':')) AS n_products,
       count(*) FILTER (WHERE NOT contains(term, ':') AND contains(term, '=')) AS n_levels
FROM coef_terms GROUP BY set_name
"""


def design_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every term of every coefficient set for every current firm-year, in long form."""
    return dz.design_long(load_panel(spark, data_dir), load_coef_sets(spark, data_dir))


_NUM_COLS = [c for c in FIRM_YEARS_COLUMNS if c in DOUBLE_COLUMNS or c in INT_COLUMNS]
_TEXT_COLS = [c for c in FIRM_YEARS_COLUMNS if c not in ("comp_id", "year")]

# Terms split into factors; the panel unpivoted to (firm-year, column, number, text); factor values
# looked up by column name; products of factors and sums over terms.
_TERM_VALUES_CTE = f"""ct AS (SELECT DISTINCT set_name, term, coef FROM coef_terms),
fa AS (
  SELECT set_name, term, coef, f.idx, split_part(f.part, '=', 1) AS col,
         CASE WHEN contains(f.part, '=') THEN substr(f.part, length(split_part(f.part, '=', 1)) + 2) END AS level
  FROM ct, LATERAL (SELECT unnest(string_split(term, ':')) AS part, generate_subscripts(string_split(term, ':'), 1) AS idx) f
  WHERE term <> '(Intercept)'
),
nums AS (
  SELECT comp_id, yr, col, num FROM (SELECT comp_id, year AS yr, {', '.join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _NUM_COLS)} FROM {{src}})
  UNPIVOT INCLUDE NULLS (num FOR col IN ({', '.join(f'"{c}"' for c in _NUM_COLS)}))
),
txts AS (
  SELECT comp_id, yr, col, txt FROM (SELECT comp_id, year AS yr, {', '.join(f'CAST("{c}" AS VARCHAR) AS "{c}"' for c in _TEXT_COLS)} FROM {{src}})
  UNPIVOT INCLUDE NULLS (txt FOR col IN ({', '.join(f'"{c}"' for c in _TEXT_COLS)}))
),
lv AS (SELECT txts.comp_id, txts.yr, txts.col, nums.num, txts.txt FROM txts LEFT JOIN nums USING (comp_id, yr, col)),
fv AS (
  SELECT fa.set_name, fa.term, fa.coef, lv.comp_id, lv.yr,
         CASE WHEN fa.level IS NULL THEN lv.num WHEN lv.txt IS NULL THEN NULL WHEN lv.txt = fa.level THEN 1.0 ELSE 0.0 END AS v
  FROM fa JOIN lv ON lv.col = fa.col
),
tv AS (
  SELECT set_name, term, coef, comp_id, yr, CASE WHEN count(*) = count(v) THEN product(v) END AS value
  FROM fv GROUP BY set_name, term, coef, comp_id, yr
)"""

DESIGN_MATRIX_LONG_SQL = f"""
WITH {PANEL_CTE}, {_TERM_VALUES_CTE.format(src='panel')}
SELECT set_name, comp_id, yr AS year, term, CAST(value AS DOUBLE) AS value FROM tv
"""


def score_from_coefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear predictor and logistic probability of every current firm-year under each coefficient set."""
    return dz.score_sets(load_panel(spark, data_dir), load_coef_sets(spark, data_dir))


_SCORE_CTE = """ic AS (SELECT set_name, sum(coef) AS b0 FROM ct WHERE term = '(Intercept)' GROUP BY set_name),
ss AS (SELECT DISTINCT set_name FROM ct),
lin AS (
  SELECT set_name, comp_id, yr,
         CASE WHEN count(*) FILTER (WHERE coef <> 0 AND value IS NULL) > 0 THEN NULL
              ELSE coalesce(sum(CASE WHEN coef = 0 THEN 0.0 ELSE coef * value END), 0.0) END AS lt
  FROM tv GROUP BY set_name, comp_id, yr
),
sc AS (
  SELECT lin.set_name, lin.comp_id, lin.yr, coalesce(ic.b0, 0.0) + lin.lt AS linear
  FROM lin LEFT JOIN ic ON ic.set_name = lin.set_name
)"""

SCORE_FROM_COEFS_SQL = f"""
WITH {PANEL_CTE}, {_TERM_VALUES_CTE.format(src='panel')}, {_SCORE_CTE}
SELECT set_name, comp_id, yr AS year, linear, 1 / (1 + exp(-linear)) AS p FROM sc
"""


def coef_set_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and RMSE of each coefficient set's scores against the fast-growth label of the study sample."""
    rows = study_rows(load_panel(spark, data_dir))
    scored = dz.score_sets(rows, load_coef_sets(spark, data_dir), keys=("comp_id", "fast_growth"))
    known = scored.where(F.col("p").isNotNull()).select("set_name", "p", F.col("fast_growth").alias("y"))
    counts = scored.groupBy("set_name").agg(
        F.count_if(F.col("p").isNotNull()).cast("bigint").alias("n"),
        F.count_if(F.col("p").isNull()).cast("bigint").alias("n_unscored"),
    )
    a = ev.auc(known, ["set_name"]).select("set_name", "auc")
    r = ev.group_stats(known, ["set_name"]).select("set_name", "rmse")
    return counts.join(a, "set_name", "left").join(r, "set_name", "left").select("set_name", "n", "n_unscored", "auc", "rmse")


COEF_SET_AUC_SQL = f"""
WITH {PANEL_CTE}, {CHANGE_CTE}, {SAMPLE_CTE},
sr AS (SELECT p.* FROM panel p JOIN sample s ON p.comp_id = s.comp_id AND p.year = 2012),
{_TERM_VALUES_CTE.format(src='sr')}, {_SCORE_CTE},
lab AS (
  SELECT ss.set_name, s.comp_id, s.fast_growth AS y, 1 / (1 + exp(-sc.linear)) AS p
  FROM sample s CROSS JOIN ss LEFT JOIN sc ON sc.comp_id = s.comp_id AND sc.set_name = ss.set_name
),
rk AS (
  SELECT set_name, y, p, rank() OVER (PARTITION BY set_name ORDER BY p) + (count(*) OVER (PARTITION BY set_name, p) - 1) / 2.0 AS ar
  FROM lab WHERE p IS NOT NULL
),
a AS (
  SELECT set_name, CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN ar ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc,
         sqrt(avg((p - y) * (p - y))) AS rmse
  FROM rk GROUP BY set_name
),
n AS (SELECT set_name, count(p) AS n, count(*) - count(p) AS n_unscored FROM lab GROUP BY set_name)
SELECT n.set_name, CAST(n.n AS BIGINT) AS n, CAST(n.n_unscored AS BIGINT) AS n_unscored, a.auc, a.rmse
FROM n LEFT JOIN a ON a.set_name = n.set_name
"""
