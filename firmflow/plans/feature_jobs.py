"""Jobs for the study's engineered features: categories, assets, ratios, winsorising, CEO and labour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmflow.operators import features as feat
from firmflow.operators.growth import MEASURES
from firmflow.plans.panel_jobs import load_panel
from firmflow.plans.sql_parts import CHANGE_CTE, SAMPLE_CTE, panel_cte
from firmflow.plans.study import study_rows

PL_OUT = [f"{x}_pl" for x in feat.PL_NAMES]
BS_OUT = [f"{x}_bs" for x in feat.BS_NAMES]
RATIO_INPUTS = ("sales", *feat.ASSET_PARTS, *feat.PL_NAMES, *feat.BS_NAMES)
CATEGORY_INPUTS = ("ind2", "foreign", "gender", "region_m", "urban_m")


def ratio_rows(panel: DataFrame) -> DataFrame:
    """Rows with clamped assets, total assets and all P&L and balance-sheet ratios."""
    return feat.ratios(feat.asset_features(panel))


def firm_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed industry, foreign-management indicator and fixed-level gender, region and urban codes."""
    rows = feat.categoricals(load_panel(spark, data_dir, CATEGORY_INPUTS))
    return rows.select("comp_id", "year", "ind2_cat", "foreign_management", "gender_m", "m_region_loc", "urban_level")


_IND2_CAT = """coalesce(CASE WHEN i4 = 31 THEN 30 ELSE i4 END, 99)"""

FIRM_CATEGORICALS_SQL = f"""
WITH {panel_cte(CATEGORY_INPUTS)},
i AS (
  SELECT *, CASE WHEN i3 > 35 AND i3 < 55 THEN 40 ELSE i3 END AS i4
  FROM (SELECT *, CASE WHEN i2 < 26 THEN 20 ELSE i2 END AS i3
        FROM (SELECT *, CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END AS i2 FROM panel))
)
SELECT comp_id, year, CAST({_IND2_CAT} AS INTEGER) AS ind2_cat,
       CASE WHEN "foreign" >= 0.5 THEN 1.0 WHEN "foreign" < 0.5 THEN 0.0 END AS foreign_management,
       CASE WHEN gender IN ('female', 'male', 'mix') THEN gender END AS gender_m,
       CASE WHEN region_m IN ('Central', 'East', 'West') THEN region_m END AS m_region_loc,
       CASE WHEN urban_m IN (1, 2, 3) THEN urban_m END AS urban_level
FROM i
"""


def asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-problem flag, assets clamped at zero and total assets per current firm-year."""
    rows = feat.asset_features(load_panel(spark, data_dir, feat.ASSET_PARTS))
    return rows.select("comp_id", "year", "flag_asset_problem", "intang_assets", "curr_assets", "fixed_assets", "total_assets_bs")


_ASSET_CTE = """a AS (
  SELECT * REPLACE (
           CASE WHEN intang_assets < 0 THEN 0.0 ELSE intang_assets END AS intang_assets,
           CASE WHEN curr_assets < 0 THEN 0.0 ELSE curr_assets END AS curr_assets,
           CASE WHEN fixed_assets < 0 THEN 0.0 ELSE fixed_assets END AS fixed_assets),
         CASE WHEN intang_assets < 0 OR curr_assets < 0 OR fixed_assets < 0 THEN 1
              WHEN intang_assets IS NOT NULL AND curr_assets IS NOT NULL AND fixed_assets IS NOT NULL THEN 0 END AS flag_asset_problem
  FROM {src}
),
ta AS (SELECT *, intang_assets + curr_assets + fixed_assets AS total_assets_bs FROM a)"""

ASSET_FEATURES_SQL = f"""
WITH {panel_cte(feat.ASSET_PARTS)}, {_ASSET_CTE.format(src='panel')}
SELECT comp_id, year, flag_asset_problem, intang_assets, curr_assets, fixed_assets, total_assets_bs FROM ta
"""

_RATIO_COLUMNS = ",\n  ".join(
    [f"{x} / NULLIF(CASE WHEN sales < 0 THEN 1.0 ELSE sales END, 0) AS {x}_pl" for x in feat.PL_NAMES]
    + [
        f"CASE WHEN {x} IS NULL OR total_assets_bs IS NULL THEN NULL WHEN total_assets_bs = 0 THEN 0.0 "
        f"ELSE {x} / total_assets_bs END AS {x}_bs"
        for x in feat.BS_NAMES
    ]
)
_RATIO_CTE = f"""rt AS (SELECT *, {_RATIO_COLUMNS} FROM ta)"""


def pl_bs_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L items over sales and balance-sheet items over total assets per current firm-year."""
    return ratio_rows(load_panel(spark, data_dir, RATIO_INPUTS)).select("comp_id", "year", *PL_OUT, *BS_OUT)


PL_BS_RATIOS_SQL = f"""
WITH {panel_cte(RATIO_INPUTS)}, {_ASSET_CTE.format(src='panel')}, {_RATIO_CTE}
SELECT comp_id, year, {', '.join(PL_OUT + BS_OUT)} FROM rt
"""


def _long(df: DataFrame, features, fields) -> DataFrame:
    items = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f if fld == "value" else f"{f}_{fld}").alias(fld) for fld in fields])
        for f in features
    ]
    return df.select("comp_id", "year", F.explode(F.array(*items)).alias("_w")).select("comp_id", "year", "_w.*")


def winsor_unit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative ratios capped to [0, 1] with above-one and below-zero flags, one row per feature."""
    rows = feat.winsor_unit(ratio_rows(load_panel(spark, data_dir, RATIO_INPUTS)))
    return _long(rows, feat.UNIT_RATIOS, ["value", "flag_high", "flag_error"])


WINSOR_UNIT_RATIOS_SQL = f"""
WITH {panel_cte(RATIO_INPUTS)}, {_ASSET_CTE.format(src='panel')}, {_RATIO_CTE},
u AS ({' UNION ALL '.join(f"SELECT comp_id, year, '{f}' AS feature, {f} AS r FROM rt" for f in feat.UNIT_RATIOS)}),
h AS (SELECT *, CAST(r > 1 AS INTEGER) AS flag_high, CASE WHEN r > 1 THEN 1.0 ELSE r END AS r1 FROM u)
SELECT comp_id, year, feature, CASE WHEN r1 < 0 THEN 0.0 ELSE r1 END AS value, flag_high, CAST(r1 < 0 AS INTEGER) AS flag_error FROM h
"""


def winsor_signed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed ratios clamped to [-1, 1] with low, high and zero flags and squares, one row per feature."""
    rows = feat.winsor_signed(ratio_rows(load_panel(spark, data_dir, RATIO_INPUTS)))
    return _long(rows, feat.SIGNED_RATIOS, ["value", "flag_low", "flag_high", "flag_zero", "quad"])


WINSOR_SIGNED_RATIOS_SQL = f"""
WITH {panel_cte(RATIO_INPUTS)}, {_ASSET_CTE.format(src='panel')}, {_RATIO_CTE},
u AS ({' UNION ALL '.join(f"SELECT comp_id, year, '{f}' AS feature, {f} AS r FROM rt" for f in feat.SIGNED_RATIOS)}),
c AS (
  SELECT *, CAST(r < -1 AS INTEGER) AS flag_low, CAST(r > 1 AS INTEGER) AS flag_high,
         CASE WHEN r < -1 THEN -1.0 WHEN r > 1 THEN 1.0 ELSE r END AS v
  FROM u
)
SELECT comp_id, year, feature, v AS value, flag_low, flag_high, CAST(v = 0 AS INTEGER) AS flag_zero, v * v AS quad FROM c
"""


def flag_candidates() -> list[str]:
    """Flag columns tested for zero variance, in the order the features create them."""
    cols = ["balsheet_flag", "flag_asset_problem"]
    for f in feat.UNIT_RATIOS:
        cols += [f"{f}_flag_high", f"{f}_flag_error"]
    for f in feat.SIGNED_RATIOS:
        cols += [f"{f}_flag_low", f"{f}_flag_high", f"{f}_flag_zero"]
    return cols


def sample_feature_rows(panel: DataFrame) -> DataFrame:
    """Base-year rows of the sample firms with asset, ratio and winsorised features."""
    rows = ratio_rows(study_rows(panel))
    return feat.winsor_signed(feat.winsor_unit(rows))


def constant_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each flag column over the study sample; zero-variance flags are dropped."""
    rows = sample_feature_rows(load_panel(spark, data_dir, [*MEASURES, *RATIO_INPUTS, "balsheet_flag"]))
    return feat.constant_columns(rows, flag_candidates())


def _sample_rows_sql(*columns: str) -> str:
    return f"""{panel_cte([*MEASURES, *columns])}, {CHANGE_CTE}, {SAMPLE_CTE},
sr AS (SELECT p.* FROM panel p JOIN sample s ON p.comp_id = s.comp_id AND p.year = 2012)"""


_UNIT_FLAGS = ", ".join(
    f"CAST({f} > 1 AS INTEGER) AS {f}_flag_high, CAST((CASE WHEN {f} > 1 THEN 1.0 ELSE {f} END) < 0 AS INTEGER) AS {f}_flag_error"
    for f in feat.UNIT_RATIOS
)
_SIGNED_FLAGS = ", ".join(
    f"CAST({f} < -1 AS INTEGER) AS {f}_flag_low, CAST({f} > 1 AS INTEGER) AS {f}_flag_high, "
    f"CAST((CASE WHEN {f} < -1 THEN -1.0 WHEN {f} > 1 THEN 1.0 ELSE {f} END) = 0 AS INTEGER) AS {f}_flag_zero"
    for f in feat.SIGNED_RATIOS
)

CONSTANT_FLAG_COLUMNS_SQL = f"""
WITH {_sample_rows_sql(*RATIO_INPUTS, "balsheet_flag")}, {_ASSET_CTE.format(src='sr')}, {_RATIO_CTE},
fl AS (SELECT balsheet_flag, flag_asset_problem, {_UNIT_FLAGS}, {_SIGNED_FLAGS} FROM rt),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, var_samp(CAST({c} AS DOUBLE)) AS variance FROM fl" for c in flag_candidates())})
SELECT column_name, variance, coalesce(variance = 0, false) AS dropped FROM v
"""


def ceo_age_features(spark: SparkSession, data_dir: str, base: int = 2012) -> DataFrame:
    """CEO age flags, clamped and mean-imputed age and the young-CEO indicator for the sample firms."""
    rows = feat.ceo_age(study_rows(load_panel(spark, data_dir, [*MEASURES, "birth_year"]), base=base), period_value=base)
    return rows.select("comp_id", "ceo_age", "flag_low_ceo_age", "flag_high_ceo_age", "flag_miss_ceo_age", "ceo_young")


CEO_AGE_FEATURES_SQL = f"""
WITH {_sample_rows_sql("birth_year")},
a AS (SELECT comp_id, CAST(2012 - birth_year AS DOUBLE) AS age0 FROM sr),
ca AS (SELECT *, CASE WHEN age0 < 25 THEN 25.0 WHEN age0 > 75 THEN 75.0 ELSE age0 END AS ac FROM a),
m AS (SELECT avg(ac) AS mean_age FROM ca),
f AS (SELECT ca.*, coalesce(ac, mean_age) AS ceo_age FROM ca, m)
SELECT comp_id, ceo_age,
       CASE WHEN age0 < 25 THEN 1 ELSE 0 END AS flag_low_ceo_age,
       CASE WHEN age0 > 75 THEN 1 ELSE 0 END AS flag_high_ceo_age,
       CASE WHEN age0 IS NULL THEN 1 ELSE 0 END AS flag_miss_ceo_age,
       CAST(ceo_age < 40 AS INTEGER) AS ceo_young
FROM f
"""


def labor_impute(spark: SparkSession, data_dir: str, base: int = 2012) -> DataFrame:
    """Average employees with missing values set to the sample mean, and a missing flag."""
    rows = feat.labor_impute(study_rows(load_panel(spark, data_dir, [*MEASURES, "labor_avg"]), base=base))
    return rows.select("comp_id", "labor_avg_mod", "flag_miss_labor_avg")


LABOR_IMPUTE_SQL = f"""
WITH {_sample_rows_sql("labor_avg")},
m AS (SELECT avg(labor_avg) AS mean_labor FROM sr)
SELECT comp_id, coalesce(labor_avg, mean_labor) AS labor_avg_mod, CASE WHEN labor_avg IS NULL THEN 1 ELSE 0 END AS flag_miss_labor_avg
FROM sr, m
"""

FACTORS = ("ind2_cat", "gender_m", "m_region_loc", "urban_level")
_INT_FACTORS = ("ind2_cat", "urban_level")


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels of each categorical input present in the complete-case sample, with counts.

    Levels per factor are few, so ranking them in a window per factor is cheap.
    """
    rows = feat.categoricals(study_rows(load_panel(spark, data_dir, [*MEASURES, *CATEGORY_INPUTS])))
    rows = rows.where(F.col("m_region_loc").isNotNull() & F.col("foreign_management").isNotNull() & F.col("ind2").isNotNull())
    items = [
        F.struct(
            F.lit(f).alias("factor"),
            F.col(f).cast("string").alias("value"),
            (F.col(f).cast("long") if f in _INT_FACTORS else F.lit(None).cast("long")).alias("_num"),
        )
        for f in FACTORS
    ]
    long = rows.select(F.explode(F.array(*items)).alias("_f")).select("_f.*").where(F.col("value").isNotNull())
    counts = long.groupBy("factor", "value", "_num").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("factor").orderBy(F.col("_num").asc_nulls_last(), F.col("value").asc())
    return counts.select("factor", "value", F.row_number().over(w).cast("int").alias("position"), "n")


FACTOR_LEVELS_SQL = f"""
WITH {_sample_rows_sql(*CATEGORY_INPUTS)},
i AS (
  SELECT *, CASE WHEN i3 > 35 AND i3 < 55 THEN 40 ELSE i3 END AS i4
  FROM (SELECT *, CASE WHEN i2 < 26 THEN 20 ELSE i2 END AS i3
        FROM (SELECT *, CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END AS i2 FROM sr))
),
k AS (
  SELECT CAST({_IND2_CAT} AS INTEGER) AS ind2_cat,
         CASE WHEN gender IN ('female', 'male', 'mix') THEN gender END AS gender_m,
         CASE WHEN region_m IN ('Central', 'East', 'West') THEN region_m END AS m_region_loc,
         CASE WHEN urban_m IN (1, 2, 3) THEN urban_m END AS urban_level
  FROM i WHERE region_m IN ('Central', 'East', 'West') AND "foreign" IS NOT NULL AND ind2 IS NOT NULL
),
l AS (
  SELECT 'ind2_cat' AS factor, CAST(ind2_cat AS VARCHAR) AS value, ind2_cat AS num FROM k
  UNION ALL SELECT 'gender_m', gender_m, NULL FROM k
  UNION ALL SELECT 'm_region_loc', m_region_loc, NULL FROM k
  UNION ALL SELECT 'urban_level', CAST(urban_level AS VARCHAR), urban_level FROM k
),
lc AS (SELECT factor, value, num, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT factor, value, CAST(row_number() OVER (PARTITION BY factor ORDER BY num NULLS LAST, value) AS INTEGER) AS position,
       CAST(n AS BIGINT) AS n
FROM lc
"""
