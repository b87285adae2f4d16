"""Reports on the study's firms: how many each rule removes, and whether fast growers keep growing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmflow.operators import features as feat
from firmflow.operators import panel as pn
from firmflow.operators.growth import BASE_YEAR, FAST_GROWTH_THRESHOLD, MEASURES, TARGET_YEAR, adjust_sales, in_band, size_window
from firmflow.plans.feature_jobs import RATIO_INPUTS
from firmflow.plans.model_jobs import KEY_INPUTS
from firmflow.plans.panel_jobs import load_panel
from firmflow.plans.sql_parts import PANEL_CTE

RULES = ("filed_2012", "filed_2013", "complete", "in_band", "sized", *KEY_INPUTS)
FIRST_BASE, LAST_BASE = 2006, 2015


def attrition(panel: DataFrame, base: int = BASE_YEAR, target: int = TARGET_YEAR) -> DataFrame:
    """Firms left after each rule of the study, from the filers of year ``base`` to the model-ready sample.

    Each firm gets the first rule that it fails, in one aggregate per firm; the
    waterfall is made from one row of counts.
    """
    year = F.col("year")
    at_base = [c for c in panel.columns if c != "comp_id"]
    firms = panel.where(year.isin(base, target)).withColumn("sales", adjust_sales("sales")).groupBy("comp_id").agg(
        F.max(F.when(year == base, F.struct(*at_base))).alias("b"), F.max(F.when(year == target, F.struct("year", *MEASURES))).alias("t")
    ).where(F.col("b").isNotNull())
    rows = firms.select("comp_id", "b.*", "t", pn.relative_change(F.col("b.sales"), F.col("t.sales")).alias("growth"))
    rows = feat.categoricals(feat.ratios(feat.asset_features(rows))).withColumn("age", year - F.col("founded_year"))
    complete = F.lit(True)
    for m in MEASURES:
        complete &= F.col(m).isNotNull() & F.col(f"t.{m}").isNotNull()
    passes = [F.lit(True), F.col("t").isNotNull(), complete, in_band("growth"), size_window("sales"), *[F.col(c).isNotNull() for c in KEY_INPUTS]]
    failed = F.lit(len(RULES))
    for i, ok in reversed(list(enumerate(passes))):
        failed = F.when(~F.coalesce(ok, F.lit(False)), i).otherwise(failed)
    rows = rows.select(failed.alias("failed"), (F.col("growth") >= FAST_GROWTH_THRESHOLD).alias("fast"))
    left = [F.col("failed") > i for i in range(len(RULES))]
    counts = rows.agg(F.array(*map(F.count_if, left)).alias("n"), F.array(*[F.count_if(c & F.col("fast")) for c in left]).alias("fast"))
    steps = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(rule).alias("step"), F.col("n")[i].alias("n_firms"),
            (F.col("n")[max(i - 1, 0)] - F.col("n")[i]).alias("n_dropped"), (F.col("fast")[i] if i >= RULES.index("in_band") else F.lit(None).cast("bigint")).alias("n_fast"),
        )
        for i, rule in enumerate(RULES)
    ]
    return counts.select(F.inline(F.array(*steps)))


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many firms each rule of the study removes, and how many fast growers are left."""
    columns = [*MEASURES, *RATIO_INPUTS, "founded_year", "ind", "ind2", "foreign", "gender", "region_m", "urban_m"]
    return attrition(pn.finite_only(load_panel(spark, data_dir, columns)))


_NUMBER = "CASE WHEN isfinite({0}) THEN {0} END"

SAMPLE_ATTRITION_SQL = f"""
WITH {PANEL_CTE},
f AS (SELECT * REPLACE ({', '.join(f'{_NUMBER.format(c)} AS {c}' for c in (*MEASURES, 'intang_assets', 'curr_assets', 'fixed_assets', 'liq_assets', 'material_exp', '"foreign"'))}) FROM panel),
s AS (SELECT * REPLACE (CASE WHEN sales < 0 THEN 1 ELSE sales END AS sales) FROM f),
j AS (
  SELECT b.*, t.comp_id IS NOT NULL AS later, (t.sales - b.sales) / NULLIF(b.sales, 0) AS growth,
         b.sales + b.profit_loss_year + b.inc_bef_tax + t.sales + t.profit_loss_year + t.inc_bef_tax IS NOT NULL AS complete,
         b.intang_assets + b.curr_assets + b.fixed_assets + b.liq_assets IS NOT NULL AS has_liquid,
         b.material_exp / NULLIF(b.sales, 0) IS NOT NULL AS has_material, b.region_m IN ('Central', 'East', 'West') AS has_region
  FROM s b LEFT JOIN s t ON t.comp_id = b.comp_id AND t.year = 2013 WHERE b.year = 2012
),
p AS (
  SELECT growth >= CAST(0.213 AS DOUBLE) AS fast,
         [true, later, complete, coalesce(growth > -2 AND growth < 2, false), coalesce(sales BETWEEN 1000 AND 10000000, false), has_liquid,
          "foreign" IS NOT NULL, ind IS NOT NULL, founded_year IS NOT NULL, has_material, coalesce(has_region, false)] AS ok
  FROM j
),
c AS (
  SELECT i AS position, count(*) FILTER (list_bool_and(ok[:i])) AS n_firms, count(*) FILTER (list_bool_and(ok[:i]) AND fast) AS fast
  FROM p, range(1, 12) r(i) GROUP BY i
  UNION ALL SELECT i, 0, 0 FROM range(1, 12) r(i) WHERE NOT EXISTS (SELECT 1 FROM p)
)
SELECT CAST(position AS INTEGER) AS position, [{', '.join(repr(r) for r in RULES)}][position] AS step, n_firms,
       coalesce(lag(n_firms) OVER (ORDER BY position) - n_firms, 0) AS n_dropped, CASE WHEN position >= 4 THEN fast END AS n_fast
FROM c
"""


def persistence(panel: DataFrame, first: int = FIRST_BASE, last: int = LAST_BASE) -> DataFrame:
    """Per base year and growth before it: firms, and how many of them grew fast after it.

    A firm takes part with the rows of three years in a row. All base years from
    ``first`` to ``last`` appear, with zero firms where there are none.
    """
    by_year = Window.partitionBy("comp_id").orderBy("year")
    year, sales = F.col("year"), F.col("sales")
    rows = panel.select("comp_id", "year", adjust_sales("sales").alias("sales")).select(
        "*",
        F.when(F.lag("year").over(by_year) == year - 1, F.lag("sales").over(by_year)).alias("previous"),
        F.when(F.lead("year").over(by_year) == year + 1, F.lead("sales").over(by_year)).alias("next"),
    )
    rows = rows.where(year.between(first, last) & size_window("sales")).select(
        year.alias("base_year"), pn.relative_change(F.col("previous"), sales).alias("before"), pn.relative_change(sales, F.col("next")).alias("after")
    ).where(in_band("before") & in_band("after"))
    firms = rows.select("base_year", *[(F.col(c) >= FAST_GROWTH_THRESHOLD).alias(f"fast_{c}") for c in ("before", "after")], F.lit(1).alias("n"))
    cells = panel.sparkSession.range(first, last + 1).select(
        F.col("id").cast("int").alias("base_year"), F.explode(F.array(F.lit(True), F.lit(False))).alias("fast_before"), F.lit(False).alias("fast_after"), F.lit(0).alias("n")
    )
    table = firms.union(cells).groupBy("base_year", "fast_before").agg(F.sum("n").alias("n"), F.count_if("fast_after").alias("n_fast_after"))
    return table.withColumn("share_fast_after", F.try_divide("n_fast_after", "n"))


def growth_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do firms that grow fast in one year keep growing fast in the next?"""
    return persistence(pn.finite_only(load_panel(spark, data_dir, ["sales"])))


GROWTH_PERSISTENCE_SQL = f"""
WITH {PANEL_CTE},
s AS (SELECT comp_id, year, CASE WHEN sales < 0 THEN 1 ELSE sales END AS sales FROM panel WHERE isfinite(sales)),
g AS (
  SELECT b.year, (b.sales - a.sales) / NULLIF(a.sales, 0) AS before, (c.sales - b.sales) / b.sales AS after
  FROM s b JOIN s a ON a.comp_id = b.comp_id AND a.year = b.year - 1 JOIN s c ON c.comp_id = b.comp_id AND c.year = b.year + 1
  WHERE b.sales BETWEEN 1000 AND 10000000
),
k AS (SELECT year, before >= CAST(0.213 AS DOUBLE) AS fast_before, after >= CAST(0.213 AS DOUBLE) AS fast_after FROM g
      WHERE before > -2 AND before < 2 AND after > -2 AND after < 2)
SELECT CAST(y AS INTEGER) AS base_year, f AS fast_before, count(k.year) AS n, count(*) FILTER (k.fast_after) AS n_fast_after,
       count(*) FILTER (k.fast_after) / NULLIF(count(k.year), 0) AS share_fast_after
FROM range(2006, 2016) r(y) CROSS JOIN (VALUES (true), (false)) v(f) LEFT JOIN k ON k.year = y AND k.fast_before = f
GROUP BY y, f
"""
