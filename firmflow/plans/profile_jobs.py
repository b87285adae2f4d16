"""Profiling jobs on raw statements and the current panel, plus split checks of the study sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators import profile as prof
from firmflow.operators import split as sp
from firmflow.operators.growth import MEASURES, growth_sample
from firmflow.plans.panel_jobs import consecutive_pairs, load_panel
from firmflow.plans.sql_parts import CHANGE_CTE, SAMPLE_CTE, panel_cte
from firmflow.sources.firm_years import DOUBLE_COLUMNS, FIRM_YEARS_COLUMNS, NUMERIC_COLUMNS, load_firm_years

CATEGORY_COLUMNS = ("gender", "origin", "region_m", "ind2", "ind", "urban_m")
GROWTH_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _q(c: str) -> str:
    return f'"{c}"'


def _missing_sql(c: str) -> str:
    return f"{_q(c)} IS NULL OR isnan({_q(c)})" if c in DOUBLE_COLUMNS else f"{_q(c)} IS NULL"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw statements (NaN counts as missing), columns with any only."""
    return prof.null_profile(load_firm_years(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH c AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS null_count, count(*) AS total FROM firm_years" for c in FIRM_YEARS_COLUMNS)}
)
SELECT column_name, null_count, null_count / CAST(total AS DOUBLE) AS share FROM c WHERE null_count > 0
"""


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every exact value of the categorical columns in the current panel."""
    return prof.frequencies(load_panel(spark, data_dir, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


CATEGORY_FREQUENCIES_SQL = f"""
WITH {panel_cte(CATEGORY_COLUMNS)},
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value FROM panel" for c in CATEGORY_COLUMNS)})
SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY column_name, value
"""


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of every numeric panel column."""
    return prof.five_number(load_panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def _long_sql(cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({_q(c)} AS DOUBLE) AS v FROM panel" for c in cols)


FIVE_NUMBER_SUMMARY_SQL = f"""
WITH {panel_cte(NUMERIC_COLUMNS)}, l AS ({_long_sql(NUMERIC_COLUMNS)})
SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS n_missing
FROM l GROUP BY column_name
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct values, mean, seven quantiles and the five lowest/highest distinct values per numeric column."""
    return prof.describe(load_panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


DESCRIBE_COLUMNS_SQL = f"""
WITH {panel_cte(NUMERIC_COLUMNS)}, l AS ({_long_sql(NUMERIC_COLUMNS)})
SELECT column_name, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS missing, count(DISTINCT v) AS distinct,
       avg(v) AS mean,
       {', '.join(f"quantile_cont(v, {q}) AS p{int(round(q * 100)):02d}" for q in prof.DESCRIBE_PROBS)},
       coalesce(list_slice(list_sort(list_distinct(list(v) FILTER (WHERE v IS NOT NULL))), 1, 5), []::DOUBLE[]) AS lowest,
       coalesce(list_sort(list_slice(list_reverse_sort(list_distinct(list(v) FILTER (WHERE v IS NOT NULL))), 1, 5)), []::DOUBLE[]) AS highest
FROM l GROUP BY column_name
"""


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate distinct non-null values of every raw column, in one sketch pass."""
    return prof.approx_distincts(load_firm_years(spark, data_dir))


def yearly_growth_quantiles_approx(spark: SparkSession, data_dir: str, first: int = 2005, last: int = 2015) -> DataFrame:
    """Approximate percentiles of year-on-year sales growth per base year (no band, no sign adjustment)."""
    panel = load_panel(spark, data_dir, ["sales"]).where(F.col("sales").isNotNull())
    pairs = consecutive_pairs(panel, ["sales"]).where(F.col("sales") != 0)
    g = pairs.where(F.col("year").between(first, last)).select(
        F.col("year").alias("base_year"), ((F.col("sales_next") - F.col("sales")) / F.col("sales")).alias("growth")
    )
    return prof.approx_quantiles(g, ["base_year"], "growth", GROWTH_PROBS)


def standardise_columns(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """z-scores of every double statement column over the year's current rows (sample sd).

    Column statistics are one small table (one row per column), joined back
    to the long rows as a broadcast: its size is bounded by the schema.
    """
    rows = load_panel(spark, data_dir, DOUBLE_COLUMNS).where(F.col("year") == year)
    long = prof.to_long(rows, DOUBLE_COLUMNS, keep=["comp_id"])
    stats = long.groupBy("column_name").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    joined = long.join(F.broadcast(stats), "column_name")
    z = F.when((F.col("_s") > 0) & F.col("value").isNotNull(), (F.col("value") - F.col("_m")) / F.col("_s"))
    return joined.select("comp_id", "column_name", z.alias("z"))


STANDARDISE_COLUMNS_SQL = f"""
WITH {panel_cte(DOUBLE_COLUMNS)},
l AS ({' UNION ALL '.join(f"SELECT comp_id, '{c}' AS column_name, {_q(c)} AS v FROM panel WHERE year = 2012" for c in DOUBLE_COLUMNS)}),
s AS (SELECT column_name, avg(v) AS m, stddev_samp(v) AS sd FROM l GROUP BY column_name)
SELECT l.comp_id, l.column_name, CASE WHEN s.sd > 0 AND l.v IS NOT NULL THEN (l.v - s.m) / s.sd END AS z
FROM l JOIN s ON l.column_name = s.column_name
"""


def sample_with_split(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Study sample firms with ``split`` and ``fold`` (null on the holdout)."""
    return sp.with_split_and_folds(growth_sample(load_panel(spark, data_dir, MEASURES)), seed=seed)


def train_holdout_split(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Side of every study firm, 80 % train and 20 % holdout, fixed by comp_id and seed."""
    return sp.with_split(growth_sample(load_panel(spark, data_dir, MEASURES)), seed=seed).select("comp_id", "split")


_SPLIT_SQL = """CASE WHEN CAST(('0x' || substr(md5('split:13505:' || CAST(comp_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'holdout' ELSE 'train' END"""
_FOLD_SQL = """CAST(floor(CAST(('0x' || substr(md5('fold:13505:' || CAST(comp_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 * 5) + 1 AS INTEGER)"""

TRAIN_HOLDOUT_SPLIT_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {SAMPLE_CTE}
SELECT comp_id, {_SPLIT_SQL} AS split FROM sample
"""


def assign_folds(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Fold 1..5 of every training firm, fixed by comp_id and seed."""
    s = sample_with_split(spark, data_dir, seed)
    return s.where(F.col("split") == "train").select("comp_id", "fold")


ASSIGN_FOLDS_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {SAMPLE_CTE}
SELECT comp_id, {_FOLD_SQL} AS fold FROM sample WHERE {_SPLIT_SQL} = 'train'
"""


def split_label_balance(spark: SparkSession, data_dir: str, seed: int = sp.SEED) -> DataFrame:
    """Firms and fast-growth share of train, holdout and each fold."""
    s = sample_with_split(spark, data_dir, seed)
    part = F.explode(
        F.array(F.col("split"), F.when(F.col("fold").isNotNull(), F.concat(F.lit("fold"), F.col("fold").cast("string"))))
    )
    long = s.select(part.alias("part"), "fast_growth").where(F.col("part").isNotNull())
    return long.groupBy("part").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("fast_growth").cast("bigint").alias("n_fast"),
        F.avg(F.col("fast_growth").cast("double")).alias("share_fast"),
    )


SPLIT_LABEL_BALANCE_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {SAMPLE_CTE},
s AS (SELECT fast_growth, {_SPLIT_SQL} AS split, {_FOLD_SQL} AS fold FROM sample),
p AS (
  SELECT split AS part, fast_growth FROM s
  UNION ALL SELECT 'fold' || CAST(fold AS VARCHAR), fast_growth FROM s WHERE split = 'train'
)
SELECT part, count(*) AS n, CAST(sum(fast_growth) AS BIGINT) AS n_fast, avg(CAST(fast_growth AS DOUBLE)) AS share_fast FROM p GROUP BY part
"""
