"""Jobs on base-to-target growth: the study sample, growth profiles, labels and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators import features as feat
from firmflow.operators import profile as prof
from firmflow.operators.growth import (
    FAST_GROWTH_THRESHOLD,
    MEASURES,
    SIZE_HI,
    SIZE_LO,
    adjust_sales,
    change_rows,
    growth_long,
    growth_sample,
    in_band,
    size_window,
)
from firmflow.operators.ranks import count_values, quantile, running_totals
from firmflow.plans.panel_jobs import consecutive_pairs, load_panel
from firmflow.plans.sql_parts import CHANGE_CTE, GROWTH_LONG_CTE, SAMPLE_CTE, panel_cte
from firmflow.sources.store import write_table


def build_growth_sample(spark: SparkSession, data_dir: str, base: int = 2012, target: int = 2013) -> DataFrame:
    """One row per firm of the base year: base sales, three growth values and the fast-growth label; written."""
    sample = growth_sample(load_panel(spark, data_dir, MEASURES), base, target)
    return write_table(sample, "growth_sample")


BUILD_GROWTH_SAMPLE_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {SAMPLE_CTE}
SELECT * FROM sample
"""


def growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of 2012-2013 growth per measure, over all values and inside the +-2 band."""
    g = growth_long(change_rows(load_panel(spark, data_dir, MEASURES)))
    both = g.select("measure", F.lit(False).alias("banded"), "growth").unionByName(
        g.where(in_band("growth")).select("measure", F.lit(True).alias("banded"), "growth")
    )
    return prof.distribution(both, ["measure", "banded"], "growth")


GROWTH_PROFILE_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {GROWTH_LONG_CTE},
b AS (
  SELECT measure, false AS banded, growth FROM g WHERE growth IS NOT NULL
  UNION ALL
  SELECT measure, true, growth FROM g WHERE growth > -2 AND growth < 2
)
SELECT measure, banded, count(*) AS n, avg(growth) AS mean,
       quantile_cont(growth, 0.25) AS q1, quantile_cont(growth, 0.5) AS median, quantile_cont(growth, 0.75) AS q3,
       min(growth) AS min, max(growth) AS max, stddev_samp(growth) AS sd
FROM b GROUP BY measure, banded
"""


def growth_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms whose growth is positive, not positive or unknown, per measure."""
    g = growth_long(change_rows(load_panel(spark, data_dir, MEASURES)))
    return g.groupBy("measure", (F.col("growth") > 0).alias("is_positive")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


GROWTH_SIGN_COUNTS_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {GROWTH_LONG_CTE}
SELECT measure, growth > 0 AS is_positive, count(*) AS n FROM g GROUP BY measure, growth > 0
"""


def growth_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """100 equal-width bins of banded growth per measure, empty bins included."""
    g = growth_long(change_rows(load_panel(spark, data_dir, MEASURES))).where(in_band("growth"))
    return prof.equal_width_histogram(g, ["measure"], "growth", bins)


GROWTH_HISTOGRAM_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {GROWTH_LONG_CTE},
b AS (SELECT measure, growth FROM g WHERE growth > -2 AND growth < 2),
rg AS (SELECT measure, min(growth) AS lo, max(growth) AS hi, (max(growth) - min(growth)) / 100.0 AS w FROM b GROUP BY measure),
bins AS (
  SELECT rg.measure, rg.lo, rg.w, k.bin FROM rg, (SELECT CAST(range AS INTEGER) AS bin FROM range(100)) k WHERE rg.hi > rg.lo
  UNION ALL
  SELECT measure, lo, w, 0 FROM rg WHERE hi = lo
),
cnt AS (
  SELECT b.measure,
         CASE WHEN rg.hi = rg.lo THEN 0 WHEN b.growth = rg.hi THEN 99
              ELSE least(CAST(floor((b.growth - rg.lo) / rg.w) AS INTEGER), 99) END AS bin,
         count(*) AS n
  FROM b JOIN rg ON b.measure = rg.measure GROUP BY ALL
)
SELECT bins.measure, bins.bin, bins.lo + bins.bin * bins.w AS bin_lo, bins.lo + bins.bin * bins.w + bins.w AS bin_hi,
       coalesce(cnt.n, 0) AS n
FROM bins LEFT JOIN cnt ON bins.measure = cnt.measure AND bins.bin = cnt.bin
"""


def growth_label_quantile(spark: SparkSession, data_dir: str, q: float = 0.75) -> DataFrame:
    """Fast-growth label at the upper quartile of banded sales growth instead of a fixed threshold.

    The quantile is one aggregate row, broadcast to the sample rows.
    """
    ch = change_rows(load_panel(spark, data_dir, MEASURES)).where(in_band("sales_y_on_y"))
    counted = count_values(ch, [], "sales_y_on_y", {"n": F.count(F.lit(1))})
    thr = running_totals(counted, [], ["n"]).agg(quantile(q).alias("threshold"))
    kept = ch.where(size_window("sales_base", SIZE_LO, SIZE_HI)).crossJoin(F.broadcast(thr))
    return kept.select(
        "comp_id",
        "sales_y_on_y",
        "threshold",
        (F.col("sales_y_on_y") >= F.col("threshold")).cast("int").alias("fast_growth"),
    )


GROWTH_LABEL_QUANTILE_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE},
band AS (SELECT * FROM c WHERE sales_y_on_y > -2 AND sales_y_on_y < 2),
t AS (SELECT quantile_cont(sales_y_on_y, 0.75) AS threshold FROM band)
SELECT comp_id, sales_y_on_y, threshold, CASE WHEN sales_y_on_y >= threshold THEN 1 ELSE 0 END AS fast_growth
FROM band, t WHERE sales_base > 0 AND sales_base >= 1000 AND sales_base <= 10000000
"""


def multi_growth_labels(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Older variant: labels at 15 % growth of sales, profit and pre-tax income (no sign adjustment)."""
    ch = change_rows(load_panel(spark, data_dir, MEASURES), adjust=False)
    for m in MEASURES:
        ch = ch.where(F.col(f"{m}_y_on_y").isNotNull())
    names = {"sales": "sales", "profit_loss_year": "profit", "inc_bef_tax": "inc"}
    return ch.select(
        "comp_id",
        *[F.col(f"{m}_y_on_y").alias(f"{names[m]}_growth") for m in MEASURES],
        *[(F.col(f"{m}_y_on_y") >= threshold).cast("int").alias(f"fast_{names[m]}") for m in MEASURES],
    )


MULTI_GROWTH_LABELS_SQL = f"""
WITH {panel_cte(MEASURES)},
r AS (
  SELECT comp_id, year, sales, profit_loss_year, inc_bef_tax FROM panel
  WHERE year IN (2012, 2013) AND sales IS NOT NULL AND profit_loss_year IS NOT NULL AND inc_bef_tax IS NOT NULL
),
c AS (
  SELECT b.comp_id,
         (t.sales - b.sales) / NULLIF(b.sales, 0) AS sales_growth,
         (t.profit_loss_year - b.profit_loss_year) / NULLIF(b.profit_loss_year, 0) AS profit_growth,
         (t.inc_bef_tax - b.inc_bef_tax) / NULLIF(b.inc_bef_tax, 0) AS inc_growth
  FROM r b JOIN r t ON t.comp_id = b.comp_id AND b.year = 2012 AND t.year = 2013
)
SELECT comp_id, sales_growth, profit_growth, inc_growth,
       CASE WHEN sales_growth >= 0.15 THEN 1 ELSE 0 END AS fast_sales,
       CASE WHEN profit_growth >= 0.15 THEN 1 ELSE 0 END AS fast_profit,
       CASE WHEN inc_growth >= 0.15 THEN 1 ELSE 0 END AS fast_inc
FROM c WHERE sales_growth IS NOT NULL AND profit_growth IS NOT NULL AND inc_growth IS NOT NULL
"""


def yearly_fast_growth_rates(spark: SparkSession, data_dir: str, first: int = 2005, last: int = 2015) -> DataFrame:
    """Share of fast-growing firms for each consecutive year pair, with the sample rules per pair.

    All pairs come from one window over each firm's years (next row = next
    year), not from one job per year.
    """
    panel = load_panel(spark, data_dir, MEASURES).withColumn("sales", adjust_sales("sales"))
    for m in MEASURES:
        panel = panel.where(F.col(m).isNotNull())
    pairs = consecutive_pairs(panel, ["sales"])
    g = pairs.withColumn("growth", F.try_divide(F.col("sales_next") - F.col("sales"), F.col("sales")))
    kept = g.where(in_band("growth")).where(size_window("sales", SIZE_LO, SIZE_HI))
    counts = kept.groupBy(F.col("year").alias("base_year")).agg(
        F.count(F.lit(1)).alias("n_firms"),
        F.sum((F.col("growth") >= FAST_GROWTH_THRESHOLD).cast("int")).alias("n_fast"),
    )
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("base_year"))
    out = years.join(F.broadcast(counts), "base_year", "left")
    return out.select(
        "base_year",
        F.coalesce(F.col("n_firms"), F.lit(0)).cast("bigint").alias("n_firms"),
        F.coalesce(F.col("n_fast"), F.lit(0)).cast("bigint").alias("n_fast"),
        F.try_divide(F.col("n_fast").cast("double"), F.col("n_firms")).alias("share_fast"),
    )


YEARLY_FAST_GROWTH_RATES_SQL = f"""
WITH {panel_cte(MEASURES)},
r AS (
  SELECT comp_id, year, CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS sales FROM panel
  WHERE sales IS NOT NULL AND profit_loss_year IS NOT NULL AND inc_bef_tax IS NOT NULL
),
c AS (
  SELECT b.year AS base_year, b.sales AS sb, (t.sales - b.sales) / NULLIF(b.sales, 0) AS g
  FROM r b JOIN r t ON t.comp_id = b.comp_id AND t.year = b.year + 1
),
k AS (
  SELECT base_year, count(*) AS n_firms, sum(CASE WHEN g >= CAST(0.213 AS DOUBLE) THEN 1 ELSE 0 END) AS n_fast
  FROM c WHERE g > -2 AND g < 2 AND sb > 0 AND sb >= 1000 AND sb <= 10000000 GROUP BY base_year
),
y AS (SELECT CAST(range AS INTEGER) AS base_year FROM range(2005, 2016))
SELECT y.base_year, CAST(coalesce(k.n_firms, 0) AS BIGINT) AS n_firms, CAST(coalesce(k.n_fast, 0) AS BIGINT) AS n_fast,
       CAST(k.n_fast AS DOUBLE) / k.n_firms AS share_fast
FROM y LEFT JOIN k ON y.base_year = k.base_year
"""


def industry_growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms, mean and median growth and fast-growth share of the sample per collapsed industry."""
    sample = growth_sample(load_panel(spark, data_dir, [*MEASURES, "ind2"]), carry=["ind2"])
    s = sample.withColumn("ind2_cat", feat.collapse_industry("ind2"))
    counted = count_values(s, ["ind2_cat"], "sales_y_on_y", {"n": F.count(F.lit(1)), "n_fast": F.sum("fast_growth")})
    n = F.sum("n")
    return running_totals(counted, ["ind2_cat"], ["n"]).groupBy("ind2_cat").agg(
        n.cast("bigint").alias("n"),
        (F.sum(F.col("value") * F.col("n")) / n).alias("mean_growth"),
        quantile(0.5).alias("median_growth"),
        (F.sum("n_fast") / n).alias("share_fast"),
    )


INDUSTRY_GROWTH_PROFILE_SQL = f"""
WITH {panel_cte([*MEASURES, "ind2"])}, {CHANGE_CTE}, {SAMPLE_CTE},
s AS (
  SELECT sample.*, p.ind2 FROM sample JOIN panel p ON p.comp_id = sample.comp_id AND p.year = 2012
),
k AS (
  SELECT *, coalesce(
    CASE WHEN i4 = 31 THEN 30 ELSE i4 END, 99) AS ind2_cat
  FROM (SELECT *, CASE WHEN i3 > 35 AND i3 < 55 THEN 40 ELSE i3 END AS i4
        FROM (SELECT *, CASE WHEN i2 < 26 THEN 20 ELSE i2 END AS i3
              FROM (SELECT *, CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END AS i2 FROM s)))
)
SELECT ind2_cat, count(*) AS n, avg(sales_y_on_y) AS mean_growth, quantile_cont(sales_y_on_y, 0.5) AS median_growth,
       avg(CAST(fast_growth AS DOUBLE)) AS share_fast
FROM k GROUP BY ind2_cat
"""


def binned_mean_outcome(spark: SparkSession, data_dir: str, width: float = 0.5) -> DataFrame:
    """Share of fast-growing firms along bins of log size in millions."""
    sample = growth_sample(load_panel(spark, data_dir, MEASURES))
    x = sample.withColumn("x", F.ln(F.col("sales") / F.lit(1_000_000.0)))
    return prof.binned_mean(x, "x", "fast_growth", width)


BINNED_MEAN_OUTCOME_SQL = f"""
WITH {panel_cte(MEASURES)}, {CHANGE_CTE}, {SAMPLE_CTE},
x AS (SELECT ln(sales / 1000000.0) AS x, fast_growth FROM sample)
SELECT 0.5 * floor(x / 0.5) AS bin_lo, count(*) AS n, avg(x) AS mean_x, avg(CAST(fast_growth AS DOUBLE)) AS mean_fast
FROM x GROUP BY 0.5 * floor(x / 0.5)
"""
