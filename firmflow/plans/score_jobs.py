"""Jobs that evaluate the stored out-of-fold and holdout scores of the fast-growth models.

Input is the ``model_scores`` table (comp_id, model, fold, lambda, mtry,
min_node_size, y, p). A group is one model, tuning point and fold; the null
fold is the holdout. Repeated rows count each time. Costs default to FP = 1,
FN = 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators import evaluate as ev
from firmflow.sources.firm_years import load_table
from firmflow.sources.store import write_table

FP_COST = 1.0
FN_COST = 5.0
G = 'model, "lambda", mtry, min_node_size, fold'
T = 'model, "lambda", mtry, min_node_size'


def _on(keys: str, a: str, b: str) -> str:
    return " AND ".join(f'{a}.{k.strip()} IS NOT DISTINCT FROM {b}.{k.strip()}' for k in keys.split(","))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scores, only the columns the evaluation reads."""
    return load_table(spark, data_dir, "model_scores").select(*ev.GROUP_KEYS, "y", "p")


def prob_rmse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, mean score and mean label per model, tuning point and fold (holdout included)."""
    return ev.group_stats(load_scores(spark, data_dir))


PROB_RMSE_BY_FOLD_SQL = f"""
SELECT {G}, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg(p) AS mean_p, avg(CAST(y AS DOUBLE)) AS mean_y
FROM model_scores GROUP BY {G}
"""


def accuracy_kappa_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and Cohen's kappa of the 0.5 classification per group."""
    return ev.accuracy_kappa(load_scores(spark, data_dir))


ACCURACY_KAPPA_BY_FOLD_SQL = f"""
WITH c AS (
  SELECT {G}, CAST(count(*) AS DOUBLE) AS n,
         sum(CASE WHEN p >= 0.5 AND y = 1 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN p >= 0.5 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN p < 0.5 AND y = 0 THEN 1 ELSE 0 END) AS tn, sum(CASE WHEN p < 0.5 AND y = 1 THEN 1 ELSE 0 END) AS fn
  FROM model_scores GROUP BY {G}
),
k AS (
  SELECT *, (tp + tn) / n AS acc, ((tp + fn) / n) * ((tp + fp) / n) + ((tn + fp) / n) * ((tn + fn) / n) AS pe FROM c
)
SELECT {G}, CAST(n AS BIGINT) AS n, acc AS accuracy, CASE WHEN pe <> 1 THEN (acc - pe) / (1 - pe) END AS kappa FROM k
"""

# ROC table restated with whole-group windows over the distinct scores.
_ROC_CTE = f"""d AS (
  SELECT {G}, p, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg
  FROM model_scores GROUP BY {G}, p
),
cu AS (
  SELECT *, sum(pos) OVER (PARTITION BY {G} ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY {G} ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY {G}) AS np, sum(neg) OVER (PARTITION BY {G}) AS nn,
         lag(p) OVER (PARTITION BY {G} ORDER BY p) AS prev
  FROM d
),
roc0 AS (
  SELECT {G}, CASE WHEN prev IS NULL THEN CAST('-infinity' AS DOUBLE) ELSE (prev + p) / 2 END AS threshold,
         tp, fp, nn - fp AS tn, np - tp AS fn FROM cu
  UNION ALL
  SELECT {G}, CAST('infinity' AS DOUBLE), 0, 0, nn, np FROM cu WHERE prev IS NULL
),
roc AS (
  SELECT {G}, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
         CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) END AS specificity
  FROM roc0
)"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, sensitivity and specificity at every distinct score cut, per group."""
    return ev.roc_points(load_scores(spark, data_dir))


ROC_POINTS_SQL = f"WITH {_ROC_CTE} SELECT * FROM roc"


def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC (ties count half) per group, never flipped."""
    return ev.auc(load_scores(spark, data_dir))


# Mann-Whitney form with average ranks: an independent route to the same AUC.
AUC_BY_FOLD_SQL = f"""
WITH r AS (
  SELECT {G}, y, rank() OVER (PARTITION BY {G} ORDER BY p) + (count(*) OVER (PARTITION BY {G}, p) - 1) / 2.0 AS ar
  FROM model_scores
),
a AS (
  SELECT {G}, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS n_pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS n_neg,
         sum(CASE WHEN y = 1 THEN ar ELSE 0 END) AS rs
  FROM r GROUP BY {G}
)
SELECT {G}, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc
FROM a
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn, tpr, fpr at thresholds 0.05, 0.10, ..., 0.75 per group."""
    return ev.threshold_sweep(load_scores(spark, data_dir), ev.fixed_thresholds())


THRESHOLD_SWEEP_SQL = f"""
WITH t AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(5, 80, 5) r(k)),
c AS (
  SELECT {G}, t.threshold,
         CAST(sum(CASE WHEN p >= t.threshold AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN p >= t.threshold AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN p < t.threshold AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(sum(CASE WHEN p < t.threshold AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM model_scores, t GROUP BY {G}, t.threshold
)
SELECT *, CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS tpr,
          CASE WHEN fp + tn > 0 THEN CAST(fp AS DOUBLE) / (fp + tn) END AS fpr
FROM c
"""


def confusion_table(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Two-by-two confusion counts and shares at the threshold, per group, empty cells included."""
    return ev.confusion(load_scores(spark, data_dir), threshold)


CONFUSION_TABLE_SQL = f"""
WITH gr AS (SELECT {G}, count(*) AS total FROM model_scores GROUP BY {G}),
cells AS (SELECT * FROM (VALUES (1, 1), (1, 0), (0, 0), (0, 1)) v(predicted, actual)),
c AS (
  SELECT {G}, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS predicted, y AS actual, count(*) AS n
  FROM model_scores GROUP BY ALL
)
SELECT gr.model, gr."lambda", gr.mtry, gr.min_node_size, gr.fold, cells.predicted, cells.actual,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / CAST(gr.total AS DOUBLE) AS share
FROM gr CROSS JOIN cells LEFT JOIN c ON {_on(G, 'gr', 'c')} AND c.predicted = cells.predicted AND c.actual = cells.actual
"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, sensitivity and specificity at the 0.5 cut and at the group's mean score."""
    return ev.class_metrics(load_scores(spark, data_dir))


CLASS_METRICS_SQL = f"""
WITH m AS (SELECT {G}, avg(p) AS mp FROM model_scores GROUP BY {G}),
cuts AS (
  SELECT {G}, 'half' AS cut, 0.5::DOUBLE AS threshold FROM m
  UNION ALL SELECT {G}, 'mean_p', mp FROM m
),
c AS (
  SELECT k.model, k."lambda", k.mtry, k.min_node_size, k.fold, k.cut, k.threshold,
         sum(CASE WHEN s.p >= k.threshold AND s.y = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN s.p >= k.threshold AND s.y = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN s.p < k.threshold AND s.y = 0 THEN 1 ELSE 0 END) AS tn,
         sum(CASE WHEN s.p < k.threshold AND s.y = 1 THEN 1 ELSE 0 END) AS fn
  FROM cuts k JOIN model_scores s ON {_on(G, 'k', 's')} GROUP BY ALL
)
SELECT {G}, cut, threshold, CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) END AS specificity
FROM c
"""


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score and mean label in ten equal probability bins per group, empty bins kept."""
    return ev.calibration(load_scores(spark, data_dir), bins)


CALIBRATION_BINS_SQL = f"""
WITH gr AS (SELECT DISTINCT {G} FROM model_scores),
b AS (SELECT CAST(k AS INTEGER) AS bin FROM range(1, 11) r(k)),
s AS (
  SELECT {G}, p, y, CAST(greatest(1, least(10, ceil(p * 10))) AS INTEGER) AS b0 FROM model_scores
),
s2 AS (
  SELECT *, CASE WHEN b0 > 1 AND p <= CAST(b0 - 1 AS DOUBLE) / 10 THEN b0 - 1
                 WHEN b0 < 10 AND p > CAST(b0 AS DOUBLE) / 10 THEN b0 + 1 ELSE b0 END AS bin
  FROM s
),
c AS (SELECT {G}, bin, count(*) AS n, avg(p) AS mean_p, avg(CAST(y AS DOUBLE)) AS mean_y FROM s2 GROUP BY ALL)
SELECT gr.model, gr."lambda", gr.mtry, gr.min_node_size, gr.fold, b.bin,
       CAST(b.bin - 1 AS DOUBLE) / 10 AS bin_lo, CAST(b.bin AS DOUBLE) / 10 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, c.mean_p, c.mean_y
FROM gr CROSS JOIN b LEFT JOIN c ON {_on(G, 'gr', 'c')} AND c.bin = b.bin
"""


def expected_loss_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Expected loss (FP fp + FN fn) / n of every group at one threshold."""
    return ev.expected_loss_at(load_scores(spark, data_dir), threshold, FP_COST, FN_COST)


EXPECTED_LOSS_AT_THRESHOLD_SQL = f"""
WITH c AS (
  SELECT {G}, count(*) AS n, sum(CASE WHEN p >= 0.5 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN p < 0.5 AND y = 1 THEN 1 ELSE 0 END) AS fn
  FROM model_scores GROUP BY {G}
)
SELECT {G}, CAST(n AS BIGINT) AS n, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, (1.0 * fp + 5.0 * fn) / n AS expected_loss FROM c
"""


def best_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-weighted optimal threshold per fold group with its sensitivity, specificity and loss."""
    return ev.best_cost_threshold(load_scores(spark, data_dir), FP_COST, FN_COST)


def _prev_over(table: str) -> str:
    return f"""pv AS (
  SELECT {T}, avg(CAST(y AS DOUBLE)) AS prev, CAST(sum(y) AS HUGEINT) AS ones, CAST(sum(1 - y) AS HUGEINT) AS zeros
  FROM {table} WHERE fold IS NOT NULL GROUP BY {T}
)"""


_PREV_CTE = _prev_over("model_scores")

# Sensitivity + (1 - prev) / (5 prev) specificity over the common denominator, in whole numbers, so ties are exact.
_BEST_COST_CTE = f"""bc AS (
  SELECT roc.*, (tp + fp + tn + fn) AS n,
         5 * pv.ones * tp * (tn + fp) + pv.zeros * tn * (tp + fn) AS crit
  FROM roc JOIN pv ON {_on(T, 'roc', 'pv')}
  WHERE roc.fold IS NOT NULL AND tp + fn > 0 AND tn + fp > 0
  QUALIFY row_number() OVER (PARTITION BY roc.model, roc."lambda", roc.mtry, roc.min_node_size, roc.fold ORDER BY crit DESC, threshold ASC) = 1
)"""

BEST_COST_THRESHOLD_SQL = f"""
WITH {_ROC_CTE}, {_PREV_CTE}, {_BEST_COST_CTE}
SELECT {G}, threshold, sensitivity, specificity, fp, fn, CAST(n AS BIGINT) AS n, (1.0 * fp + 5.0 * fn) / n AS expected_loss FROM bc
"""


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold maximising sensitivity + specificity per group with both classes."""
    return ev.youden_threshold(load_scores(spark, data_dir))


YOUDEN_THRESHOLD_SQL = f"""
WITH {_ROC_CTE},
b AS (
  SELECT *, CAST(tp AS HUGEINT) * (tn + fp) + CAST(tn AS HUGEINT) * (tp + fn) AS crit FROM roc WHERE tp + fn > 0 AND tn + fp > 0
  QUALIFY row_number() OVER (PARTITION BY {G} ORDER BY crit DESC, threshold ASC) = 1
)
SELECT {G}, threshold, sensitivity, specificity, sensitivity + specificity - 1 AS youden FROM b
"""


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss at every ROC threshold per group, marking the smallest loss-minimising one."""
    return ev.loss_curve(load_scores(spark, data_dir), FP_COST, FN_COST)


LOSS_CURVE_SQL = f"""
WITH {_ROC_CTE},
l AS (SELECT {G}, threshold, fp, fn, (1.0 * fp + 5.0 * fn) / (tp + fp + tn + fn) AS expected_loss FROM roc)
SELECT *, row_number() OVER (PARTITION BY {G} ORDER BY expected_loss, threshold) = 1 AS is_min FROM l
"""

# Fold RMSE and AUC per tuning point; the tuning point of lowest mean RMSE per model.
_CV_CTE = f"""fr AS (
  SELECT {G}, sqrt(avg((p - y) * (p - y))) AS rmse FROM model_scores WHERE fold IS NOT NULL GROUP BY {G}
),
rk AS (
  SELECT {G}, y, rank() OVER (PARTITION BY {G} ORDER BY p) + (count(*) OVER (PARTITION BY {G}, p) - 1) / 2.0 AS ar
  FROM model_scores WHERE fold IS NOT NULL
),
fa AS (
  SELECT {G}, CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN ar ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS auc
  FROM rk GROUP BY {G}
),
cv AS (
  SELECT fr.model, fr."lambda", fr.mtry, fr.min_node_size, CAST(count(DISTINCT fr.fold) AS BIGINT) AS n_folds,
         avg(fr.rmse) AS cv_rmse, avg(fa.auc) AS cv_auc
  FROM fr JOIN fa ON {_on(G, 'fr', 'fa')}
  GROUP BY fr.model, fr."lambda", fr.mtry, fr.min_node_size
),
bt AS (
  SELECT * FROM cv
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY cv_rmse, "lambda" NULLS FIRST, mtry NULLS FIRST, min_node_size NULLS FIRST) = 1
)"""


def model_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated RMSE, AUC and prevalence per model and tuning point."""
    return ev.fold_summary(load_scores(spark, data_dir)).select(*ev.TUNING_KEYS, "n_folds", "cv_rmse", "cv_auc", "prevalence")


MODEL_CV_SUMMARY_SQL = f"""
WITH {_CV_CTE}, {_PREV_CTE}
SELECT cv.model, cv."lambda", cv.mtry, cv.min_node_size, n_folds, cv_rmse, cv_auc, pv.prev AS prevalence
FROM cv JOIN pv ON {_on(T, 'cv', 'pv')}
"""


def best_tuning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's tuning point of lowest cross-validated RMSE."""
    return ev.best_tuning(ev.fold_rmse(load_scores(spark, data_dir)))


BEST_TUNING_POINT_SQL = f"""
WITH {_CV_CTE}
SELECT model, "lambda", mtry, min_node_size, cv_rmse FROM bt
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final comparison per model at its best tuning point; written as a report table."""
    report = ev.model_comparison(load_scores(spark, data_dir), FP_COST, FN_COST)
    return write_table(report.coalesce(1), "model_comparison")


_BEST_ROWS_CTE = f"""ms AS (
  SELECT s.* FROM model_scores s JOIN bt ON {_on(T, 's', 'bt')}
)"""

_BEST_FOLD_THRESHOLDS = f"""bf AS (
  SELECT model, avg(threshold) AS cv_threshold, avg((1.0 * fp + 5.0 * fn) / n) AS cv_expected_loss
  FROM bc GROUP BY model
)"""


def _roc_over(table: str) -> str:
    return _ROC_CTE.replace("FROM model_scores", f"FROM {table}")


MODEL_COMPARISON_SQL = f"""
WITH {_CV_CTE}, {_BEST_ROWS_CTE}, {_roc_over('ms')},
{_prev_over('ms')},
{_BEST_COST_CTE}, {_BEST_FOLD_THRESHOLDS},
hr AS (SELECT model, sqrt(avg((p - y) * (p - y))) AS holdout_rmse FROM ms WHERE fold IS NULL GROUP BY model),
hk AS (
  SELECT model, y, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2.0 AS ar
  FROM ms WHERE fold IS NULL
),
ha AS (
  SELECT model, CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN ar ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (CAST(sum(y) AS DOUBLE) * sum(1 - y)) END AS holdout_auc
  FROM hk GROUP BY model
)
SELECT bt.model, bt.cv_rmse, bt.cv_auc, bf.cv_threshold, bf.cv_expected_loss, hr.holdout_rmse, ha.holdout_auc
FROM bt LEFT JOIN bf ON bt.model = bf.model LEFT JOIN hr ON bt.model = hr.model LEFT JOIN ha ON bt.model = ha.model
"""


def holdout_loss_at_cv_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts and expected loss at each model's mean CV cost threshold; written as a report."""
    report = ev.holdout_at_cv_threshold(load_scores(spark, data_dir), FP_COST, FN_COST)
    return write_table(report.coalesce(1), "holdout_loss")


_HOLDOUT_COUNTS = """hc AS (
  SELECT ms.model, bf.cv_threshold AS threshold,
         CAST(sum(CASE WHEN p >= bf.cv_threshold AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN p >= bf.cv_threshold AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN p < bf.cv_threshold AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(sum(CASE WHEN p < bf.cv_threshold AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         count(*) AS n
  FROM ms JOIN bf ON ms.model = bf.model WHERE ms.fold IS NULL GROUP BY ms.model, bf.cv_threshold
)"""

HOLDOUT_LOSS_AT_CV_THRESHOLD_SQL = f"""
WITH {_CV_CTE}, {_BEST_ROWS_CTE}, {_roc_over('ms')},
{_prev_over('ms')},
{_BEST_COST_CTE}, {_BEST_FOLD_THRESHOLDS}, {_HOLDOUT_COUNTS}
SELECT model, threshold, tp, fp, tn, fn, CAST(n AS BIGINT) AS n, (1.0 * fp + 5.0 * fn) / n AS expected_loss FROM hc
"""


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC point of each model's holdout scores at its cross-validated cost threshold."""
    h = ev.holdout_at_cv_threshold(load_scores(spark, data_dir), FP_COST, FN_COST)
    sens = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    spec = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    return h.select("model", "threshold", sens.alias("sensitivity"), spec.alias("specificity"), (F.lit(1.0) - spec).alias("fpr"))


OPERATING_POINT_SQL = f"""
WITH {_CV_CTE}, {_BEST_ROWS_CTE}, {_roc_over('ms')},
{_prev_over('ms')},
{_BEST_COST_CTE}, {_BEST_FOLD_THRESHOLDS}, {_HOLDOUT_COUNTS},
o AS (
  SELECT model, threshold, CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) END AS specificity
  FROM hc
)
SELECT model, threshold, sensitivity, specificity, 1 - specificity AS fpr FROM o
"""


def theoretical_threshold_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per group at the cost-implied threshold FP / (FP + FN) (1/6 for FP = 1, FN = 5).

    The benchmark against which the cross-validated cost thresholds are read.
    """
    t = FP_COST / (FP_COST + FN_COST)
    loss = ev.expected_loss_at(load_scores(spark, data_dir), t, FP_COST, FN_COST)
    return loss.select(*ev.GROUP_KEYS, F.lit(t).alias("threshold"), "n", "fp", "fn", "expected_loss")


THEORETICAL_THRESHOLD_LOSS_SQL = f"""
WITH c AS (
  SELECT {G}, count(*) AS n, sum(CASE WHEN p >= 1.0 / 6 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN p < 1.0 / 6 AND y = 1 THEN 1 ELSE 0 END) AS fn
  FROM model_scores GROUP BY {G}
)
SELECT {G}, 1.0 / 6 AS threshold, CAST(n AS BIGINT) AS n, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       (1.0 * fp + 5.0 * fn) / n AS expected_loss
FROM c
"""


def pooled_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model and fold over all tuning points' scores pooled, beside the number of tuning points."""
    folds = load_scores(spark, data_dir).where(F.col("fold").isNotNull())
    a = ev.auc(folds, ["model", "fold"])
    points = folds.groupBy("model", "fold").agg(
        F.countDistinct(F.struct("lambda", "mtry", "min_node_size")).cast("bigint").alias("n_points")
    )
    return a.join(points, ["model", "fold"]).select("model", "fold", "n_points", "n_pos", "n_neg", "auc")


POOLED_FOLD_AUC_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE fold IS NOT NULL),
r AS (
  SELECT model, fold, y, rank() OVER (PARTITION BY model, fold ORDER BY p) + (count(*) OVER (PARTITION BY model, fold, p) - 1) / 2.0 AS ar
  FROM s
),
a AS (
  SELECT model, fold, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS n_pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS n_neg,
         sum(CASE WHEN y = 1 THEN ar ELSE 0 END) AS rs
  FROM r GROUP BY model, fold
),
k AS (SELECT model, fold, count(DISTINCT ("lambda", mtry, min_node_size)) AS n_points FROM s GROUP BY model, fold)
SELECT a.model, a.fold, CAST(k.n_points AS BIGINT) AS n_points, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc
FROM a JOIN k ON a.model = k.model AND a.fold = k.fold
"""
