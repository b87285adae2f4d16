"""Evaluation of probability scores: ROC, AUC, thresholds, losses, calibration.

Scores arrive as rows (group keys..., p, y) with y in {0, 1}. A group is one
model, tuning point and fold; null keys are ordinary group values (grouping
treats null as equal to null and joins here are null-safe).

Everything is built on the *score ladder*: per group and distinct score v,
the positive and negative rows at v and at or above v. Counting per distinct
score first is a partially aggregated group-by, so a group with billions of
rows and few distinct scores shrinks before any shuffle. The running sums come
from :mod:`firmflow.operators.ranks`. Reports that need several statistics
write the ladder once and derive all of them from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.operators.ranks import count_values, null_safe_join, running_totals
from firmflow.sources.store import write_table

GROUP_KEYS = ("model", "lambda", "mtry", "min_node_size", "fold")
TUNING_KEYS = ("model", "lambda", "mtry", "min_node_size")
NEG_INF = float("-inf")
POS_INF = float("inf")


def score_ladder(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y", slices: int | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg, pos_ge, neg_ge, prev_p, n_pos, n_neg.

    ``pos_ge``/``neg_ge`` count rows with score >= p; ``prev_p`` is the next
    lower distinct score of the group (null for the lowest).
    """
    counts = {"pos": F.sum((F.col(y) == 1).cast("long")), "neg": F.sum((F.col(y) == 0).cast("long"))}
    ranked = running_totals(count_values(scores, keys, p, counts, slices), keys, ["pos", "neg"])
    return ranked.select(
        *keys,
        F.col("value").alias("p"),
        "pos",
        "neg",
        (F.col("pos_total") - F.col("pos_le") + F.col("pos")).alias("pos_ge"),
        (F.col("neg_total") - F.col("neg_le") + F.col("neg")).alias("neg_ge"),
        F.col("prev_value").alias("prev_p"),
        F.col("pos_total").alias("n_pos"),
        F.col("neg_total").alias("n_neg"),
    )


def _rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    return {
        "sensitivity": F.try_divide(tp.cast("double"), (tp + fn).cast("double")),
        "specificity": F.try_divide(tn.cast("double"), (tn + fp).cast("double")),
    }


def roc_points(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """Full ROC table per group: thresholds -inf, midpoints of consecutive distinct scores, +inf.

    A row is positive when its score >= threshold; each distinct score v
    yields the threshold just below it, so a group with k distinct scores has
    k + 1 rows. Higher scores always mean positive.
    """
    return roc_of(score_ladder(scores, keys, p, y), keys)


def roc_of(lad: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """:func:`roc_points` from a score ladder."""
    thr = F.when(F.col("prev_p").isNull(), F.lit(NEG_INF)).otherwise((F.col("prev_p") + F.col("p")) / F.lit(2.0))
    steps = lad.select(
        *keys,
        thr.alias("threshold"),
        F.col("pos_ge").alias("tp"),
        F.col("neg_ge").alias("fp"),
        (F.col("n_neg") - F.col("neg_ge")).alias("tn"),
        (F.col("n_pos") - F.col("pos_ge")).alias("fn"),
    )
    tops = lad.where(F.col("prev_p").isNull()).select(
        *keys,
        F.lit(POS_INF).alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.col("n_neg").alias("tn"),
        F.col("n_pos").alias("fn"),
    )
    roc = steps.unionByName(tops)
    r = _rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return roc.select(
        *keys,
        "threshold",
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
        r["sensitivity"].alias("sensitivity"),
        r["specificity"].alias("specificity"),
    )


def auc(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """Exact AUC per group: (positive-negative pairs won by the positive + half the ties) / (n_pos n_neg).

    Computed from the score ladder as the Mann-Whitney sum, null when a class is absent.
    """
    return ladder_stats(score_ladder(scores, keys, p, y), keys).select(*keys, "n_pos", "n_neg", "auc")


def ladder_stats(lad: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """n_pos, n_neg, rmse and auc per group of a score ladder."""
    won = F.col("neg").cast("double") * ((F.col("pos_ge") - F.col("pos")).cast("double") + F.lit(0.5) * F.col("pos"))
    miss = F.col("pos") * (F.col("p") - 1) * (F.col("p") - 1) + F.col("neg") * F.col("p") * F.col("p")
    g = lad.groupBy(*keys).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(won).alias("_won"), F.sum(miss).alias("_miss")
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return g.select(
        *keys,
        F.col("n_pos").cast("bigint"),
        F.col("n_neg").cast("bigint"),
        F.sqrt(F.try_divide(F.col("_miss"), F.col("n_pos") + F.col("n_neg"))).alias("rmse"),
        F.when(pairs > 0, F.col("_won") / pairs).alias("auc"),
    )


def group_stats(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """n, rmse = sqrt(mean((p - y)^2)), mean_p and mean_y per group."""
    d = F.col(p) - F.col(y)
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.col(p)).alias("mean_p"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
    )


def _counts_at(threshold: Column, p: str, y: str) -> dict[str, Column]:
    pred = F.col(p) >= threshold
    pos = F.col(y) == 1
    neg = F.col(y) == 0
    return {
        "tp": F.count_if(pred & pos).cast("bigint"),
        "fp": F.count_if(pred & neg).cast("bigint"),
        "tn": F.count_if(~pred & neg).cast("bigint"),
        "fn": F.count_if(~pred & pos).cast("bigint"),
    }


def accuracy_kappa(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y", cut: float = 0.5) -> DataFrame:
    """Accuracy and Cohen's kappa of the classification p >= cut, per group."""
    c = _counts_at(F.lit(cut), p, y)
    g = scores.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"), *[v.alias(k) for k, v in c.items()])
    n = F.col("n").cast("double")
    acc = (F.col("tp") + F.col("tn")) / n
    a1 = (F.col("tp") + F.col("fn")) / n
    a0 = (F.col("tn") + F.col("fp")) / n
    q1 = (F.col("tp") + F.col("fp")) / n
    q0 = (F.col("tn") + F.col("fn")) / n
    pe = a1 * q1 + a0 * q0
    return g.select(*keys, "n", acc.alias("accuracy"), F.when(pe != 1, (acc - pe) / (F.lit(1.0) - pe)).alias("kappa"))


def fixed_thresholds(start: int = 5, stop: int = 75, step: int = 5, scale: int = 100) -> list[float]:
    """Decimal thresholds start/scale ... stop/scale, each the double nearest its decimal."""
    return [k / scale for k in range(start, stop + 1, step)]


def threshold_sweep(scores: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """tp, fp, tn, fn, tpr and fpr at each of a short list of thresholds, per group.

    The thresholds become conditional counts of a single aggregate, so the
    scores are read once and never paired with a threshold table.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        for k, v in _counts_at(F.lit(float(t)), p, y).items():
            aggs.append(v.alias(f"{k}_{i}"))
    g = scores.groupBy(*keys).agg(*aggs)
    items = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            *[F.col(f"{k}_{i}").alias(k) for k in ("tp", "fp", "tn", "fn")],
        )
        for i, t in enumerate(thresholds)
    ]
    long = g.select(*keys, F.explode(F.array(*items)).alias("_t")).select(*keys, "_t.*")
    return long.withColumns(
        {
            "tpr": F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
            "fpr": F.try_divide(F.col("fp").cast("double"), (F.col("fp") + F.col("tn")).cast("double")),
        }
    )


def confusion(scores: DataFrame, threshold: float = 0.5, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """Four (predicted, actual) cells per group with counts and shares, empty cells included."""
    c = _counts_at(F.lit(float(threshold)), p, y)
    g = scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in c.items()])
    cells = [(1, 1, "tp"), (1, 0, "fp"), (0, 0, "tn"), (0, 1, "fn")]
    items = [F.struct(F.lit(pr).alias("predicted"), F.lit(ac).alias("actual"), F.col(k).alias("n")) for pr, ac, k in cells]
    long = g.select(*keys, "_n", F.explode(F.array(*items)).alias("_c")).select(*keys, "_n", "_c.*")
    return long.select(*keys, "predicted", "actual", F.col("n").cast("bigint"), (F.col("n") / F.col("_n")).alias("share"))


def class_metrics(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y", cut: float = 0.5) -> DataFrame:
    """Accuracy, sensitivity, specificity at the fixed cut and at the group's mean score.

    The group mean is a small per-group table joined back to the rows.
    """
    keys = list(keys)
    # The rounded mean of equal scores can lie just outside them.
    means = scores.groupBy(*keys).agg(F.least(F.greatest(F.avg(p), F.min(p)), F.max(p)).alias("_mean_p"))
    rows = null_safe_join(scores, means, keys)
    at_half = _counts_at(F.lit(cut), p, y)
    at_mean = _counts_at(F.col("_mean_p"), p, y)
    g = rows.groupBy(*keys).agg(
        F.first("_mean_p").alias("_mean_p"),
        *[v.alias(f"h_{k}") for k, v in at_half.items()],
        *[v.alias(f"m_{k}") for k, v in at_mean.items()],
    )
    items = [
        F.struct(F.lit("half").alias("cut"), F.lit(cut).alias("threshold"), *[F.col(f"h_{k}").alias(k) for k in at_half]),
        F.struct(F.lit("mean_p").alias("cut"), F.col("_mean_p").alias("threshold"), *[F.col(f"m_{k}").alias(k) for k in at_mean]),
    ]
    long = g.select(*keys, F.explode(F.array(*items)).alias("_c")).select(*keys, "_c.*")
    r = _rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    n = (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("double")
    return long.select(
        *keys,
        "cut",
        "threshold",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n).alias("accuracy"),
        r["sensitivity"].alias("sensitivity"),
        r["specificity"].alias("specificity"),
    )


def calibration(scores: DataFrame, bins: int = 10, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """Equal probability bins ((k-1)/bins, k/bins], bin 1 also holding 0; empty bins kept.

    The bin of p counts the inner edges strictly below p, so a score equal to
    an edge lands in the lower bin exactly. All bins come from one aggregate
    of conditional sums.
    """
    edges = [j / bins for j in range(1, bins)]
    bin_of = F.lit(1)
    for e in edges:
        bin_of = bin_of + (F.col(p) > F.lit(e)).cast("int")
    rows = scores.withColumn("_bin", bin_of)
    aggs = []
    for k in range(1, bins + 1):
        inb = F.col("_bin") == k
        aggs += [
            F.count_if(inb).alias(f"n_{k}"),
            F.sum(F.when(inb, F.col(p))).alias(f"sp_{k}"),
            F.sum(F.when(inb, F.col(y).cast("double"))).alias(f"sy_{k}"),
        ]
    g = rows.groupBy(*keys).agg(*aggs)
    items = [
        F.struct(
            F.lit(k).alias("bin"),
            F.lit((k - 1) / bins).alias("bin_lo"),
            F.lit(k / bins).alias("bin_hi"),
            F.col(f"n_{k}").cast("bigint").alias("n"),
            F.try_divide(F.col(f"sp_{k}"), F.col(f"n_{k}").cast("double")).alias("mean_p"),
            F.try_divide(F.col(f"sy_{k}"), F.col(f"n_{k}").cast("double")).alias("mean_y"),
        )
        for k in range(1, bins + 1)
    ]
    return g.select(*keys, F.explode(F.array(*items)).alias("_c")).select(*keys, "_c.*")


def expected_loss_at(scores: DataFrame, threshold: float = 0.5, fp_cost: float = 1.0, fn_cost: float = 5.0, keys: Sequence[str] = GROUP_KEYS, p: str = "p", y: str = "y") -> DataFrame:
    """n, fp, fn and expected loss (FP fp + FN fn) / n at one threshold, per group."""
    c = _counts_at(F.lit(float(threshold)), p, y)
    g = scores.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"), c["fp"].alias("fp"), c["fn"].alias("fn"))
    loss = (F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")) / F.col("n")
    return g.select(*keys, "n", "fp", "fn", loss.alias("expected_loss"))


def best_threshold(roc: DataFrame, keys: Sequence[str] = GROUP_KEYS, weights: tuple[Column, Column] | None = None) -> DataFrame:
    """Per group with both classes, the ROC row of greatest weighted sensitivity + specificity; ties take the smallest threshold.

    ``weights`` are whole numbers (default 1 and 1, Youden). Sensitivity and
    specificity are compared over their common denominator, as whole numbers,
    so equal sums tie exactly. The choice is a max over a struct, which Spark
    aggregates partially instead of sorting each group.
    """
    one = F.lit(1)
    w_sens, w_spec = [w.cast("decimal(38,0)") for w in weights or (one, one)]
    n_pos, n_neg = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    crit = F.col("tp") * w_sens * n_neg + F.col("tn") * w_spec * n_pos
    shown = ("threshold", "sensitivity", "specificity", "tp", "fp", "tn", "fn")
    best = roc.where((n_pos > 0) & (n_neg > 0)).groupBy(*keys).agg(
        F.max(F.struct(crit.alias("crit"), (-F.col("threshold")).alias("neg_t"), *shown)).alias("_b")
    )
    return best.select(*keys, *[f"_b.{c}" for c in shown])


def best_cost_threshold(scores: DataFrame, fp_cost: float = 1.0, fn_cost: float = 5.0, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Cost-weighted optimal threshold per fold group (both classes present) with its expected loss.

    Specificity weighs (1 - prev) / (prev FN / FP); prevalence comes from all
    fold rows of the group's model and tuning point.
    """
    folds = scores.where(F.col("fold").isNotNull())
    return cost_thresholds_of(write_table(score_ladder(folds, keys), "score_ladder"), fp_cost, fn_cost, keys)


def cost_thresholds_of(lad: DataFrame, fp_cost: float = 1.0, fn_cost: float = 5.0, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """:func:`best_cost_threshold` from the score ladder of the fold rows."""
    tuning = [k for k in keys if k != "fold"]
    classes = lad.groupBy(*tuning).agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    ratio = Fraction(str(fn_cost)) / Fraction(str(fp_cost))
    weights = (F.col("_pos") * F.lit(ratio.numerator), F.col("_neg") * F.lit(ratio.denominator))
    best = best_threshold(null_safe_join(roc_of(lad, keys), classes, tuning), keys, weights)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return best.select(
        *keys,
        "threshold",
        "sensitivity",
        "specificity",
        "fp",
        "fn",
        n.cast("bigint").alias("n"),
        ((F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")) / n).alias("expected_loss"),
    )


def youden_threshold(scores: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Threshold maximising sensitivity + specificity per group with both classes (holdout included)."""
    return best_threshold(roc_points(scores, keys), keys).select(
        *keys, "threshold", "sensitivity", "specificity",
        (F.col("sensitivity") + F.col("specificity") - F.lit(1.0)).alias("youden"),
    )


def loss_curve(scores: DataFrame, fp_cost: float = 1.0, fn_cost: float = 5.0, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Expected loss at every ROC threshold per group, ``is_min`` on the smallest loss-minimising threshold."""
    keys = list(keys)
    roc = roc_points(scores, keys)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    curve = roc.select(
        *keys, "threshold", "fp", "fn",
        ((F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")) / n).alias("expected_loss"),
    )
    mins = curve.groupBy(*keys).agg(F.min(F.struct("expected_loss", "threshold")).alias("_m")).select(
        *keys, F.col("_m.threshold").alias("_min_t")
    )
    marked = null_safe_join(curve, mins, keys)
    return marked.select(*keys, "threshold", "fp", "fn", "expected_loss", (F.col("threshold") == F.col("_min_t")).alias("is_min"))


def fold_summary(scores: DataFrame, keys: Sequence[str] = TUNING_KEYS) -> DataFrame:
    """Per model and tuning point over fold rows: n_folds, cv_rmse, cv_auc (one-class folds left out), prevalence."""
    return fold_summary_of(score_ladder(scores.where(F.col("fold").isNotNull()), [*keys, "fold"]), keys)


def fold_summary_of(lad: DataFrame, keys: Sequence[str] = TUNING_KEYS) -> DataFrame:
    """:func:`fold_summary` from the score ladder of the fold rows."""
    return ladder_stats(lad, [*keys, "fold"]).groupBy(*keys).agg(
        F.countDistinct("fold").cast("bigint").alias("n_folds"),
        F.avg("rmse").alias("cv_rmse"),
        F.avg("auc").alias("cv_auc"),
        F.try_divide(F.sum("n_pos").cast("double"), F.sum(F.col("n_pos") + F.col("n_neg"))).alias("prevalence"),
    )


def fold_rmse(scores: DataFrame, keys: Sequence[str] = TUNING_KEYS) -> DataFrame:
    """Per model and tuning point: cv_rmse, the mean RMSE of the folds."""
    folds = scores.where(F.col("fold").isNotNull())
    return group_stats(folds, [*keys, "fold"]).groupBy(*keys).agg(F.avg("rmse").alias("cv_rmse"))


def best_tuning(
    summary: DataFrame,
    model: str = "model",
    metric: str = "cv_rmse",
    tie_keys: Sequence[str] = ("lambda", "mtry", "min_node_size"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per model the tuning point with the lowest metric; ties to the smallest tuning values, null first.

    ``carry`` names further columns of the chosen row to keep.
    """
    best = summary.groupBy(model).agg(F.min(F.struct(metric, *tie_keys, *carry)).alias("_b"))
    return best.select(model, *[f"_b.{k}" for k in (*tie_keys, metric, *carry)])


def chosen_ladder(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each model's best tuning point (with cv_rmse and cv_auc), and the score ladder of its fold and holdout rows.

    The scores are read once; everything else comes from the written ladder.
    """
    lad = write_table(score_ladder(scores), "score_ladder")
    best = best_tuning(fold_summary_of(lad.where(F.col("fold").isNotNull())), carry=["cv_auc"])
    return best, null_safe_join(lad, best.select(*TUNING_KEYS), TUNING_KEYS)


def mean_cost_threshold(lad: DataFrame, fp_cost: float, fn_cost: float) -> DataFrame:
    """Per model: mean cost-weighted threshold of its folds and the mean expected loss there."""
    return cost_thresholds_of(lad.where(F.col("fold").isNotNull()), fp_cost, fn_cost).groupBy("model").agg(
        F.avg("threshold").alias("cv_threshold"), F.avg("expected_loss").alias("cv_expected_loss")
    )


def model_comparison(scores: DataFrame, fp_cost: float = 1.0, fn_cost: float = 5.0) -> DataFrame:
    """Per model at its best tuning point: CV RMSE, AUC, cost threshold and loss; holdout RMSE and AUC."""
    best, lad = chosen_ladder(scores)
    thr = mean_cost_threshold(lad, fp_cost, fn_cost)
    hold = ladder_stats(lad.where(F.col("fold").isNull()), ["model"]).select(
        "model", F.col("rmse").alias("holdout_rmse"), F.col("auc").alias("holdout_auc")
    )
    out = best.join(thr, "model", "left").join(hold, "model", "left")
    return out.select("model", "cv_rmse", "cv_auc", "cv_threshold", "cv_expected_loss", "holdout_rmse", "holdout_auc")


def holdout_at_cv_threshold(scores: DataFrame, fp_cost: float = 1.0, fn_cost: float = 5.0) -> DataFrame:
    """Per model: the mean CV cost threshold at the best tuning point, applied to its holdout rows."""
    _, lad = chosen_ladder(scores)
    thr = mean_cost_threshold(lad, fp_cost, fn_cost).select("model", F.col("cv_threshold").alias("threshold"))
    hold = lad.where(F.col("fold").isNull()).join(thr, "model")
    called = F.col("p") >= F.col("threshold")

    def total(count: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(count)).otherwise(0)).cast("bigint")

    g = hold.groupBy("model", "threshold").agg(
        total("pos", called).alias("tp"),
        total("neg", called).alias("fp"),
        total("neg", ~called).alias("tn"),
        total("pos", ~called).alias("fn"),
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
    )
    loss = (F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")) / F.col("n")
    return g.select("model", "threshold", "tp", "fp", "tn", "fn", "n", loss.alias("expected_loss"))
