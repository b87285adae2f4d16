"""Modelling jobs: the analysis table, logit / lasso / forest fits, cross-fitting and model comparison.

The analysis table is the study sample (one row per firm, base-year values)
with all engineered features; it is written once per run and every fit reads
the written table, so long fitting grids never recompute the feature lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmflow.functions.nullsafe import clamp
from firmflow.operators import design as dz
from firmflow.operators import evaluate as ev
from firmflow.operators import features as feat
from firmflow.operators import models as md
from firmflow.operators import panel as pn
from firmflow.operators import profile as pf
from firmflow.operators import split as sp
from firmflow.operators.forest import HOLDOUT, ForestRows, ForestSpec, forest_rows, score_forests
from firmflow.operators.growth import MEASURES
from firmflow.plans.feature_jobs import flag_candidates
from firmflow.plans.panel_jobs import STUDY_WINDOW, age_rows, load_panel
from firmflow.plans.study import study_rows
from firmflow.sources.firm_years import load_table
from firmflow.sources.store import write_table

BASE_YEAR = 2012
FACTORS = ("ind2_cat", "m_region_loc", "urban_m")
# Lasso penalties 10^-1 ... 10^-4, ten values evenly spaced in the exponent.
LAMBDAS = tuple(10 ** (-1 - 3 * k / 9) for k in range(10))
# Forest grid: candidate terms per split and minimum rows per node.
FOREST_GRID = tuple((m, s) for m in (5, 6, 7) for s in (10, 15))
NUM_TREES = 500
# Inputs that every firm of the model-ready table must have.
KEY_INPUTS = ("liq_assets_bs", "foreign", "ind", "age", "material_exp_pl", "m_region_loc")
# Most levels a factor may have before treatment coding refuses it.
MAX_LEVELS = 1000

# Variable groups of the study, as term names of the analysis table.
RAW_VARS = ("curr_assets", "curr_liab", "extra_exp", "extra_inc", "extra_profit_loss", "fixed_assets",
            "inc_bef_tax", "intang_assets", "inventories", "liq_assets", "material_exp", "personnel_exp",
            "profit_loss_year", "sales", "share_eq", "subscribed_cap")
QUALITY_VARS = ("balsheet_flag", "balsheet_length", "balsheet_notfullyear")
ENG_VARS = ("total_assets_bs", "fixed_assets_bs", "liq_assets_bs", "curr_assets_bs",
            "share_eq_bs", "subscribed_cap_bs", "intang_assets_bs", "extra_exp_pl",
            "extra_inc_pl", "extra_profit_loss_pl", "inc_bef_tax_pl", "inventories_pl",
            "material_exp_pl", "profit_loss_year_pl", "personnel_exp_pl")
ENG_VARS2 = ("extra_profit_loss_pl_quad", "inc_bef_tax_pl_quad", "profit_loss_year_pl_quad", "share_eq_bs_quad")
D1_VARS = ("d1_sales_mil_log_mod", "d1_sales_mil_log_mod_sq", "flag_low_d1_sales_mil_log", "flag_high_d1_sales_mil_log")
HR_VARS = ("female", "ceo_age", "flag_high_ceo_age", "flag_low_ceo_age", "flag_miss_ceo_age", "ceo_count",
           "labor_avg_mod", "flag_miss_labor_avg", "foreign_management")
FIRM_VARS = ("age", "age2", "new", "ind2_cat", "m_region_loc", "urban_m")
INTERACTIONS1 = ("ind2_cat*age", "ind2_cat*age2", "ind2_cat*d1_sales_mil_log_mod", "ind2_cat*sales_mil_log",
                 "ind2_cat*ceo_age", "ind2_cat*foreign_management", "ind2_cat*female", "ind2_cat*urban_m",
                 "ind2_cat*labor_avg_mod")
INTERACTIONS2 = ("sales_mil_log*age", "sales_mil_log*female", "sales_mil_log*profit_loss_year_pl", "sales_mil_log*foreign_management")
SIZE = ("sales_mil_log", "sales_mil_log_sq")
FLAG_SUFFIXES = ("flag_low", "flag_high", "flag_error", "flag_zero")


def engineered_flags(columns: Sequence[str]) -> list[str]:
    """Winsor flag columns present in the table, grouped by suffix (low, high, error, zero)."""
    out = []
    for suffix in FLAG_SUFFIXES:
        out += [c for c in columns if c.endswith(f"_{suffix}") and not c.startswith("flag_") and "d1_sales" not in c]
    return out


def variable_sets(columns: Sequence[str]) -> dict[str, list[str]]:
    """The study's predictor sets X1..X5, the lasso set and the forest set, for a given table."""
    eng3 = engineered_flags(columns)
    x1 = [*SIZE, "d1_sales_mil_log_mod", "profit_loss_year_pl", "ind2_cat"]
    x2 = [*SIZE, "d1_sales_mil_log_mod", "profit_loss_year_pl", "fixed_assets_bs", "share_eq_bs", "curr_liab_bs",
          "curr_liab_bs_flag_high", "curr_liab_bs_flag_error", "age", "foreign_management", "ind2_cat"]
    x3 = [*SIZE, *FIRM_VARS, *ENG_VARS, *D1_VARS]
    x4 = [*SIZE, *FIRM_VARS, *ENG_VARS, *ENG_VARS2, *eng3, *D1_VARS, *HR_VARS, *QUALITY_VARS]
    x5 = [*x4, *INTERACTIONS1, *INTERACTIONS2]
    lasso = [*SIZE, *ENG_VARS, *ENG_VARS2, *eng3, *D1_VARS, *HR_VARS, *FIRM_VARS, *QUALITY_VARS, *INTERACTIONS1, *INTERACTIONS2]
    rf = ["sales_mil", "d1_sales_mil_log", *RAW_VARS, *HR_VARS, *FIRM_VARS, *QUALITY_VARS]
    return {"X1": x1, "X2": x2, "X3": x3, "X4": x4, "X5": x5, "LASSO": lasso, "RF": rf}


def expand_terms(items: Sequence[str], levels: dict[str, list[str]], columns: Sequence[str]) -> list[str]:
    """Model items -> design terms: numeric columns as they are, factors as treatment dummies
    (first level is the reference), ``a*b`` as main effects plus all products. Items naming
    columns the table does not have (dropped constant flags) are left out."""
    def one(item: str) -> list[str]:
        if item in levels:
            return [f"{item}={lv}" for lv in levels[item][1:]]
        return [item] if item in columns else []

    out: list[str] = []
    for item in items:
        if "*" in item:
            a, b = item.split("*", 1)
            ta, tb = one(a), one(b)
            out += ta + tb + [f"{x}:{y}" for x in ta for y in tb]
        else:
            out += one(item)
    seen, uniq = set(), []
    for t in out:
        if t not in seen:
            seen.add(t)
            uniq.append(t)
    return uniq


def study_panel(spark: SparkSession, data_dir: str, table: str = "firm_years", last: int = BASE_YEAR + 1) -> DataFrame:
    """Written current panel from the study window's start up to year ``last``, infinite numbers and NaN as null."""
    panel = pn.finite_only(load_panel(spark, data_dir, table=table))
    return write_table(panel.where(F.col("year").between(STUDY_WINDOW[0], last)), "study_panel")


@dataclass(frozen=True)
class SampleStats:
    """What the features take from the sample that a model is trained on."""

    constant_flags: tuple[str, ...]
    ceo_age: float | None
    labor_avg: float | None


def firm_features(panel: DataFrame, firms: DataFrame, base: int = BASE_YEAR) -> DataFrame:
    """Features of each firm's base-year row that need no other firm; ``firms`` has one row per firm."""
    win = age_rows(panel).where(F.col("year") == base).select("comp_id", "age", "new", "d1_sales_mil_log")
    rows = feat.size_features(firms.join(win, "comp_id", "left"))
    rows = feat.size_growth(rows).withColumnsRenamed(
        {
            "flag_low_d1": "flag_low_d1_sales_mil_log",
            "flag_high_d1": "flag_high_d1_sales_mil_log",
            "d1_mod": "d1_sales_mil_log_mod",
            "d1_mod_sq": "d1_sales_mil_log_mod_sq",
        }
    )
    rows = feat.categoricals(rows).withColumn("urban_m", F.col("urban_level")).drop("urban_level")
    return feat.winsor_signed(feat.winsor_unit(feat.ratios(feat.asset_features(rows))))


def sample_stats(rows: DataFrame, base: int = BASE_YEAR) -> SampleStats:
    """Flags without variance and the means that replace missing values, from one aggregate over :func:`firm_features`."""
    flags = flag_candidates()
    age = clamp(feat.raw_ceo_age(base), feat.CEO_AGE_LO, feat.CEO_AGE_HI)
    found = rows.agg(
        *[(F.var_samp(F.col(c).cast("double")) == 0).alias(c) for c in flags], F.avg(age).alias("_age"), F.avg("labor_avg").alias("_labor")
    ).first()
    return SampleStats(tuple(c for c in flags if found[c]), found["_age"], found["_labor"])


def with_sample_stats(rows: DataFrame, stats: SampleStats, base: int = BASE_YEAR) -> DataFrame:
    """Complete the features with the flags and means of the training sample."""
    rows = feat.ceo_age(rows.drop(*stats.constant_flags), period_value=base, mean=F.lit(stats.ceo_age).cast("double"))
    return feat.labor_impute(rows, mean=F.lit(stats.labor_avg).cast("double"))


def complete_case(rows: DataFrame) -> DataFrame:
    """The study's final filter on key inputs."""
    return rows.dropna(subset=list(KEY_INPUTS))


def factor_levels_of(table: DataFrame, factors: Sequence[str] = FACTORS, max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted levels present per factor (numeric order for integer codes).

    Every level becomes a design column, so a factor with more than
    ``max_levels`` levels is refused rather than encoded.
    """
    out = {}
    for f in factors:
        dtype = table.schema[f].dataType
        vals = [r[0] for r in table.select(f).where(F.col(f).isNotNull()).distinct().limit(max_levels + 1).collect()]
        if len(vals) > max_levels:
            raise ValueError(f"factor {f} has more than {max_levels} levels; it cannot be treatment-coded")
        vals = sorted(vals)
        out[f] = [str(v) for v in vals] if not isinstance(dtype, T.StringType) else vals
    return out


def growth_features(spark: SparkSession, data_dir: str, table: str = "firm_years") -> tuple[DataFrame, SampleStats]:
    """Written model-ready table of the study sample with its label, and the sample statistics behind it.

    The statements are read once. Every later step reads the written panel, which
    has one row per firm and year, and the firms' features are worked out once.
    """
    panel = study_panel(spark, data_dir, table)
    rows = write_table(firm_features(panel, study_rows(panel)), "firm_features")
    stats = sample_stats(rows)
    return write_table(complete_case(with_sample_stats(rows, stats)), "growth_features"), stats


def build_analysis_table(spark: SparkSession, data_dir: str, seed: int = sp.SEED, table: str = "firm_years") -> DataFrame:
    """Model-ready features and label with the split and fold of each firm."""
    return sp.with_split_and_folds(growth_features(spark, data_dir, table)[0], seed=seed)


def firm_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full analysis table of the study: about a hundred engineered features per sample firm."""
    return growth_features(spark, data_dir)[0]


def feature_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, missing share, mean, spread, range and ten-bin histogram of every numeric feature."""
    table = growth_features(spark, data_dir)[0]
    numeric = [f.name for f in table.schema if isinstance(f.dataType, (T.IntegerType, T.DoubleType))]
    return pf.overview(table, numeric)


def resolved_terms(table: DataFrame) -> dict[str, list[str]]:
    """Terms of every model, with the category levels and the columns that ``table`` really has; all-null columns are left out."""
    filled = table.agg(*[F.count(c).alias(c) for c in table.columns]).first()
    columns = [c for c in table.columns if filled[c]]
    levels = factor_levels_of(table)
    return {name: expand_terms(items, levels, columns) for name, items in variable_sets(columns).items()}


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that enter each model on the training cohort."""
    terms = resolved_terms(growth_features(spark, data_dir, "cohort_years")[0])
    return spark.createDataFrame([(model, term) for model, items in terms.items() for term in items], "model string, term string")


def _design(table: DataFrame, terms: Sequence[str], keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
    cols = {f"t{i}": dz.term_value(table, t) for i, t in enumerate(terms)}
    return table.select(*keep, *[v.alias(k) for k, v in cols.items()]), list(cols)


def _sample_design(spark: SparkSession, data_dir: str, set_name: str):
    fitted = dz.collect_coef_sets(load_table(spark, data_dir, "coef_terms"))[set_name]
    rows = study_rows(load_panel(spark, data_dir, [*MEASURES, *dz.set_columns({set_name: fitted})]))
    return rows, [t for t, _ in fitted]


def fit_logit_terms(spark: SparkSession, data_dir: str, set_name: str = "logit_small") -> DataFrame:
    """Unpenalised logit of fast growth on a saved set's terms; the coefficient table (term, coef, n_rows), written."""
    rows, terms = _sample_design(spark, data_dir, set_name)
    slopes = [t for t in terms if t != dz.INTERCEPT]
    x, names = _design(rows, slopes, ["fast_growth"])
    fit = md.fit_logit(x, "fast_growth", names)
    back = dict(zip(names, slopes))
    data = [(dz.INTERCEPT, fit["intercept"], fit["n_rows"])] if dz.INTERCEPT in terms else []
    data += [(back[n], fit["coef"][n], fit["n_rows"]) for n in names]
    out = spark.createDataFrame(data, "term string, coef double, n_rows bigint")
    return write_table(out.coalesce(1), "logit_coefficients")


def fit_lasso_path(spark: SparkSession, data_dir: str, set_name: str = "lasso_fit") -> DataFrame:
    """Lasso logit coefficients for ten penalties on standardised terms, as (lambda, term, coef), written."""
    rows, terms = _sample_design(spark, data_dir, set_name)
    slopes = [t for t in terms if t != dz.INTERCEPT]
    x, names = _design(rows, slopes, ["fast_growth"])
    res = md.lasso_path(x, "fast_growth", names, LAMBDAS)
    back = dict(zip(names, slopes))
    data = []
    for lam, b0, coef in res["path"]:
        data.append((lam, dz.INTERCEPT, b0))
        data += [(lam, back[n], coef[n]) for n in names]
    out = spark.createDataFrame(data, "lambda double, term string, coef double")
    return write_table(out.coalesce(1), "lasso_path")


def ols_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the fast-growth label on log size and its square, with classical inference."""
    rows = study_rows(load_panel(spark, data_dir, MEASURES))
    x = rows.select(
        F.col("fast_growth").cast("double").alias("fast_growth"),
        F.ln(F.col("sales") / F.lit(1_000_000.0)).alias("sales_mil_log"),
    ).withColumn("sales_mil_log_sq", F.col("sales_mil_log") * F.col("sales_mil_log"))
    res = md.ols(x, "fast_growth", ["sales_mil_log", "sales_mil_log_sq"])
    schema = "term string, coef double, std_error double, t_value double, p_value double, r2 double"
    names = ["intercept", "sales_mil_log", "sales_mil_log_sq"]
    if res is None:
        return spark.createDataFrame([(n, None, None, None, None, None) for n in names], schema)
    data = [(t, float(c), float(s), float(tv), float(pv), res["r2"]) for t, c, s, tv, pv in res["terms"]]
    return spark.createDataFrame(data, schema)


# ---------------------------------------------------------------------------
# Cross-fitting: out-of-fold and holdout scores for every model and tuning point.

SCORE_SCHEMA = "comp_id bigint, model string, fold int, lambda double, mtry int, min_node_size int, y int, p double"


def _forest_rows(design: DataFrame, cols: list[str]) -> ForestRows:
    part = F.when(F.col("split") == "train", F.col("fold")).otherwise(HOLDOUT)
    return forest_rows(design.withColumn("part", part), "fast_growth", cols)


def _forest_scores(rows: ForestRows, specs: Sequence[ForestSpec], num_trees: int, vote: bool = False) -> DataFrame:
    """Scores of the forests in the layout of stored model scores; the holdout has no fold."""
    scores = score_forests(rows, specs, num_trees, vote=vote)
    return scores.select(
        "comp_id", F.lit("RF").alias("model"), F.nullif("part", F.lit(HOLDOUT)).alias("fold"), F.lit(None).cast("double").alias("lambda"),
        "mtry", "min_node_size", F.col("fast_growth").alias("y"), "p",
    )


ROWS_PER_PARTITION = 5_000


def model_designs(table: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Design frame with one column per term of every model, and each model's columns.

    Fits pass over the design many times, so small tables get few partitions, but
    enough to keep the cores busy, however few files the table has.
    """
    terms = resolved_terms(table)
    names = {t: f"t{i}" for i, t in enumerate(dict.fromkeys(t for items in terms.values() for t in items))}
    parts = 1 + table.count() // ROWS_PER_PARTITION
    dealt = table.repartition(parts) if parts > 1 else table.coalesce(1)
    design = dealt.select("comp_id", "fast_growth", "split", "fold", *[dz.term_value(table, t).alias(n) for t, n in names.items()])
    return design, {m: [names[t] for t in items] for m, items in terms.items()}


def cross_fit(
    spark: SparkSession,
    table: DataFrame,
    models: Sequence[str] = ("X1", "X2", "X3", "X4", "X5", "LASSO", "RF"),
    lambdas: Sequence[float] = LAMBDAS,
    grid: Sequence[tuple[int, int]] = FOREST_GRID,
    num_trees: int = NUM_TREES,
    folds: int = sp.N_FOLDS,
) -> tuple[DataFrame, dict[str, int]]:
    """Out-of-fold scores for every model and tuning point plus holdout scores of each model's best point.

    Logits and lasso paths of every fold (and of all training rows, for the
    holdout) are fitted together: each IRLS pass is one scan of the training
    rows for all of them. Their scores come from one more scan. The forests of all
    folds and tuning points are grown by one job. The best tuning point is the
    lowest mean fold RMSE. Scores are written as one table with the layout of
    stored model scores. Also returned is each model's number of predictors: its
    terms, for the lasso those that are not zero at the best penalty.
    """
    design, cols = model_designs(table)
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    train = design.where(F.col("split") == "train")
    hold = design.where(F.col("split") == "holdout")
    fold_ids = list(range(1, folds + 1))
    logits = {m: cols[m] for m in models if m not in ("LASSO", "RF")}
    lassos = {m: cols[m] for m in models if m == "LASSO"}

    def glm_scorers(pick_lambda: dict[str, float] | None) -> list[md.LinearScorer]:
        out = []
        for (m, k), fit in glms.items():
            if (k is None) != (pick_lambda is not None):
                continue
            if m in logits:
                out.append(md.LinearScorer.from_logit(m, k, cols[m], fit))
            else:
                for lam, b0, coef in fit.path:
                    if pick_lambda is None or lam == pick_lambda.get(m):
                        out.append(md.LinearScorer.from_lasso(m, k, lam, cols[m], fit, b0, coef))
        return out

    glms = md.cross_fit_glms(train, "fast_growth", "fold", fold_ids, logits, lassos, lambdas) if logits or lassos else {}
    parts = []
    if "RF" in models:
        packed = _forest_rows(design, cols["RF"])
        parts.append(_forest_scores(packed, [ForestSpec(k, *g) for k in fold_ids for g in grid], num_trees))
    if glms:
        parts.append(md.linear_scores(train, glm_scorers(None), "comp_id", "fast_growth", "fold"))
    fold_scores = write_table(_union(spark, parts), "fold_scores")

    best = {r["model"]: r for r in ev.best_tuning(ev.fold_rmse(fold_scores)).collect()}
    hold_parts = []
    sizes = {m: len(cols[m]) for m in models}
    for m in lassos:
        path = {lam: coef for lam, _, coef in glms[m, None].path}
        sizes[m] = sum(c != 0 for c in path[best[m]["lambda"]].values()) if m in best else 0
    if glms:
        picked = {m: best[m]["lambda"] for m in lassos if m in best}
        hold_parts.append(md.linear_scores(hold, glm_scorers(picked), "comp_id", "fast_growth", None))
    if "RF" in models and "RF" in best:
        b = best["RF"]
        hold_parts.append(_forest_scores(packed, [ForestSpec(HOLDOUT, b["mtry"], b["min_node_size"])], num_trees))
    scores = write_table(_union(spark, [fold_scores, *hold_parts]), "model_scores")
    design.unpersist()
    return scores, sizes


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], SCORE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_fit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of every model and tuning point, plus holdout scores at each model's best point."""
    return cross_fit(spark, build_analysis_table(spark, data_dir))[0]


def cross_fit_glm_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, convergence and signs of separation of every cross-validated logit on the training cohort."""
    design, cols = model_designs(build_analysis_table(spark, data_dir, table="cohort_years"))
    logits = {m: c for m, c in cols.items() if m not in ("LASSO", "RF")}
    folds = list(range(1, sp.N_FOLDS + 1))
    fits = md.cross_fit_glms(design.where(F.col("split") == "train"), "fast_growth", "fold", folds, logits, {}, ())
    rows = [(m, k, f.n_rows, f.iterations, f.converged, f.n_extreme, f.n_extreme > 0) for (m, k), f in fits.items() if k]
    return spark.createDataFrame(
        rows, "model string, fold int, n_rows bigint, n_steps int, converged boolean, n_extreme bigint, separated boolean"
    )


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five logits, the lasso path and the probability forest with 5-fold CV; written comparison table."""
    scores, sizes = cross_fit(spark, build_analysis_table(spark, data_dir))
    counts = spark.createDataFrame(list(sizes.items()), "model string, n_predictors int")
    report = counts.join(ev.model_comparison(scores), "model")
    return write_table(report.coalesce(1), "trained_model_comparison")


def fit_probability_forest(spark: SparkSession, data_dir: str, num_trees: int = NUM_TREES) -> DataFrame:
    """Tune the probability forest over the grid by 5-fold CV on training firms; CV summary per grid point."""
    scores, _ = cross_fit(spark, build_analysis_table(spark, data_dir), models=("RF",), num_trees=num_trees)
    return ev.fold_summary(scores.where(F.col("fold").isNotNull())).select(
        "model", "mtry", "min_node_size", "n_folds", "cv_rmse", "cv_auc", "prevalence"
    )


def forest_majority_vote(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[tuple[int, int]] = FOREST_GRID,
    tuning_folds: Sequence[int] = (1,),
    num_trees: int = NUM_TREES,
    fp_cost: float = 1.0,
    fn_cost: float = 5.0,
) -> DataFrame:
    """Classify holdout firms by the trees' majority vote; class-based expected loss and counts.

    The tuning point with the fewest wrong votes on ``tuning_folds``, each judged by a
    forest fitted on the other folds, is fitted on all training firms; ties go to the first.
    """
    design, cols = model_designs(build_analysis_table(spark, data_dir))
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    y, pred = F.col("y"), (F.col("p") > 0.5).cast("int")
    rows = _forest_rows(design, cols["RF"])
    judged = _forest_scores(rows, [ForestSpec(k, *g) for g in grid for k in tuning_folds], num_trees, vote=True)
    errors = {(r.mtry, r.min_node_size): r.n for r in judged.groupBy("mtry", "min_node_size").agg(F.count_if(pred != y).alias("n")).collect()}
    mtry, min_node_size = min(grid, key=lambda g: errors.get(g, 0))
    counts = _forest_scores(rows, [ForestSpec(HOLDOUT, mtry, min_node_size)], num_trees, vote=True).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
    )
    loss = F.try_divide(F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn"), F.col("n"))
    return counts.select(F.lit(mtry).alias("mtry"), F.lit(min_node_size).alias("min_node_size"), F.lit(num_trees).alias("num_trees"),
                         "n", "tp", "fp", "tn", "fn", loss.alias("expected_loss"))
