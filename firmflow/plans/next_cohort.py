"""Scoring next year's firms with a model fitted on the study cohort and saved as a table.

The saved table holds all that scoring needs: coefficients on the raw scale of
their terms, the means that replace missing values, the flags left out and the
category levels seen in training. Growth of the scored firms is not known yet,
so nothing filed for a later year is read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.functions.nullsafe import sigmoid
from firmflow.operators import design as dz
from firmflow.operators import models as md
from firmflow.operators.growth import adjust_sales, size_window
from firmflow.plans.model_jobs import BASE_YEAR, FACTORS, SampleStats, factor_levels_of, firm_features, growth_features, resolved_terms, study_panel, with_sample_stats
from firmflow.plans.study import study_rows
from firmflow.sources.store import write_table

LAMBDA = 0.01
#: Accept where a missed fast grower (cost 5) outweighs a wrong acceptance (cost 1).
ACCEPT_FROM = 1 / 6
MODEL_SCHEMA = "part string, name string, level string, value double"


@dataclass(frozen=True)
class GrowthModel:
    """A logit of fast growth with the feature recipe it was fitted on."""

    terms: tuple[tuple[str, float], ...]
    stats: SampleStats
    levels: dict[str, tuple[str, ...]]

    def save(self, spark: SparkSession) -> DataFrame:
        """Write the model as one small table and return it."""
        rows = [("term", term, None, coef) for term, coef in self.terms]
        rows += [("mean", "ceo_age", None, self.stats.ceo_age), ("mean", "labor_avg", None, self.stats.labor_avg)]
        rows += [("constant_flag", name, None, None) for name in self.stats.constant_flags]
        rows += [("level", factor, level, None) for factor, levels in self.levels.items() for level in levels]
        return write_table(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), "growth_model")

    @staticmethod
    def load(saved: DataFrame) -> GrowthModel:
        """Read a table written by :meth:`save`; its size depends on the terms, not on the firms."""
        parts: dict[str, list] = {"term": [], "mean": [], "constant_flag": [], "level": []}
        for row in saved.collect():
            parts[row["part"]].append(row)
        means = {r["name"]: r["value"] for r in parts["mean"]}
        levels = {f: tuple(r["level"] for r in parts["level"] if r["name"] == f) for f in FACTORS}
        stats = SampleStats(tuple(r["name"] for r in parts["constant_flag"]), means["ceo_age"], means["labor_avg"])
        return GrowthModel(tuple((r["name"], r["value"]) for r in parts["term"]), stats, levels)

    def probability(self, rows: DataFrame) -> Column:
        """Probability of fast growth; null if a term is null or a category's level is new."""
        used = sorted({c for term, _ in self.terms for c in dz.term_columns(term)})
        known = F.lit(True)
        for c in used:
            level = F.col(c).cast("string").isin(list(self.levels[c])) if c in self.levels else dz.factor_value(rows, dz.Factor(c)).isNotNull()
            known &= F.coalesce(level, F.lit(False))
        return F.when(known, sigmoid(dz.linear_predictor(rows, self.terms)))


def fit_growth_model(spark: SparkSession, data_dir: str, table: str = "cohort_years", penalty: float = LAMBDA) -> GrowthModel:
    """Lasso logit of fast growth on the study sample of ``table``; firms with a null term are left out."""
    features, stats = growth_features(spark, data_dir, table)
    # Of equal terms the first one in byte order gets the coefficient.
    terms = sorted(resolved_terms(features)["LASSO"], key=str.encode)
    names = [f"t{i}" for i in range(len(terms))]
    rows = features.select("fast_growth", *[dz.term_value(features, t).alias(n) for t, n in zip(terms, names)])
    fit = md.lasso_path(rows, "fast_growth", names, [penalty], merge_equal=True)
    (_, intercept, scaled), = fit["path"]
    raw = [scaled[n] / sd if sd > 0 else 0.0 for n, sd in zip(names, fit["sds"])]
    start = math.nan if intercept is None else intercept - math.fsum(b * m for b, m in zip(raw, fit["means"]))
    levels = {f: tuple(found) for f, found in factor_levels_of(features).items()}
    return GrowthModel(((dz.INTERCEPT, float(start)), *zip(terms, map(float, raw))), stats, levels)


def score_cohort(panel: DataFrame, model: GrowthModel, base: int) -> DataFrame:
    """comp_id and ``p`` of every firm whose sales in year ``base`` lie in the study's size window."""
    firms = panel.where(F.col("year") == base).withColumn("sales", adjust_sales("sales")).where(size_window("sales"))
    rows = with_sample_stats(firm_features(panel, firms, base), model.stats, base)
    return rows.select("comp_id", model.probability(rows).alias("p"))


def score_next_cohort(spark: SparkSession, data_dir: str, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """Next year's firms with their probability of fast growth, the decision, and what became of them where known."""
    base = BASE_YEAR + 1
    model = GrowthModel.load(fit_growth_model(spark, data_dir).save(spark))
    panel = study_panel(spark, data_dir, "cohort_years", last=base + 1)
    scores = score_cohort(panel.where(F.col("year") <= base), model, base)
    outcome = study_rows(panel, base=base, target=base + 1).select("comp_id", "fast_growth")
    return scores.join(outcome, "comp_id", "left").select("comp_id", "p", (F.col("p") >= accept_from).alias("accept"), "fast_growth")
