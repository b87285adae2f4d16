"""What to make of stored model scores: calibrated probabilities, and whether one model really beats another."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.operators.evaluate import TUNING_KEYS, score_ladder
from firmflow.operators.ranks import count_values, null_safe_join
from firmflow.sources.firm_years import load_table
from firmflow.sources.store import write_table

#: Rows that one task calibrates at a time.
ROWS_PER_PART = 1_000_000
PAIR = ("model_a", "model_b")


def _pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring blocks (``low``, ``high``, ``n``, ``total``) until their means rise."""
    out: list[list[float]] = []
    for low, high, n, total in blocks.sort_values("low")[["low", "high", "n", "total"]].itertuples(index=False):
        while out and out[-1][3] * n >= total * out[-1][2]:
            low, n, total = out[-1][0], out[-1][2] + n, out[-1][3] + total
            out.pop()
        out.append([low, high, n, total])
    return pd.DataFrame(out, columns=["low", "high", "n", "total"]).astype({"n": "int64", "total": "int64"})


def calibration_maps(scores: DataFrame, keys: Sequence[str] = TUNING_KEYS) -> DataFrame:
    """The non-decreasing function of ``p`` closest to ``y`` in each group, as steps: keys, ``low``, ``high``, ``n``, ``total``.

    Its value is ``total / n`` from ``low`` to ``high``. Rows are counted per
    distinct score and pooled within slices of neighbouring scores first. Pooling
    the slices' steps again gives the same result as pooling all scores at once.
    NaN scores take no part.
    """
    keys = list(keys)
    counts = {"n": F.count(F.lit(1)), "total": F.sum(F.col("y").cast("long"))}
    rows = count_values(scores.where(~F.isnan("p") & F.col("p").isNotNull()), keys, "p", counts)
    steps = rows.select(*keys, "slice", F.col("value").alias("low"), F.col("value").alias("high"), "n", "total")

    def pool(part: pd.DataFrame) -> pd.DataFrame:
        out = _pooled(part)
        first = part.iloc[[0] * len(out)].reset_index(drop=True)
        return out.assign(**{c: first[c] for c in part.columns if c not in out.columns})[list(part.columns)]

    sliced = steps.groupBy(*keys, "slice").applyInPandas(pool, steps.schema).drop("slice")
    return sliced.groupBy(*keys).applyInPandas(pool, sliced.schema)


def calibrate(rows: DataFrame, maps: DataFrame, keys: Sequence[str] = TUNING_KEYS) -> DataFrame:
    """``rows`` with ``calibrated_p``, the group's map at ``p``: linear between steps, constant outside; null without a map or for NaN."""
    keys = list(keys)
    largest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    parts = largest // ROWS_PER_PART + 1
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    each = maps.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def at(part: pa.Table, steps: pa.Table) -> pa.Table:
        steps = steps.sort_by("low")
        p = part.column("p").to_numpy().astype(float)
        low, high, n, total = (steps.column(c).to_numpy() for c in ("low", "high", "n", "total"))
        found = np.interp(p, np.column_stack([low, high]).ravel(), np.repeat(total / n, 2)) if len(n) else np.full(len(p), np.nan)
        return part.drop_columns(["_part"]).append_column("calibrated_p", pa.array(found, mask=np.isnan(found)))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["calibrated_p double"])
    return dealt.groupBy(*keys, "_part").cogroup(each.groupBy(*keys, "_part")).applyInArrow(at, schema)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores as calibrated probabilities, by maps fitted on the out-of-fold scores and written for later use."""
    scores = load_table(spark, data_dir, "model_scores").select("comp_id", *TUNING_KEYS, "fold", "y", "p")
    maps = write_table(calibration_maps(scores.where("fold is not null")), "calibration_maps")
    return calibrate(scores.where("fold is null").drop("fold"), maps)


def _with_p_value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        z = (rows["difference"] / rows["std_error"].where(rows["std_error"] > 0)).abs()
        yield rows.assign(p_value=[None if math.isnan(v) else math.erfc(v / math.sqrt(2)) for v in z.astype(float)])


def auc_differences(scores: DataFrame) -> DataFrame:
    """Difference in AUC of every pair of models over the firms that both scored, with its standard error (DeLong).

    A firm's place under a model is the share of firms of the other class that
    it is ranked right against, ties counting half. The places average to the
    AUC, and the variance of their differences gives the error. Repeated scores
    of a firm are averaged; firms with differing labels are left out.
    """
    labels = scores.groupBy("comp_id").agg(F.min("y").alias("y"), F.max("y").alias("_other")).where("y = _other").drop("_other")
    firms = write_table(scores.groupBy("comp_id", "model").agg(F.expr("avg(DISTINCT p)").alias("p")).join(labels, "comp_id"), "firm_scores")
    a = firms.select("comp_id", "y", F.col("model").alias("model_a"), F.col("p").alias("p_a"))
    b = firms.select("comp_id", F.col("model").alias("model_b"), F.col("p").alias("p_b"))
    sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("p_a").alias("p")), F.struct(F.lit(-1).alias("sign"), F.col("p_b").alias("p"))))
    both = a.join(b, "comp_id").where("model_a < model_b").select("comp_id", "y", *PAIR, sides.alias("side")).select("comp_id", "y", *PAIR, "side.*")
    both = write_table(both, "paired_scores")
    ladder = score_ladder(both, [*PAIR, "sign"])
    below = F.try_divide(F.col("n_neg") - F.col("neg_ge") + F.col("neg") / 2, F.col("n_neg"))
    above = F.try_divide(F.col("pos_ge") - F.col("pos") / 2, F.col("n_pos"))
    places = ladder.select(*PAIR, "sign", "p", below.alias("below"), above.alias("above"))
    placed = null_safe_join(both, places, [*PAIR, "sign", "p"]).withColumn("place", F.when(F.col("y") == 1, F.col("below")).otherwise(F.col("above")))
    side = lambda sign: F.sum(F.when(F.col("sign") == sign, F.col("place")))
    firm = placed.groupBy("comp_id", "y", *PAIR).agg(side(1).alias("a"), side(-1).alias("b")).withColumn("d", F.col("a") - F.col("b"))
    of = lambda label, c: F.when(F.col("y") == label, F.col(c))
    found = firm.groupBy(*PAIR).agg(
        F.count(of(1, "y")).alias("n_pos"), F.count(of(0, "y")).alias("n_neg"), F.avg(of(1, "a")).alias("auc_a"), F.avg(of(1, "b")).alias("auc_b"),
        F.var_samp(of(1, "d")).alias("_pos"), F.var_samp(of(0, "d")).alias("_neg"),
    )
    error = F.sqrt(F.try_divide("_pos", "n_pos") + F.try_divide("_neg", "n_neg"))
    out = found.select(*PAIR, "n_pos", "n_neg", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"), error.alias("std_error"))
    return out.mapInPandas(_with_p_value, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema.fields) + ", p_value double")


def model_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's lead on the holdout could be chance: AUC differences of all pairs of models."""
    return auc_differences(load_table(spark, data_dir, "model_scores").where("fold is null").select("comp_id", "model", "y", "p"))
