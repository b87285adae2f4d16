"""Column profiling: null counts, distribution profiles, histograms, frequencies.

Many-column statistics are computed as one aggregation over a long
(column_name, value) view, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmflow.functions.nullsafe import nan_to_null
from firmflow.operators.ranks import count_values, null_safe_join, quantile, running_totals


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where the column is null, or NaN for floating columns."""
    c = F.col(name)
    if _is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count, share) for columns with missing values; NaN counts as missing.

    One aggregate computes all counts; the single result row is unpivoted.
    """
    total = F.count(F.lit(1)).alias("_total")
    counts = [F.count_if(missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(total, *counts)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("null_count")) for c in df.columns]
    long = wide.select("_total", F.explode(F.array(*items)).alias("_c")).select("_total", "_c.*")
    return long.where(F.col("null_count") > 0).select(
        "column_name", "null_count", (F.col("null_count") / F.col("_total")).alias("share")
    )


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (keep..., column_name, value) with value as double, NaN as null."""
    items = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias(value)) for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("_l")).select(*keep, "_l.*")


def distribution(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """n, mean, q1, median, q3, min, max, sd (sample) of ``value`` per group, over non-null values."""
    v, n = F.col("value"), F.col("n")
    counted = count_values(df.where(F.col(value).isNotNull()), group_cols, value, {"n": F.count(F.lit(1))})
    means = counted.groupBy(*group_cols).agg((F.sum(v * n) / F.sum(n)).alias("mean"))
    off = v - F.col("mean")
    ranked = null_safe_join(running_totals(counted, group_cols, ["n"]), means, group_cols)
    return ranked.groupBy(*group_cols, "mean").agg(
        F.sum(n).cast("bigint").alias("n"),
        *[quantile(q).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))],
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        F.sqrt(F.try_divide(F.sum(n * off * off), F.sum(n) - 1)).alias("sd"),
    ).select(*group_cols, "n", "mean", "q1", "median", "q3", "min", "max", "sd")


def equal_width_histogram(df: DataFrame, group_cols: Sequence[str], value: str, bins: int = 100) -> DataFrame:
    """Equal-width bins between each group's min and max, empty bins included.

    Bin of x = floor((x - lo) / w), the maximum in the last bin; a group with a
    single distinct value has one bin. The per-group range is one small
    aggregate (one row per group) joined back; counts are a grouped aggregate.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull())
    rng = vals.groupBy(*group_cols).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    joined = vals.join(rng, list(group_cols))
    raw_bin = F.floor((v - F.col("_lo")) / F.col("_w")).cast("int")
    bin_of = (
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .when(v == F.col("_hi"), F.lit(bins - 1))
        .otherwise(F.least(raw_bin, F.lit(bins - 1)))
    )
    counts = joined.groupBy(*group_cols, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(
        *group_cols,
        "_lo",
        "_w",
        F.explode(
            F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    out = grid.join(counts, [*group_cols, "bin"], "left")
    bin_lo = F.col("_lo") + F.col("bin") * F.col("_w")
    return out.select(
        *group_cols,
        F.col("bin").cast("int"),
        bin_lo.alias("bin_lo"),
        (bin_lo + F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value as text, n) for every non-null value of ``cols``; exact text match."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*items)).alias("_f")).select("_f.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def _count_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return count_values(to_long(df, cols), ["column_name"], "value", {"n": F.count(F.lit(1))})


def _missing_counts(counted: DataFrame) -> DataFrame:
    """Null rows per column; every column has a row."""
    return counted.groupBy("column_name").agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("missing"))


def five_number(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, q1, median, mean, q3, max and n_missing per column (NaN missing)."""
    counted = _count_columns(df, cols)
    v, n = F.col("value"), F.col("n")
    stats = running_totals(counted, ["column_name"], ["n"]).groupBy("column_name").agg(
        F.min(v).alias("min"),
        *[quantile(q).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))],
        (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.max(v).alias("max"),
    )
    out = _missing_counts(counted).join(stats, "column_name", "left")
    return out.select("column_name", "min", "q1", "median", "mean", "q3", "max", F.col("missing").alias("n_missing"))


DESCRIBE_PROBS = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def describe(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """n, missing, distinct, mean, seven quantiles, ``k`` lowest and highest distinct values per column."""
    counted = _count_columns(df, cols)
    v, n = F.col("value"), F.col("n")
    ranked = running_totals(counted.withColumn("d", F.lit(1)), ["column_name"], ["n", "d"])
    names = [f"p{round(q * 100):02d}" for q in DESCRIBE_PROBS]
    stats = ranked.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("n"),
        F.count(v).cast("bigint").alias("distinct"),
        (F.sum(v * n) / F.sum(n)).alias("mean"),
        *[quantile(q).alias(name) for name, q in zip(names, DESCRIBE_PROBS)],
        F.array_sort(F.collect_list(F.when(F.col("d_le") <= k, v))).alias("lowest"),
        F.array_sort(F.collect_list(F.when(F.col("d_le") > F.col("d_total") - k, v))).alias("highest"),
    )
    none = F.array().cast("array<double>")
    return _missing_counts(counted).join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).alias("n"),
        "missing",
        F.coalesce("distinct", F.lit(0)).alias("distinct"),
        "mean",
        *names,
        F.coalesce("lowest", none).alias("lowest"),
        F.coalesce("highest", none).alias("highest"),
    )


def overview(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """n_unique, missing_share, mean, sd, min, median, max and an equal-width histogram of every column.

    Values are counted once per column. The ranges, one row per column, are then
    broadcast to place the counted values in their bins, the maximum in the last.
    A column with one distinct value has all rows in the first bin; one without
    values has ``n_unique`` 0, ``missing_share`` 1 and nulls.
    """
    counted = _count_columns(df, cols)
    v, n = F.col("value"), F.col("n")
    stats = running_totals(counted, ["column_name"], ["n"]).groupBy("column_name").agg(
        F.count(v).alias("n_unique"), F.sum(n).alias("known"), (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.min(v).alias("min"), quantile(0.5).alias("median"), F.max(v).alias("max"),
    )
    width = (F.col("max") - F.col("min")) / bins
    place = F.when(v == F.col("max"), F.when(v == F.col("min"), 0).otherwise(bins - 1)).otherwise(
        F.least(F.floor(F.try_divide(v - F.col("min"), width)), F.lit(bins - 1))
    )
    off = v - F.col("mean")
    spread = counted.where(v.isNotNull()).join(F.broadcast(stats), "column_name").groupBy("column_name").agg(
        F.sqrt(F.try_divide(F.sum(n * off * off), F.sum(n) - 1)).alias("sd"),
        F.array(*[F.coalesce(F.sum(F.when(place == i, n)), F.lit(0)).cast("bigint") for i in range(bins)]).alias("histogram"),
    )
    missing_share = F.col("missing") / (F.col("missing") + F.coalesce("known", F.lit(0)))
    return _missing_counts(counted).join(stats, "column_name", "left").join(spread, "column_name", "left").select(
        "column_name", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"), missing_share.alias("missing_share"),
        "mean", "sd", "min", "median", "max", "histogram",
    )


def approx_distincts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, n_rows, approx_distinct) for every column, one HyperLogLog++ pass.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the error
    well inside 5 %. NaN counts as null; text is compared exactly.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in df.schema.fields:
        c = nan_to_null(f.name) if _is_floating(f.dataType) else F.col(f.name)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f.name))
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("approx_distinct")) for c in df.columns]
    return wide.select(F.col("_n").cast("bigint").alias("n_rows"), F.explode(F.array(*items)).alias("_c")).select(
        "_c.column_name", "n_rows", "_c.approx_distinct"
    )


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """(group..., q, n, value) with Spark's approximate percentile (rank error ~ n / accuracy)."""
    v = F.col(value)
    g = df.where(v.isNotNull()).groupBy(*group_cols).agg(
        F.count(v).cast("bigint").alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"),
    )
    items = [F.struct(F.lit(float(p)).alias("q"), F.col("_q")[i].alias("value")) for i, p in enumerate(probs)]
    return g.select(*group_cols, "n", F.explode(F.array(*items)).alias("_x")).select(*group_cols, "_x.q", "n", "_x.value")


def binned_mean(df: DataFrame, x: str, y: str, width: float = 0.5) -> DataFrame:
    """Per bin of width ``width`` on x (bin_lo = width * floor(x / width)): n, mean x, mean y."""
    bin_lo = (F.lit(width) * F.floor(F.col(x) / F.lit(width))).cast("double")
    return (
        df.where(F.col(x).isNotNull())
        .groupBy(bin_lo.alias("bin_lo"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(x).alias("mean_x"), F.avg(F.col(y).cast("double")).alias("mean_fast"))
    )
