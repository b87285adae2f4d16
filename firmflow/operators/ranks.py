"""Ranks and running counts along the sorted values of a group, for groups of any size.

Rows are counted per group and distinct value, and the counts are dealt into
slices of neighbouring values by range partitioning. Slice borders follow the
data, so a slice stays small however the values cluster. Running totals are
taken inside slices, on top of a small table with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmflow.sources.store import write_table


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the keys appear once, from the left side."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def count_values(rows: DataFrame, keys: Sequence[str], value: str, counts: Mapping[str, Column], slices: int | None = None) -> DataFrame:
    """Written table (keys..., value, counts..., slice): the ``counts`` aggregates per group and distinct value.

    ``slices`` fixes the number of slices; by default Spark sizes them.
    """
    keys = list(keys)
    per_value = rows.groupBy(*keys, F.col(value).alias("value")).agg(*[c.alias(name) for name, c in counts.items()])
    order = [*keys, "value"]
    dealt = per_value.repartitionByRange(slices, *order) if slices else per_value.repartitionByRange(*order)
    # The slice number is only fixed once written: a second evaluation could draw other borders.
    return write_table(dealt.withColumn("slice", F.spark_partition_id()), "value_counts")


def running_totals(counted: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """:func:`count_values` rows with, per count ``c``, ``c_le`` (rows of the group up to this value) and ``c_total``.

    ``prev_value`` is the group's next lower value, null for the lowest. Null values are left out.
    """
    keys = list(keys)
    known = counted.where(F.col("value").isNotNull())
    inside = Window.partitionBy(*keys, "slice").orderBy("value")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = known.select(
        "*",
        F.lag("value").over(inside).alias("_prev"),
        *[F.sum(c).over(so_far).alias(f"_{c}_in") for c in names],
    )
    per_slice = known.groupBy(*keys, "slice").agg(F.max("value").alias("_top"), *[F.sum(c).alias(f"_{c}_sum") for c in names])
    slices = Window.partitionBy(*keys).orderBy("slice")
    lower = slices.rowsBetween(Window.unboundedPreceding, -1)
    whole = slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_slice.select(
        *keys,
        "slice",
        F.lag("_top").over(slices).alias("_prev_top"),
        *[F.coalesce(F.sum(f"_{c}_sum").over(lower), F.lit(0)).alias(f"_{c}_below") for c in names],
        *[F.sum(f"_{c}_sum").over(whole).alias(f"{c}_total") for c in names],
    )
    return null_safe_join(local, offsets, [*keys, "slice"]).select(
        *counted.columns,
        F.coalesce("_prev", "_prev_top").alias("prev_value"),
        *[(F.col(f"_{c}_in") + F.col(f"_{c}_below")).alias(f"{c}_le") for c in names],
        *[f"{c}_total" for c in names],
    )


def quantile(q: float, n: str = "n") -> Column:
    """Aggregate over :func:`running_totals` rows: the exact quantile, linear between the ranks around q (n - 1)."""
    at = F.lit(float(q)) * (F.col(f"{n}_total") - 1)

    def at_rank(rank: Column) -> Column:
        holds = (F.col(f"{n}_le") - F.col(n) <= rank) & (rank < F.col(f"{n}_le"))
        return F.max(F.when(holds, F.col("value"))).cast("double")

    low, high, part = at_rank(F.floor(at)), at_rank(F.ceil(at)), F.max(at - F.floor(at))
    return F.when(part == 0, low).otherwise(low * (1 - part) + high * part)
