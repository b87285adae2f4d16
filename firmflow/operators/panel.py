"""Panel operators on (entity, period) tables.

The raw statements hold several filings per firm-year (repeats, restatements,
branch filings of a group filer). Everything downstream works on the current
panel, with exactly one row per firm-year. One group filer may hold a large
share of all rows, so the reduction is an aggregate (partial aggregation on
the map side collapses each hot firm-year before the shuffle) and never a
window that would gather a whole firm-year into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmflow.functions.nullsafe import finite, nan_to_null, safe_ratio


def _clean_floats(df: DataFrame, rule: Callable[[str], Column]) -> DataFrame:
    floating = (T.DoubleType, T.FloatType)
    return df.select(*[rule(f.name).alias(f.name) if isinstance(f.dataType, floating) else F.col(f.name) for f in df.schema.fields])


def normalise_nan(df: DataFrame) -> DataFrame:
    """Every double column with NaN replaced by null (NaN counts as missing)."""
    return _clean_floats(df, nan_to_null)


def finite_only(df: DataFrame) -> DataFrame:
    """Every double column with NaN and infinite values replaced by null, as the study's models need it."""
    return _clean_floats(df, finite)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("comp_id", "year"),
    order: Sequence[str] = ("filed_at", "sales"),
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls lowest).

    Implemented as ``max(struct(order..., rest...))`` per key, which Spark
    aggregates partially before the shuffle, so a key with millions of rows
    ships one row per map task. NaN in double columns becomes null first, so
    a NaN sales value ranks as missing. Remaining ties are broken by the other
    columns, which makes the result deterministic and idempotent.
    """
    clean = normalise_nan(df)
    keys = list(keys)
    order = list(order)
    rest = [c for c in clean.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    best = clean.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(
        *clean.columns
    )


def current_panel(statements: DataFrame) -> DataFrame:
    """Current firm x year panel: the latest filing per firm-year wins.

    Ties on ``filed_at`` go to the greater sales (missing sales lowest).
    """
    return latest_per_key(statements, ("comp_id", "year"), ("filed_at", "sales"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("comp_id", "year")) -> DataFrame:
    """Keys with two or more rows: row count, distinct rows, first/last filing, distinct sales.

    Distinct rows are counted by grouping on all columns first (partial
    aggregation again, so a hot key is spread over as many tasks as it has
    distinct rows), then summing per key. NaN counts equal to NaN and null to
    null, as grouping does.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("filed_at").alias("first_filed"),
        F.max("filed_at").alias("last_filed"),
        F.countDistinct(nan_to_null("sales")).alias("sales_values"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *keys,
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
        "first_filed",
        "last_filed",
        F.col("sales_values").cast("bigint"),
    )


def period_gaps(panel: DataFrame, entity: str = "comp_id", period: str = "year") -> DataFrame:
    """Per entity: first and last period, distinct periods, missing periods inside the span."""
    g = panel.groupBy(entity).agg(
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
        F.countDistinct(period).alias("n_years"),
    )
    n_missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint")
    return g.select(
        entity,
        "first_year",
        "last_year",
        F.col("n_years").cast("bigint"),
        n_missing.alias("n_missing"),
        (n_missing > 0).alias("has_gap"),
    )


def densify(
    panel: DataFrame,
    value_col: str = "sales",
    entity: str = "comp_id",
    period: str = "year",
    max_periods: int = 10_000,
) -> DataFrame:
    """Every entity paired with every period of the panel, ``present`` marking reported rows.

    The distinct periods form a short list (a few years, checked against
    ``max_periods``). Each entity's rows are packed into one small period ->
    value map with a single shuffle on the entity, and the period list is
    exploded against it, so no join and no pair table is built.
    """
    periods = [r[0] for r in panel.select(period).distinct().limit(max_periods + 1).collect()]
    if len(periods) > max_periods:
        raise ValueError(f"more than {max_periods} distinct periods; densify expects a short period list")
    periods = sorted(p for p in periods if p is not None)
    per_entity = panel.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(value_col)))).alias("_vals")
    )
    grid = per_entity.select(
        entity, "_vals", F.explode(F.array(*[F.lit(p) for p in periods])).alias(period)
    )
    return grid.select(
        entity,
        F.col(period).cast(panel.schema[period].dataType).alias(period),
        F.map_contains_key("_vals", F.col(period)).alias("present"),
        F.element_at("_vals", F.col(period)).alias(value_col),
    )


def lag_diff(
    panel: DataFrame,
    col: str,
    out: str,
    entity: str = "comp_id",
    period: str = "year",
    prev_period: str | None = None,
    strict_gap: bool = False,
) -> DataFrame:
    """``out`` = col minus its value in the entity's previous reported period.

    The previous period is the previous row of the entity, as a window
    partitioned by entity: after the panel reduction each entity holds one row
    per period, so partitions stay small. Gaps are allowed unless ``strict_gap``
    is set: then the row must be the one of the period just before, else null.
    """
    w = Window.partitionBy(entity).orderBy(period)
    before = F.lag(col).over(w)
    if strict_gap:
        before = F.when(F.lag(period).over(w) == F.col(period) - 1, before)
    res = panel.withColumn(out, F.col(col) - before)
    if prev_period:
        res = res.withColumn(prev_period, F.lag(period).over(w))
    return res


def pivot_periods(
    panel: DataFrame,
    cols: Sequence[str],
    base: int,
    target: int,
    entity: str = "comp_id",
    period: str = "year",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per entity reported in both periods, with ``<col>_base`` and ``<col>_target``.

    A conditional aggregate on the entity replaces the self-join of base and
    target rows: one shuffle, partially aggregated, and the period filter
    reaches the scan. ``carry`` columns come from the base-period row.
    """
    two = panel.where(F.col(period).isin(base, target))
    aggs = [F.max(F.when(F.col(period) == base, F.lit(1))).alias("_has_base"),
            F.max(F.when(F.col(period) == target, F.lit(1))).alias("_has_target")]
    for c in cols:
        aggs.append(F.max(F.when(F.col(period) == base, F.col(c))).alias(f"{c}_base"))
        aggs.append(F.max(F.when(F.col(period) == target, F.col(c))).alias(f"{c}_target"))
    if carry:
        aggs.append(F.max(F.when(F.col(period) == base, F.struct(*[F.col(c) for c in carry]))).alias("_base_row"))
    wide = two.groupBy(entity).agg(*aggs)
    wide = wide.where(F.col("_has_base").isNotNull() & F.col("_has_target").isNotNull()).drop("_has_base", "_has_target")
    if carry:
        wide = wide.select("*", *[F.col(f"_base_row.{c}").alias(c) for c in carry]).drop("_base_row")
    return wide


def relative_change(base: Column, target: Column) -> Column:
    """(target - base) / base; null when base is 0 or either side is null."""
    return safe_ratio(target - base, base)


def period_change(
    panel: DataFrame,
    cols: Sequence[str],
    base: int,
    target: int,
    entity: str = "comp_id",
    period: str = "year",
) -> DataFrame:
    """Long table (entity, measure, base_value, target_value, change) for entities in both periods."""
    wide = pivot_periods(panel, cols, base, target, entity, period)
    items = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}_base").cast("double").alias("base_value"),
            F.col(f"{c}_target").cast("double").alias("target_value"),
        )
        for c in cols
    ]
    long = wide.select(entity, F.explode(F.array(*items)).alias("_m")).select(entity, "_m.*")
    return long.withColumn("change", relative_change(F.col("base_value"), F.col("target_value")))
