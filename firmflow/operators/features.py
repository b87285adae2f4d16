"""Feature recipes of the fast-growth study, as Column expressions over panel rows.

Every rule keeps the study's missing-value semantics: a rule whose condition
is unknown yields null (see :mod:`firmflow.functions.nullsafe`). Recipes that
need a sample statistic (a mean for imputation, a variance test) compute it
in one small aggregate that is cross-joined back as a single broadcast row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.functions.nullsafe import cap_at, clamp, flag, floor_at, if_known, in_levels, known_flag, nan_to_null, safe_ratio
from firmflow.operators.growth import adjust_sales

# Profit-and-loss items divided by sales, and balance-sheet items divided by total assets.
PL_NAMES = ("extra_exp", "extra_inc", "extra_profit_loss", "inventories", "material_exp", "personnel_exp", "inc_bef_tax", "profit_loss_year")
BS_NAMES = ("intang_assets", "curr_liab", "fixed_assets", "liq_assets", "curr_assets", "share_eq", "subscribed_cap", "tang_assets")
# Ratios that cannot be negative: capped to [0, 1] with high / error flags.
UNIT_RATIOS = (
    "extra_exp_pl", "extra_inc_pl", "inventories_pl", "material_exp_pl", "personnel_exp_pl",
    "curr_liab_bs", "fixed_assets_bs", "liq_assets_bs", "curr_assets_bs", "subscribed_cap_bs", "intang_assets_bs",
)
# Ratios of either sign, mostly within [-1, 1]: clamped with low / high / zero flags and squares.
SIGNED_RATIOS = ("extra_profit_loss_pl", "share_eq_bs", "inc_bef_tax_pl", "profit_loss_year_pl")
# Assets that cannot be negative: flagged, clamped at 0 and summed to total assets.
ASSET_PARTS = ("intang_assets", "curr_assets", "fixed_assets")
# Fixed category levels of the model inputs.
GENDER_LEVELS = ("female", "male", "mix")
REGION_LEVELS = ("Central", "East", "West")
URBAN_LEVELS = (1, 2, 3)


def sales_mil_log(sales_adj: Column) -> Column:
    """ln(sales in millions) for positive sales, 0 for zero sales, null when unknown."""
    return F.when(sales_adj > 0, F.ln(sales_adj / F.lit(1_000_000.0))).when(sales_adj.isNotNull(), F.lit(0.0))


def size_features(df: DataFrame, sales: str = "sales") -> DataFrame:
    """sales_adj, ln_sales, sales_mil, sales_mil_log and its square."""
    adj = adjust_sales(sales)
    out = df.withColumn("sales_adj", adj)
    s = F.col("sales_adj")
    out = out.withColumns(
        {
            "ln_sales": F.when(s > 0, F.ln(s)).when(s.isNotNull(), F.lit(0.0)),
            "sales_mil": s / F.lit(1_000_000.0),
            "sales_mil_log": sales_mil_log(s),
        }
    )
    return out.withColumn("sales_mil_log_sq", F.col("sales_mil_log") * F.col("sales_mil_log"))


def age_and_new(df: DataFrame, d1: str = "d1_sales_mil_log", period: str = "year") -> DataFrame:
    """age, new and corrected growth ``d1``, applying the rules in order.

    1. age = period - founded_year, negative ages 0.
    2. new = 1 if age <= 1 else 0.
    3. new = 1 if the statement covers less than a full year.
    4. growth = 0 for new firms.
    5./6. missing growth: new = 1 and growth = 0.
    """
    age0 = F.col(period) - F.col("founded_year")
    out = df.withColumn("age", F.when(age0 < 0, F.lit(0)).otherwise(age0).cast("int"))
    out = out.withColumn("new", if_known(F.col("age") <= 1, F.lit(1), F.lit(0)))
    out = out.withColumn("new", if_known(F.col("balsheet_notfullyear") == 1, F.lit(1), F.col("new")))
    out = out.withColumn(d1, if_known(F.col("new") == 1, F.lit(0.0), F.col(d1)))
    out = out.withColumn("new", F.when(F.col(d1).isNull(), F.lit(1)).otherwise(F.col("new")).cast("int"))
    return out.withColumn(d1, F.coalesce(F.col(d1), F.lit(0.0)))


def size_growth(df: DataFrame, d1: str = "d1_sales_mil_log", limit: float = 1.5) -> DataFrame:
    """age2, sales_mil_log_sq, growth flags beyond +-limit, clamped growth and its square."""
    g = F.col(d1)
    out = df.withColumns(
        {
            "age2": F.col("age").cast("double") * F.col("age"),
            "sales_mil_log_sq": F.col("sales_mil_log") * F.col("sales_mil_log"),
            "flag_low_d1": flag(g < -limit),
            "flag_high_d1": flag(g > limit),
            "d1_mod": clamp(g, -limit, limit),
        }
    )
    return out.withColumn("d1_mod_sq", F.col("d1_mod") * F.col("d1_mod"))


def collapse_industry(col: str | Column = "ind2") -> Column:
    """Industry code collapse, each rule on the previous result: >56 -> 60, <26 -> 20, 36..54 -> 40, 31 -> 30, null -> 99."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.when(c > 56, F.lit(60)).otherwise(c)
    c = F.when(c < 26, F.lit(20)).otherwise(c)
    c = F.when((c > 35) & (c < 55), F.lit(40)).otherwise(c)
    c = F.when(c == 31, F.lit(30)).otherwise(c)
    return F.coalesce(c, F.lit(99)).cast("int")


def categoricals(df: DataFrame) -> DataFrame:
    """ind2_cat, foreign_management, gender_m, m_region_loc and urban_level."""
    return df.withColumns(
        {
            "ind2_cat": collapse_industry("ind2"),
            "foreign_management": (nan_to_null("foreign") >= 0.5).cast("double"),
            "gender_m": in_levels("gender", GENDER_LEVELS),
            "m_region_loc": in_levels("region_m", REGION_LEVELS),
            "urban_level": in_levels("urban_m", URBAN_LEVELS).cast("int"),
        }
    )


def asset_features(df: DataFrame, parts: Sequence[str] = ASSET_PARTS) -> DataFrame:
    """flag_asset_problem, assets clamped at 0 and total_assets_bs (null if any part is null).

    The flag is 1 if any part is negative, 0 if all are known and non-negative,
    else null: an unknown part can only be overruled by a negative one.
    """
    any_neg = None
    for p in parts:
        cond = F.col(p) < 0
        any_neg = cond if any_neg is None else (any_neg | cond)
    out = df.withColumn("flag_asset_problem", any_neg.cast("int"))
    out = out.withColumns({p: floor_at(p, 0.0) for p in parts})
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    return out.withColumn("total_assets_bs", total)


def ratios(df: DataFrame, pl_names: Sequence[str] = PL_NAMES, bs_names: Sequence[str] = BS_NAMES, sales: str = "sales") -> DataFrame:
    """``x_pl`` = x / sales (sign-adjusted sales) and ``x_bs`` = x / total_assets_bs (0 when the total is 0).

    Expects the clamped assets and total of :func:`asset_features`.
    """
    s = adjust_sales(sales)
    total = F.col("total_assets_bs")
    cols = {f"{x}_pl": safe_ratio(F.col(x), s) for x in pl_names}
    for x in bs_names:
        cols[f"{x}_bs"] = F.when(F.col(x).isNull(), F.lit(None).cast("double")).otherwise(
            if_known(total == 0, F.lit(0.0), safe_ratio(F.col(x), total))
        )
    return df.withColumns(cols)


def winsor_unit(df: DataFrame, cols: Sequence[str] = UNIT_RATIOS) -> DataFrame:
    """``c_flag_high`` (> 1), cap at 1, ``c_flag_error`` (< 0), floor at 0, in that order."""
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_flag_high", flag(F.col(c) > 1))
        out = out.withColumn(c, cap_at(c, 1.0))
        out = out.withColumn(f"{c}_flag_error", flag(F.col(c) < 0))
        out = out.withColumn(c, floor_at(c, 0.0))
    return out


def winsor_signed(df: DataFrame, cols: Sequence[str] = SIGNED_RATIOS) -> DataFrame:
    """``c_flag_low`` (< -1), floor, ``c_flag_high`` (> 1), cap, ``c_flag_zero`` (= 0) and ``c_quad``."""
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_flag_low", flag(F.col(c) < -1))
        out = out.withColumn(c, floor_at(c, -1.0))
        out = out.withColumn(f"{c}_flag_high", flag(F.col(c) > 1))
        out = out.withColumn(c, cap_at(c, 1.0))
        out = out.withColumn(f"{c}_flag_zero", flag(F.col(c) == 0))
        out = out.withColumn(f"{c}_quad", F.col(c) * F.col(c))
    return out


def with_sample_means(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Attach sample statistics (one aggregate row) to every row.

    The statistics row is a single row, so the cross join is a broadcast of
    one row and does not multiply the data.
    """
    stats = df.agg(*[e.alias(k) for k, e in exprs.items()])
    return df.crossJoin(F.broadcast(stats))


CEO_AGE_LO, CEO_AGE_HI = 25.0, 75.0


def raw_ceo_age(period_value: int | None = None) -> Column:
    """Years since the CEO's birth, at ``period_value`` or in the row's ``year``."""
    ref = F.lit(period_value) if period_value is not None else F.col("year")
    return (ref - F.col("birth_year")).cast("double")


def ceo_age(
    df: DataFrame, period_value: int | None = None, lo: float = CEO_AGE_LO, hi: float = CEO_AGE_HI, young: float = 40.0, mean: Column | None = None
) -> DataFrame:
    """CEO age with low/high/missing flags (before clamping), clamped, mean-imputed, and ``ceo_young``.

    ``period_value`` fixes the reference year; otherwise the row's ``year`` is used.
    ``mean`` replaces missing ages; by default it is the mean over ``df``.
    """
    out = df.withColumn("_age0", raw_ceo_age(period_value))
    out = out.withColumns(
        {
            "flag_low_ceo_age": known_flag(F.col("_age0") < lo),
            "flag_high_ceo_age": known_flag(F.col("_age0") > hi),
            "flag_miss_ceo_age": F.col("_age0").isNull().cast("int"),
            "_age_c": clamp("_age0", lo, hi),
        }
    )
    out = with_sample_means(out, {"_age_mean": F.avg("_age_c")}) if mean is None else out.withColumn("_age_mean", mean)
    out = out.withColumn("ceo_age", F.coalesce(F.col("_age_c"), F.col("_age_mean")))
    out = out.withColumn("ceo_young", flag(F.col("ceo_age") < young))
    return out.drop("_age0", "_age_c", "_age_mean")


def labor_impute(df: DataFrame, col: str = "labor_avg", mean: Column | None = None) -> DataFrame:
    """``<col>_mod`` with missing (null or NaN) replaced by ``mean`` (default: that of ``df``), and ``flag_miss_<col>``."""
    v = nan_to_null(col)
    out = df.withColumn("_lab", v)
    out = with_sample_means(out, {"_lab_mean": F.avg("_lab")}) if mean is None else out.withColumn("_lab_mean", mean)
    out = out.withColumns(
        {
            f"{col}_mod": F.coalesce(F.col("_lab"), F.col("_lab_mean")),
            f"flag_miss_{col}": F.col("_lab").isNull().cast("int"),
        }
    )
    return out.drop("_lab", "_lab_mean")


def constant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, variance, dropped): sample variance of each column; dropped when it is exactly 0.

    One aggregate row for all columns, unpivoted.
    """
    wide = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("variance")) for c in cols]
    long = wide.select(F.explode(F.array(*items)).alias("_v")).select("_v.*")
    return long.withColumn("dropped", F.coalesce(F.col("variance") == 0, F.lit(False)))
