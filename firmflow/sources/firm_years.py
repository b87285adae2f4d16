"""Declared schema of the yearly statements table and its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from firmflow.session import table_path

# Column names and types of one filed statement, in table order.
FIRM_YEARS_DDL = (
    "comp_id bigint, year int, begin_date date, end_date date, filed_at timestamp, "
    "cogs double, amort double, curr_assets double, curr_liab double, extra_exp double, "
    "extra_inc double, extra_profit_loss double, finished_prod double, fixed_assets double, "
    "inc_bef_tax double, intang_assets double, inventories double, liq_assets double, "
    "material_exp double, net_dom_sales double, net_exp_sales double, personnel_exp double, "
    "profit_loss_year double, sales double, share_eq double, subscribed_cap double, "
    "tang_assets double, wages double, balsheet_flag int, balsheet_length int, "
    "balsheet_notfullyear int, founded_year int, exit_year int, ceo_count double, "
    "foreign double, female double, birth_year int, inoffice_days double, gender string, "
    "origin string, nace_main int, ind2 int, ind int, urban_m int, region_m string, "
    "founded_date date, exit_date date, labor_avg double"
)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

FIRM_YEARS_SCHEMA = T.StructType(
    [
        T.StructField(name, _TYPES[kind], True)
        for name, kind in (item.split() for item in FIRM_YEARS_DDL.split(","))
    ]
)

FIRM_YEARS_COLUMNS = [f.name for f in FIRM_YEARS_SCHEMA.fields]
DOUBLE_COLUMNS = [f.name for f in FIRM_YEARS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
INT_COLUMNS = [f.name for f in FIRM_YEARS_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]
STRING_COLUMNS = [f.name for f in FIRM_YEARS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
# Numeric columns described by the profiling jobs: every int and double column but the firm id.
NUMERIC_COLUMNS = [c for c in FIRM_YEARS_COLUMNS if c in DOUBLE_COLUMNS or c in INT_COLUMNS]

ENTITY = "comp_id"
PERIOD = "year"


def read_firm_years(spark: SparkSession, path: str) -> DataFrame:
    """Read statement files at ``path`` with the declared schema (no inference)."""
    return spark.read.schema(FIRM_YEARS_SCHEMA).parquet(path)


def load_firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``firm_years`` table of ``data_dir``."""
    return read_firm_years(spark, table_path(data_dir, "firm_years"))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other input table of ``data_dir`` (schema from the parquet footer)."""
    return spark.read.parquet(table_path(data_dir, name))
