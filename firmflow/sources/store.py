"""Writing result tables to the shared work folder and reading them back.

A written table cuts the lineage of a long job (a lost executor recomputes
from the table, not from the raw files) and is what downstream jobs read.
Each call writes to a new folder; nothing existing is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmflow.session import fresh_path


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
    root: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` under a fresh folder named after ``name``; return the written table."""
    spark = df.sparkSession
    path = fresh_path(spark, name, root)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return read_written(spark, path, df, fmt)


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with the schema and column order of ``like``."""
    back = spark.read.schema(like.schema).format(fmt).load(path)
    return back.select(*like.columns)
