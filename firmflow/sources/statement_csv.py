"""Statements from header CSV files, with a reject table for records that do not hold a statement.

Columns are matched by header name, so files may order them differently and may
carry further ones (such as a row number), which are dropped. Quoted text may
hold commas, doubled quotes and line breaks. A file is read by one task, since
a line break may lie inside a record; deal large exports over many files.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmflow.operators.panel import finite_only
from firmflow.sources.firm_years import FIRM_YEARS_SCHEMA
from firmflow.sources.store import write_table

RAW = "raw_record"
OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW,
    # Without this, records are only checked as far as the columns in use.
    "columnPruning": "false",
    "enableDateTimeParsingFallback": "false",
    "timeZone": "UTC",
}


@dataclass
class CsvImport:
    """``rows`` in the declared columns; ``rejects`` with the ``path`` of the file and the ``raw_record``."""

    rows: DataFrame
    rejects: DataFrame


def _headers(spark: SparkSession, paths: Sequence[str], threads: int = 16) -> list[tuple[str, ...]]:
    """Column names of each file, from its first line."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(path: str) -> tuple[str, ...]:
        at = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(at.getFileSystem(conf).open(at), "UTF-8"))
        try:
            return tuple(next(csv.reader([lines.readLine() or ""]), ()))
        finally:
            lines.close()

    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(first_line, paths))


def _layout(header: tuple[str, ...], schema: T.StructType, path: str) -> T.StructType:
    """The declared types in the order of a file's header; columns that are not declared are read as text."""
    missing = [f.name for f in schema if header.count(f.name) != 1]
    if missing:
        raise ValueError(f"{path} must have each of these columns once: {', '.join(missing)}")
    declared = {f.name: f for f in schema}
    fields = [declared.get(name) or T.StructField(f"_extra_{i}", T.StringType()) for i, name in enumerate(header)]
    return T.StructType([*fields, T.StructField(RAW, T.StringType())])


def read_statement_csv(spark: SparkSession, path: str, schema: T.StructType = FIRM_YEARS_SCHEMA, missing: str = "NA") -> CsvImport:
    """Read the CSV files at ``path``; every record becomes a row or a reject, both written as tables.

    A record is rejected if it has too few or too many fields or a value that its
    declared type cannot hold. Text equal to ``missing`` and NaN or infinite numbers
    become null; other text is kept as it is, and an empty string is not null.
    """
    files = sorted(r.path for r in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect())
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, _headers(spark, files)):
        layouts.setdefault(header, []).append(file)
    names = [f.name for f in schema]
    parts = [
        spark.read.schema(_layout(header, schema, group[0])).options(**OPTIONS, nullValue=missing).csv(group)
        .select(*names, RAW, F.col("_metadata.file_path").alias("path"))
        for header, group in layouts.items()
    ]
    records = spark.createDataFrame([], T.StructType([*schema, T.StructField(RAW, T.StringType()), T.StructField("path", T.StringType())]))
    for part in parts:
        records = records.unionByName(part)
    # One pass over the text writes both tables.
    written = write_table(finite_only(records).withColumn("rejected", F.col(RAW).isNotNull()), "imported_statements", partition_by=["rejected"])
    return CsvImport(written.where(~F.col("rejected")).select(*names), written.where("rejected").select("path", RAW))
