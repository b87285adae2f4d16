"""Written intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from firmflow.sources.store import write_table

#: Free the shuffle files of a finished step at once; hand whole texts to Python workers in small batches.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` for a while; settings that this Spark version lacks are left out."""
    before = {}
    try:
        for key, value in values.items():
            old = spark.conf.get(key, None)
            try:
                spark.conf.set(key, value)
                before[key] = old
            except PySparkException:
                continue
        yield
    finally:
        for key, old in before.items():
            spark.conf.unset(key) if old is None else spark.conf.set(key, old)


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps read the table, so a lost executor costs no earlier step, and
    the disks do not fill up with the shuffle files of finished steps.
    """
    with _settings(df.sparkSession, _WRITING):
        return write_table(df, name)


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Input table ``name`` of ``data_dir``; any path that Spark reads will do."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
