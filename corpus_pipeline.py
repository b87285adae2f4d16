"""The corpus pipeline: from raw documents to a mixed training set.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before it kept, and the folder of the input tables. ``run`` applies all
steps and writes every intermediate result, so a failure costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.llm.decontaminate import remove_contaminated
from firmflow.llm.jaccard import near_duplicates
from firmflow.llm.mixture import mix_sources
from firmflow.llm.repeats import remove_repeats
from firmflow.llm.tables import read_documents, settled
from firmflow.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold toxic passages, by a model learned from the labelled ones.

    Each row is judged by its own text, also without an id or with a repeated one.
    """
    return without_toxic(docs, fit_toxicity(docs, read_documents(spark, data_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id. Rows without an id stay."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document already has; a text that is cut gets a new length."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold passages of the benchmark."""
    return remove_contaminated(docs, read_documents(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training set: sources mixed to their weights, in shards."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
