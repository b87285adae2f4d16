"""Corpus jobs over the tables of a data folder. Each has the form ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmflow.llm import byte_pairs, decontaminate, fingerprint, jaccard, licenses, mixture, repeats, resample, suffix_tree, token_counts, toxicity
from firmflow.llm.tables import read_documents, settled


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when 20-word passages seen earlier in the corpus are cut."""
    return repeats.repeat_digest(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: word 5-gram sets with a Jaccard similarity of 0.75 or more."""
    return jaccard.near_duplicates(read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "passages", "first_word", "last_word")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items found in documents, also where single words were replaced."""
    return decontaminate.find_overlaps(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 3, 1, 2 and one and a half times the corpus size."""
    return mixture.plan_mixture(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after half of each text is overwritten by the next one."""
    return fingerprint.edited_fingerprints(read_documents(spark, data_dir))


def section_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in every line of every document; the vocabulary lies in ``tokenizer_dir``, by default the one that TOKENIZER_DIR names."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.section_tokens(read_documents(spark, data_dir), f"file://{ranks}" if ranks.startswith("/") else ranks)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a suffix tree learned from six sevenths of them; the others are held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = suffix_tree.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much their words and word pairs resemble the benchmark's."""
    drawn = resample.importance_resample(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests; the vocabulary lies in ``tokenizer_dir``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_documents(spark, data_dir)
    ranks = byte_pairs.broadcast_ranks(docs, f"file://{path}" if path.startswith("/") else path)
    both = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks)
    digests = both.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    # Written here, as that hands texts, ids and bytes to the workers in small batches.
    return settled(digests, "token_digests")
