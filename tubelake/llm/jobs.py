"""The training-data jobs: each applies one operator, with production parameters, to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.llm import (decontamination, filter_audit, language_id, language_model, line_dedup, mixing, personal_data, quality_rules,
                          repeated_passages, secrets, simhash, site_quality, vector_codes)
from tubelake.runtime import read_table


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, root, "documents"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that an earlier line stands for, and the characters left."""
    docs = read_table(spark, root, "documents").select("doc_id", "n_chars", "text")
    return line_dedup.drop_repeated_lines(docs, length_col="n_chars")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of a benchmark item, with the place of the best overlap."""
    return decontamination.benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data(read_table(spark, root, "documents"))


def classify_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is good and not toxic, with the rates of its source and language there."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return site_quality.site_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), good)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what stays."""
    return repeated_passages.remove_repeated_passages(read_table(spark, root, "documents")) \
        .withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are widely copied."""
    return secrets.find_secrets(read_table(spark, root, "documents"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a bigram model learned from most of them."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what the codes lose."""
    return vector_codes.encode_vectors(read_table(spark, root, "embeddings"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, told from its text alone."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove by language, under every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
