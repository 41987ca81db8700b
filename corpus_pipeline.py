"""The training corpus, from raw documents to the final mix, stage by stage.

Each stage takes what the one before kept. It is stored before the next one
starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelake.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from tubelake.runtime import new_run_dir, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier line of the corpus stands for."""
    return line_dedup.drop_repeated_lines(docs, length_col="n_chars")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the training mix takes, with the number of copies of each."""
    return mixing.take_documents(docs)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", near_duplicates),
          ("benchmark decontamination", benchmark_leaks), ("source mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` and returns the mix."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
