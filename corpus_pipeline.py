"""From raw documents to token ids: language, near-duplicates, benchmark passages, personal data, encoding.

Each stage takes what its predecessor kept, as written to Parquet, and every stage but the last
returns documents with the columns they came with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.llm import contamination, fingerprints, language, personal_data, pieces
from opsanalytics.llm.common import read
from opsanalytics.session import fresh_dir


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus declares; gibberish and other languages go."""
    return language.keep_identified(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return fingerprints.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and their length counted anew."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.token_table(docs)


STAGES = [
    ("language", identified_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark_passages),
    ("personal_data", masked_personal_data),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written to the shared state folder and read again."""
    docs, root = read(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(root, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
