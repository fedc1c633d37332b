"""Prepare a corpus for training: filter, de-duplicate, decontaminate, redact and mix documents.

Every stage takes the documents that the one before it kept and returns a DataFrame; ``run`` writes each
result to the shared folder and reads it again, so a lost executor repeats at most a stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import remove_contaminated
from millrace.llm.mixing import mixed_documents
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import keep_good
from millrace.llm.secret_scan import mask_secrets
from millrace.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the labels rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in a twentieth of their words or more."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, passwords and random strings; every document stays."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources have their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
