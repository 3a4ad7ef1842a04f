"""Training-data pipeline: from raw documents to token ids.

Each stage takes all documents that the stage before it kept and returns those
to keep; the last returns token ids. ``run`` writes the result of each stage as
Parquet into the shared folder and reads it back, so a lost executor costs at
most the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bizlens.llm import bpe, decontaminate, order_minhash, quality_lines, secret_index
from bizlens.llm.queries import RANK_FILE
from bizlens.session import new_run_path
from bizlens.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    return quality_lines.keep_clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return order_minhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secret_index.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return bpe.encode_documents(docs, bpe.read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_run_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
