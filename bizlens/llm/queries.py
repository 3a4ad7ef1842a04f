"""Corpus jobs: each reads a table of a data folder, runs one operator on all of it
and returns compact results (counts, digests and places instead of texts)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import (
    bpe,
    byte_repeats,
    decontaminate,
    fingerprint_grid,
    hash_tree,
    licenses,
    order_minhash,
    phrase_repeats,
    quality_lines,
    secret_index,
    vector_codes,
    warc,
)
from bizlens.session import new_run_path
from bizlens.sources.tables import read_table

#: Rank file used by the token jobs, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold."""
    folder = new_run_path(spark, "warc")
    pages = read_table(spark, base_dir, "pages")
    warc.write_archives(pages, folder)
    page_of = lambda record: F.regexp_extract(record, r"^<urn:page:(-?\d*)", 1).try_cast(pages.schema["page_id"].dataType)
    return warc.read_archives(spark, folder).select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier documents."""
    return byte_repeats.remove_repeated_bytes(read_table(spark, base_dir, "documents")).drop("kept")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without 50-word passages of earlier documents."""
    return phrase_repeats.remove_repeated_passages(read_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold, one row for each document and item."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return order_minhash.near_duplicate_classes(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality_lines.judge_documents(read_table(spark, base_dir, "documents")).drop("clean_text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of each document in 24 shards, and its shard if one is added."""
    tree = hash_tree.even_tree(regions=4, racks=3, shards=2)
    return hash_tree.place_documents(read_table(spark, base_dir, "documents"), tree, hash_tree.add_region(tree, 1.0))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in each document: counts, digest and list."""
    found = secret_index.find_secrets(read_table(spark, base_dir, "documents"))
    stated = [rule.kind for rule in secret_index.RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, stated),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(stated))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    tokens = bpe.read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.token_digests(read_table(spark, base_dir, "documents"), tokens)


def vector_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte code and coding error of each embedding."""
    return vector_codes.compress_vectors(read_table(spark, base_dir, "embeddings")).drop("label")


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document, and the component of near copies it belongs to."""
    return fingerprint_grid.near_copies(read_table(spark, base_dir, "documents"))
