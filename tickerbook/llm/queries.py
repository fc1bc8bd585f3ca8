"""The operators applied to the stored tables `documents`, `labels`, `embeddings` and `pages` of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm import lexical_search, line_dedup, near_duplicates, packing, rank_bpe, substring_dedup, token_files, toxicity, url_filter, vector_dedup, vector_search
from tickerbook.llm.shared import shared_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 20 words or more that stand earlier are removed."""
    return substring_dedup.remove_repeats(documents(spark, folder), with_text=False)


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the lines that ten documents or more share."""
    return line_dedup.drop_common_lines(documents(spark, folder), with_text=False)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a classifier that never saw a quarter of the ids."""
    scored = toxicity.score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumnRenamed("toxicity_score", "score")


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def round_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Check values of every document's byte-level ids and of the text that they decode to."""
    return rank_bpe.encode_and_decode(documents(spark, folder), with_outputs=False)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder), with_ids=False)


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a compressed token file set and return what the files hold."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(documents(spark, folder), path)
    return token_files.read_tokens(spark, path, with_ids=False)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
