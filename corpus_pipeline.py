"""Preparation of a training corpus: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept; `folder`
holds the tables `documents` and `labels`.  All stages but the last return the columns of
`documents`, with n_chars brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.llm import line_dedup, near_duplicates, packing, substring_dedup, toxicity
from tickerbook.llm.shared import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more share."""
    return line_dedup.without_common_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier."""
    return substring_dedup.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of `folder`, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
