"""Prepares a document corpus for training: filters, deduplicates and tokenizes it.

Each stage takes (spark, docs, root), where ``root`` holds the side tables, and
returns the documents that the next stage works on. The last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import decontamination, line_dedup, near_duplicates, queries, tokens, toxicity
from playlens.llm.common import read_table
from playlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labelled = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, labelled, root))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one already holds."""
    return line_dedup.drop_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, token ids and the bytes they decode to."""
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tokens.encode(docs, ranks, decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's rows are written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
