"""Each corpus operator applied to the tables of one folder.

Every function takes (spark, root), reads ``{root}/<table>.parquet`` and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    collocations, decontamination, divergence, language, line_dedup, near_duplicates, neural_lm, packing,
    quality_rules, sharding, surrogates, tokens, toxicity,
)
from playlens.llm.common import in_fold, read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of equal row counts."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(rows, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Model:
    """Learned from labelled documents outside the held-out quarter."""
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 4))
    return toxicity.fit(docs, labels)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, root))
    return scored.select("doc_id", in_fold("doc_id", 4).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped, and a digest of what stays of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict on every document."""
    rows = quality_rules.ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
                       "failed")


def tokenize_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = tokens.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    coded = tokens.encode(read_table(spark, root, "documents"), ranks, digests=True)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def classify_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document and how many links of its text were tested and hold."""
    found = near_duplicates.classes(read_table(spark, root, "documents"))
    return found.select("doc_id", "class_id", "n_tested_links")


def identify_languages(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from labels outside the held-out quarter."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~in_fold("doc_id", 4)), tokens.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold("doc_id", 4).alias("held_out"), "lang_pred", "score")


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = neural_lm.fit(docs.where(~in_fold("doc_id", 7)))
    return neural_lm.score(docs, model).select(
        "doc_id", in_fold("doc_id", 7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def replace_personal_data(spark: SparkSession, root: str, key: str = "rotate this key for every release") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    done = surrogates.replace_personal_data(docs, key)
    return done.select("doc_id", F.size("entities").alias("n_entities"), "text", "entities")


def pack_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    with open(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = packing.pack(read_table(spark, root, "documents"), file.read())
    return pieces.select("doc_id", "start", F.expr("cast(octet_length(tokens) div 4 as long)").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and by which terms."""
    return divergence.audit(read_table(spark, root, "documents"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two or three words that belong together most, for each language."""
    return collocations.collocations(read_table(spark, root, "documents"))
