"""Corpus operators on tables with clashing column names, no rows, or very long texts."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from playlens.llm import decontamination, language, line_dedup, near_duplicates, quality_rules, sharding, surrogates, toxicity

NAMES = ["_drop", "_found", "_id", "_text", "_a", "_part", "_n", "_seen", "_row", "_other_columns", "n_words", "n_lines", "shard", "score",
         "entities", "lang_pred", "text_key", "failed", "a.b"]
# Made-up lexicon and languages.
TOXIC = toxicity.Model({"blorf": 5.0}, (-5.0, 4.0, 1.0))


def _operators(spark):
    words = spark.createDataFrame([(1, "the cat", "en"), (2, "kissa", "fi")], "doc_id long, text string, lang string")
    items = spark.createDataFrame([("i", "one two three")], "item_id string, text string")
    known = language.fit(words, [])
    return {
        "lines": lambda d: line_dedup.drop_shared_lines(d), "names": lambda d: surrogates.replace_personal_data(d, "key"),
        "rules": quality_rules.ledger, "passages": lambda d: decontamination.drop_contaminated(d, items),
        "copies": near_duplicates.keep_first, "toxic": lambda d: toxicity.score(d, TOXIC),
        "clean": lambda d: toxicity.drop_toxic(d, TOXIC), "languages": lambda d: language.identify(d, known),
        "shards": lambda d: sharding.assign_shards(d, ["doc_id"], 2),
    }


def test_clashing_columns_come_back_or_are_replaced(spark):
    docs = spark.createDataFrame([(1, "the shared cat line\nx"), (2, "the shared cat line\ny"), (3, None), (4, "")], "doc_id long, text string")
    crowded = docs.select(*[(F.col("doc_id") * 10).alias(n) for n in NAMES], "*")
    for name, operator in _operators(spark).items():
        plain, found = operator(docs), operator(crowded)
        new = set(plain.columns) - set(docs.columns)
        assert sorted(found.columns) == sorted({*crowded.columns, *new}), name
        rows = [r.asDict() for r in found.collect()]
        assert Counter(repr([r[c] for c in plain.columns]) for r in rows) == Counter(repr(list(r)) for r in plain.collect()), name
        assert all(r[c] == r["doc_id"] * 10 for r in rows for c in set(NAMES) - new), name


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for name, operator in _operators(spark).items():
        assert operator(docs).count() == 0, name


def test_time_grows_with_the_lines_of_a_text(spark):
    def seconds(lines):
        text = "\n".join(f"a shared line number {i}" for i in range(lines))
        docs = spark.createDataFrame([(1, text), (2, text + "\nown")], "doc_id long, text string")
        start = time.monotonic()
        found = {r.doc_id: (r.text == text, r.text == "own", r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()}
        assert found == {1: (True, False, 0), 2: (False, True, lines)}
        return time.monotonic() - start

    seconds(1000)
    assert seconds(80_000) < 4 * seconds(20_000) + 5


def test_numbers_are_permuted_among_their_length(spark):
    # All made-up six-digit numbers that begin with 4: a full range, in which random draws would never end.
    rows = spark.range(400_000, 500_000).select(F.lit("phone").alias("kind"), F.col("id").cast("string").alias("same"))
    found = surrogates.choose(rows, "key").agg(
        F.count("*"), F.count_distinct("surrogate"), F.min("surrogate"), F.max("surrogate"), F.count_if(F.col("same") == F.col("surrogate")))
    assert tuple(found.first()) == (100_000, 100_000, "400000", "499999", 0)
