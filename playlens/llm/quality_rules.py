"""Quality rules kept as a ledger of failure bits.

``ledger`` measures every document once and stores one bit for each rule it
fails. Policies are masks over those bits, so a new policy version, or the
question what a single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import SPACE, on_texts

SYMBOLS = r"[#*$%&|<>]"

#: Rule -> failing condition over the measurements. A rule's bit is its
#: position here: append new rules, never reorder them.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words AND n_symbols >= 10",
    "duplicate_lines": "10 * n_dup_lines > 5 * n_text_lines AND n_dup_lines >= 3",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "duplicate_lines", "word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame) -> DataFrame:
    """Adds the measurements the rules use; a null text has no words."""
    kept = docs.columns
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("_pieces", F.split("_text", f"[{SPACE}]", -1))
    docs = docs.withColumn("_words", F.filter("_pieces", lambda w: w != ""))
    docs = docs.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]")))
    docs = docs.withColumn("n_words", F.size("_words").cast("long"))
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.col("n_words").cast("int") - 3))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)]))
    docs = docs.withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    # Sorted by hash, equal windows are neighbours; most texts have none and skip the sort.
    found = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, found).otherwise(none))
    twice = F.filter("_sorted", lambda x, i: F.coalesce(
        (x.h == F.get("_sorted", i - 1).h) | (x.h == F.get("_sorted", i + 1).h), F.lit(False)))
    docs = docs.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x.i)))
    # A window covers three words, fewer if the next repeated one starts inside it.
    covered = F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3))))
    measures = {
        "word_chars": F.char_length("_text") - F.size("_pieces") + 1,
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_text_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, x: a + x),
    }
    # Filters on a generated column stay above it; on a plain column Spark would
    # push them down and repeat the whole chain of expressions for each use.
    once = F.inline(F.array(F.struct(F.col("n_words"), *[c.cast("long").alias(k) for k, c in measures.items()])))
    return docs.select(*kept, once)


@on_texts
def ledger(docs: DataFrame) -> DataFrame:
    """Measures each row and adds ``failed``, a long with one bit per failed rule.

    Every row is returned, equal rows too; an empty text fails ``few_words``.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes all rules of a policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those failing no other rule.

    The second count is what dropping the rule would bring back.
    """
    hit = F.col("failed").bitwiseAND(mask(POLICIES[policy]))
    patterns = rows.groupBy(hit.alias("_hit")).agg(F.count("*").alias("_n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    each = patterns.withColumn("_rule", F.explode(rules))
    fails = F.col("_hit").bitwiseAND(F.col("_rule.bit")) != 0
    return each.groupBy(F.col("_rule.rule").alias("rule")).agg(
        F.sum(F.when(fails, F.col("_n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("_hit") == F.col("_rule.bit"), F.col("_n")).otherwise(0)).alias("n_only"))
