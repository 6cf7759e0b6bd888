"""Finds benchmark passages in documents by winnowed word fingerprints.

Both sides keep the smallest 5-gram hash of every six consecutive 5-grams, so
any ten consecutive words they share leave at least one common fingerprint.
A join on fingerprints finds candidates; comparing the words around each
candidate confirms it and extends it to the whole shared passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN, GRAM = 10, 5
#: Slots of the filter that tells tasks which fingerprints the benchmark may
#: hold. Its size is fixed; a benchmark that outgrows it only filters less.
FILTER_SLOTS = 1 << 22

#: Digits, lower-case letters and all bytes of non-ASCII characters make words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))
_PRINTS = ("_span int, _print long, _at int, _before array<string>, _after array<string>")


def split_words(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A-Z; none for a null text."""
    return (text or "").encode().translate(_TO_WORDS).split()


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def fingerprints(words: list[bytes], short: list[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (span, gram size, positions, hashes): winnowed for full spans, all for short ones."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if len(words) >= SPAN:
        grams = gram_hashes(hashes, GRAM)
        windows = np.lib.stride_tricks.sliding_window_view(grams, SPAN - GRAM + 1)
        at = np.unique(windows.argmin(1) + np.arange(len(windows)))
        yield SPAN, GRAM, at, grams[at]
    for size in short:
        if len(words) >= size:
            grams = gram_hashes(hashes, size)
            yield size, size, np.arange(len(grams)), grams


def _found(words: list[bytes], short: list[int], wanted: np.ndarray | None) -> Iterator[tuple]:
    text = lambda part: [w.decode() for w in part]
    for span, size, at, grams in fingerprints(words, short):
        if wanted is not None:
            keep = wanted[grams % np.uint64(FILTER_SLOTS)]
            at, grams = at[keep], grams[keep]
        around = span - size
        for p, g in zip(at.tolist(), grams.view(np.int64).tolist(), strict=True):
            yield span, g, p, text(words[max(0, p - around):p][::-1]), text(words[p:p + span])


def _item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of every item; an item under ten words is one short window."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                rows += [(item, *x) for x in _found(words, [len(words)] if 0 < len(words) < SPAN else [], None)]
            yield _batch(rows, schema)
    schema = pa.schema([("item_id", pa.string()), *_PRINT_TYPES])
    named = items.select(F.col("item_id").cast("string"), "text")
    return named.mapInArrow(prints, f"item_id string, {_PRINTS}")


_PRINT_TYPES = [("_span", pa.int32()), ("_print", pa.int64()), ("_at", pa.int32()),
                ("_before", pa.list_(pa.string())), ("_after", pa.list_(pa.string()))]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _agreeing(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how much of it occurs in the benchmark, and where.

    Returns doc_id, text_key (a hash of the text), n_words, n_hit (words
    inside shared passages of ten words, or inside a whole shorter item),
    spans (word ranges found, end exclusive) and item_ids (strings, sorted).
    Null and empty texts have no words and no hits; an item without words
    never occurs. Items without an id count for n_hit and spans, but item_ids
    can't name them. Equal rows are all returned.
    """
    prints = _item_prints(items).distinct()
    # Both are bounded: one value per filter slot, and lengths below ten.
    slots = prints.select(F.pmod("_print", F.lit(FILTER_SLOTS)).alias("s")).distinct().toPandas()["s"]
    short = sorted(r[0] for r in prints.where(f"_span < {SPAN}").select("_span").distinct().collect())
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                # Span 0 marks the document's own row, which no fingerprint meets.
                rows.append((doc, key, len(words), 0, key, None, None, None))
                rows += [(doc, key, None, *x) for x in _found(words, short, shared.value)]
            yield _batch(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), *_PRINT_TYPES])
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    found = keyed.mapInArrow(scan, f"doc_id long, text_key long, n_words long, {_PRINTS}")
    items_side = prints.select("_span", "_print", "item_id", F.col("_before").alias("_item_before"),
                               F.col("_after").alias("_item_after"))
    met = found.join(items_side, ["_span", "_print"], "left")
    met = met.withColumns({"_left": _agreeing("_before", "_item_before"), "_right": _agreeing("_after", "_item_after")})
    gram = F.when(F.col("_span") == SPAN, GRAM).otherwise(F.col("_span"))
    hit = (F.col("_left") + F.col("_right") >= F.col("_span")) & (F.col("_right") >= gram)
    span = F.struct((F.col("_at") - F.col("_left")).alias("start"), (F.col("_at") + F.col("_right")).alias("end"))
    by_doc = met.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").cast("int").alias("_copies"),
        F.array_sort(F.collect_set(F.when(hit, span))).alias("spans"),
        F.array_sort(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", start, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.end))).alias("n"),
        F.greatest(a.end, s.end).alias("end")), lambda a: a.n.cast("long"))
    each = by_doc.withColumn("n_hit", covered).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return each.select("doc_id", "text_key", "n_words", "n_hit", "spans", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, unchanged."""
    hit = find_passages(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("_id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(hit, same, "left_anti")
