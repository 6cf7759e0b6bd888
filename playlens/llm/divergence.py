"""Shows how the wording of each source differs from the others of its language.

Every source of a language is a distribution over the language's terms, and so is
the language itself. The divergence of two distributions is summed over all terms.
The terms that set a source apart are ranked by cells: terms with the same count in
the source and in the language diverge alike, so a value is worked out once for each
pair of counts, and only terms whose cell can reach the top are sorted.

All arithmetic is in whole numbers: a share is 1 plus a billion times its add-one
smoothed part, rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import checkpoint_root

#: ASCII letters in lower case and all characters beyond ASCII belong to terms; the rest parts them.
_TERM = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Distinct terms of all sources that a counting task holds before it passes them on.
HELD = 400_000
#: Up to so many sources a table with a row for each is sent to all tasks.
SMALL = 100_000
UNIT = 10**9


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TERM).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs (rows that hold the term), in parts that are still to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, rows, held = defaultdict(Counter), defaultdict(Counter), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in times.items():
                terms = pa.array(n, pa.binary()).cast(pa.string())
                names = [pa.repeat(pa.scalar(x, pa.string()), len(n)) for x in (lang, source)]
                inside = rows[lang, source]
                yield pa.record_batch([*names, terms, pa.array(n.values(), pa.int64()), pa.array([inside[t] for t in n], pa.int64())],
                                      names=["lang", "source", "term", "n", "docs"])
            times.clear()
            rows.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = terms_of(text)
                n = times[lang, source]
                held -= len(n)
                n.update(terms)
                rows[lang, source].update(set(terms))
                held += len(n)
                if held > HELD:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), three digits at a time so that nothing passes 64 bits."""
    out, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count + 1
    for _ in range(3):
        out = out * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return out + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, total: Column) -> Column:
    """The same for columns."""
    out, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        out, rest = out * 1000 + _div(rest * 1000, total), rest * 1000 % total
    return out + 1


def _sum_pairs(kept: DataFrame, shape: dict[str, tuple[dict[str, int], np.ndarray]]) -> DataFrame:
    """lang, source, item and value: the divergence of a source from another, summed over all terms.

    shape: per language the place and the smoothed total of every source. A task
    keeps one sum for each pair of sources, which is as many as there are results.
    """
    shared = kept.sparkSession.sparkContext.broadcast(shape)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                place, totals = shared.value[lang]
                rows = batch.filter(pa.array(langs == lang)).column("counts")
                inside = rows.flatten()
                sizes = np.diff(rows.offsets.to_numpy())
                counts = np.zeros((len(rows), len(place)), np.int64)
                columns = [place[s] for s in inside.field("source").to_pylist()]
                counts[np.repeat(np.arange(len(rows)), sizes), columns] = inside.field("n").to_numpy()
                value = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                step = max(1, 1_000_000 // len(place))
                for shares in (share(counts[at:at + step], totals) for at in range(0, len(rows), step)):
                    for own in range(len(place)):
                        value[own] += ((shares[:, own:own + 1] - shares) ** 2 // shares).sum(0)
        for lang, value in sums.items():
            names = pa.array(list(shared.value[lang][0]), pa.string())
            for own, row in enumerate(value):
                yield pa.record_batch([pa.repeat(pa.scalar(str(lang)), len(row)), pa.repeat(names[own], len(row)), names, pa.array(row)],
                                      names=["lang", "source", "item", "value"])

    parts = kept.select("lang", "counts").mapInArrow(add, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language in ``docs``.

    Terms are runs of letters, lower-cased in ASCII; a language keeps those that at
    least ``min_docs`` of its rows hold. With p the source's share of a term and q the
    other side's, a term's divergence is floor((p - q)^2 / q). Part ``pair`` ranks every other source of
    the language (q) by the sum over all kept terms, 0 without any. Part ``term`` ranks the
    ``top`` kept terms that the source holds more often than the language as a whole (q).
    Equal values are ranked by the item's UTF-8 bytes. Null text, lang and source are
    empty strings; repeated rows count as often as they occur. A language's sources
    must be few enough for all their pairs, which are part of the result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_source = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs").checkpoint())
    each = kept.select("lang", "term", "total", F.inline("counts"))

    # One row for each source, and the language's own totals.
    sizes = (docs.select("lang", "source").distinct()
             .join(each.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")), "lang", "left")
             .select("lang", "source", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("size", "terms", "lang_size")))
             .checkpoint())
    shape: dict[str, tuple[dict[str, int], list[int]]] = {}
    for row in sizes.collect():
        place, totals = shape.setdefault(row.lang, ({}, []))
        place[row.source] = len(totals)
        totals.append(row.size + row.terms)
    if sum(len(totals) for _, totals in shape.values()) <= SMALL:
        sizes = F.broadcast(sizes)

    sums = _sum_pairs(kept, {lang: (place, np.array(totals)) for lang, (place, totals) in shape.items()})
    others = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    # Cells: how many terms have the same counts, and so the same value.
    p, q = _share(F.col("n"), F.col("size") + F.col("terms")), _share(F.col("total"), F.col("lang_size") + F.col("terms"))
    cells = (each.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("inside")).join(sizes, ["lang", "source"])
             .withColumns({"p": p, "q": q}).where("p > q")
             .withColumn("value", _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))))
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ranked = (cells.groupBy("lang", "source", "value").agg(F.sum("inside").alias("inside"))
              .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
              .withColumn("above", F.sum("inside").over(falling) - F.col("inside")).where(F.col("above") < top)
              .select("lang", "source", "value"))
    reach = cells.join(ranked, ["lang", "source", "value"]).select("lang", "source", "n", "total", "value")
    terms = each.join(reach, ["lang", "source", "n", "total"]).select("lang", "source", F.col("term").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    first = terms.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= top)
    return pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)}).select(columns).union(first.select(columns))
