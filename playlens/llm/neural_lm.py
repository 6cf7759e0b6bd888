"""Scores texts with a log-bilinear language model.

Frequent words are classes of their own, all others share classes by their last
two bytes. The model predicts a word's class from the word before it; inside
a shared class, words follow their counts in the corpus. It is trained with
noise-contrastive estimation on the class pairs of the whole training corpus,
and one matrix product yields all normalised class probabilities. Word counts
beyond the most frequent words stay in Spark and meet the texts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import checkpoint_root

#: Classes for single words, shared classes, and words whose counts tasks hold.
OWN, SHARED, FREQUENT = 768, 256, 200_000
#: Ends every text; no word can hold a line feed.
END = b"\n"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*(text or "").encode().translate(_LOWER).split(), END]


def shared_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-2:]) % SHARED


def train(pairs: np.ndarray, size: int = 32, noise: int = 10, steps: int = 300, rate: float = 0.05,
          prior: float = 50.0) -> np.ndarray:
    """log10 probabilities of the next class (column) after each class (row).

    pairs: how often each class follows each. Noise-contrastive estimation
    tells true pairs from classes drawn by frequency; with all pair counts at
    hand its expectation is exact, so no noise is sampled. Each context also sees
    ``prior`` words drawn by frequency, which keeps rare contexts near that.
    """
    n = len(pairs)
    often = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * n)
    seen = pairs + prior * often
    before = seen.sum(1, keepdims=True)
    weight = np.sqrt(before + 1)  # rare contexts learn faster than by their counts
    rng = np.random.default_rng(0)
    values = [rng.normal(0, 0.1, (n, size)), rng.normal(0, 0.1, (n, size)), np.log(often)]
    moves = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        context, word, bias = values
        true = 1 / (1 + np.exp(-(context @ word.T + bias - np.log(noise * often))))
        slope = (seen * (1 - true) - noise * before * often * true) / weight
        for i, grad in enumerate((slope @ word, slope.T @ context, slope.sum(0))):
            mean, square = moves[i]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            values[i] = values[i] + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    logits = values[0] @ values[1].T + values[2]
    logits -= logits.max(1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)


@dataclass(frozen=True)
class Model:
    """train_tokens and distinct words; count and class of frequent words; class tables."""

    train_tokens: int
    distinct: int
    frequent: dict[bytes, tuple[int, int]]
    #: log10 of (count + 1 summed over a shared class's words, and 1 for all unseen ones).
    class_mass: np.ndarray
    next_class: np.ndarray
    #: Word counts of the whole training corpus: word, n.
    counts: DataFrame


def _look_up(tokens: list[bytes], frequent: dict[bytes, tuple[int, int]]) -> np.ndarray:
    """Two rows: each token's count, 0 where it is not frequent, and its class."""
    found = chain.from_iterable(frequent.get(w) or (0, shared_class(w)) for w in tokens)
    return np.fromiter(found, np.int64, 2 * len(tokens)).reshape(-1, 2).T


def fit(docs: DataFrame, frequent: int = FREQUENT) -> Model:
    """Learns from the whole text of every row. Null texts are empty: one end each."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens_of(text))
                if len(seen) > 300_000:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = (texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words by powers of two of their count tell from which count on they are few enough.
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    reach = np.searchsorted(np.cumsum([r.words for r in steps]), frequent, side="right")
    lowest = steps[reach - 1].step if reach else np.iinfo(np.int32).max
    top = counts.where((F.floor(4 * F.log2("n")) >= F.lit(int(lowest))) | (F.col("word") == F.lit(END))).toArrow()
    # The end comes first, so that it always has a class of its own.
    ranked = sorted(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True), key=lambda x: (x[0] != END, -x[1], x[0]))
    known = {w: (n, i if i < OWN else shared_class(w)) for i, (w, n) in enumerate(ranked)}
    own_words = spark.createDataFrame([(bytearray(w),) for w, _ in ranked[:OWN]], "word binary")
    crc = F.crc32(F.substring("word", -2, 2)) % SHARED
    mass = (counts.join(F.broadcast(own_words), "word", "left_anti").groupBy(crc.alias("c")).agg(F.sum(F.col("n") + 1).alias("n")))
    class_mass = np.ones(SHARED)
    for r in mass.collect():
        class_mass[r.c] += r.n
    lookup = spark.sparkContext.broadcast(known)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, frequent = OWN + SHARED, lookup.value
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                at = _look_up([END, *tokens_of(text)], frequent)[1]
                np.add.at(pairs, at[:-1] * size + at[1:], 1)
        found = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])

    # At most one row for each pair of classes reaches the driver.
    rows = texts.mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((OWN + SHARED) ** 2)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return Model(total, distinct, known, np.log10(class_mass), train(pairs.reshape(OWN + SHARED, -1)), counts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: doc_id, text_key, n_tokens, n_known, base_score and score.

    Both scores are log10 probabilities of the whole text and its end:
    base_score by add-one smoothed word counts, score by the model. Null texts
    are empty. Equal rows are all returned.
    """
    spark = docs.sparkSession
    parts = (model.train_tokens, model.distinct, model.frequent, model.class_mass, model.next_class)
    shared = spark.sparkContext.broadcast(parts)
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("word", pa.binary()), ("times", pa.int64()),
                        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, distinct, frequent, class_mass, next_class = shared.value
        unit = np.log10(total + distinct + 1)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            rows = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = tokens_of(text)
                counts, at = _look_up([END, *tokens], frequent)
                counts = counts[1:]
                logs, inside = np.log10(counts + 1.0), at[1:] >= OWN
                model = (next_class[at[:-1], at[1:]].sum() + logs[inside].sum() - class_mass[at[1:][inside] - OWN].sum())
                # The text's own row has a key no word can equal, spread over all tasks.
                rows.append((doc, key, b" %d" % key, None, len(tokens), int((counts > 0).sum()),
                             float(logs.sum() - unit * len(tokens)), float(model)))
                rare = Counter(tokens[i] for i in np.flatnonzero(counts == 0))
                rows += [(doc, key, w, n, None, None, None, None) for w, n in rare.items()]
            columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    rows = keyed.mapInArrow(scan, "doc_id long, text_key long, word binary, times long, n_tokens long, n_known long, "
                                  "base double, model double")
    joined = rows.join(model.counts, "word", "left")
    rare = F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))
    known = F.when(F.col("n") > 0, F.col("times"))
    sums = joined.groupBy("doc_id", "text_key").agg(
        F.count("n_tokens").cast("int").alias("_copies"), F.max("n_tokens").alias("n_tokens"),
        (F.sum(F.coalesce("n_known", known, F.lit(0)))).alias("_known"),
        F.sum(F.coalesce("base", F.lit(0.0)) + rare).alias("_base"), F.sum(F.coalesce("model", F.lit(0.0)) + rare).alias("_model"))
    each = sums.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return each.select("doc_id", "text_key", "n_tokens", F.expr("_known div _copies").alias("n_known"),
                       (F.col("_base") / F.col("_copies")).alias("base_score"), (F.col("_model") / F.col("_copies")).alias("score"))
