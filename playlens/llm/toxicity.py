"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters and digits that stand for
letters become plain letters. An Aho-Corasick automaton then finds all lexicon
stems in one pass. Hits inside exception phrases don't count, the summed
weights are set against the text's length, and a small logistic model turns
that into a probability. Lexicon and model are learned from labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits, signs and letters of other scripts that pass for Latin letters.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "к": "k", "м": "m", "о": "o", "р": "p", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "ј": "j",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
_FOLD = str.maketrans(LOOK_ALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
_WORD = re.compile(r"[^\W\d_]+")
#: Letters of a stem. Words that begin alike share a stem, whatever their endings.
#: Shorter words begin too many others, so they count only as whole words.
STEMS = range(4, 11)
#: A stem's least log-odds between toxic and other documents.
MIN_WEIGHT = 3
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish")


def fold(text: str) -> str:
    """Lower-cased text with look-alikes replaced, one character for each."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals lower to two characters
        low = "".join(c.lower()[:1] for c in text)
    return low.translate(_FOLD)


def stems(text: str | None) -> set[str]:
    """The beginnings of all words of at least four letters, and shorter words as they are."""
    words = set(_WORD.findall(fold(text or "")))
    return {w[:n] for w in words for n in STEMS if n <= len(w)} | {w for w in words if len(w) < STEMS.start}


@dataclass(frozen=True)
class Model:
    """Lexicon stems and weights, harmless phrases and the logistic coefficients."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            automaton.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        return automaton


def features(text: str | None, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Summed weight of the lexicon stems that words begin with, and that weight per length."""
    if not text or not len(matcher):
        return 0.0, 0.0
    folded, hits, harmless = fold(text), [], []
    for end, (size, weight) in matcher.iter(folded):
        start = end - size + 1
        if (weight is None or size < STEMS.start) and folded[end + 1:end + 2].isalpha():
            continue
        # Signs such as "$" fold to letters, so a word's start is judged on the text itself.
        if start == 0 or not text[start - 1].isalnum():
            (harmless if weight is None else hits).append((start, end, weight))
    total = sum(w for a, b, w in hits if not any(c <= a and b <= d for c, d, _ in harmless))
    return total, total / (1 + len(text) / 1000)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float, float]:
    """Logistic regression by Newton steps on features that may only raise the score."""
    x = np.column_stack([np.ones(len(x)), np.log1p(x)])
    used = [0, 1, 2]
    while True:
        own, w = x[:, used], np.zeros(len(used))
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(own @ w, -30, 30)))
            hessian = (own * (p * (1 - p))[:, None]).T @ own + ridge * np.eye(len(used))
            w = w - np.linalg.solve(hessian, own.T @ (p - y) + ridge * w)
        if min(w[1:], default=0) >= 0:
            return tuple(float(w[used.index(i)]) if i in used else 0.0 for i in range(3))
        del used[1 + int(w[1:].argmin())]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Model:
    """Learns a model from labelled documents.

    labels: doc_id and toxic (0 or 1); rows with nulls are left out. At most
    ``max_rows`` labelled documents are used, picked by a hash of their id.
    A lexicon stem occurs far more often in the toxic ones than elsewhere, and
    in more of them than chance would put any of a million stems. Its share of
    them doesn't matter, so that rare languages keep their stems. Without toxic
    rows the lexicon is empty.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample's size is bounded by max_rows, so it can be broadcast.
    rows = docs.join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic > 0].update(["", *stems(text)])
        words = list(seen[0] | seen[1])
        yield pa.record_batch([pa.array(words, pa.string()), *(pa.array([s[w] for w in words], pa.int64()) for s in seen)],
                              names=["word", "clean", "toxic"])

    counts = (rows.mapInArrow(count, "word string, clean long, toxic long").groupBy("word")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    n_clean, n_toxic = counts.where("word = ''").select("clean", "toxic").first() or (0, 0)
    if not n_toxic:
        return Model({}, (-5.0, 0.0, 0.0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    by_chance = math.log(1e6) / -math.log(n_toxic / (n_toxic + n_clean + 1))
    # Bounded by the words of the sample.
    found = (counts.where((F.col("toxic") >= by_chance) & (F.col("word") != ""))
             .select("word", weight.alias("weight")).where(f"weight > {MIN_WEIGHT}"))
    weights = {r.word: r.weight for r in found.collect()}
    # A stem stands for all longer ones that begin with it.
    shortest = {w: x for w, x in weights.items() if not any(w[:n] in weights for n in STEMS if n < len(w))}
    model = Model(shortest, (0.0, 0.0, 0.0))
    seen = rows.select(measured(model)("text").alias("x"), "toxic").select("x.*", "toxic").toPandas()
    return Model(model.weights, _fit(seen[["total", "density"]].to_numpy(), (seen["toxic"] > 0).to_numpy(float)))


def measured(model: Model) -> Callable[..., Column]:
    """A column function from text to the features total and density."""
    @F.pandas_udf("total double, density double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        matcher = model.matcher()
        return pd.DataFrame([features(t, matcher) for t in texts], columns=["total", "density"], dtype=float)

    return measure


def chance(model: Model) -> Column:
    """The probability from 0 to 1 that ``text`` is toxic."""
    a, b, c = model.coefficients
    seen = measured(model)("text")
    return 1 / (1 + F.exp(-(a + b * F.log1p(seen["total"]) + c * F.log1p(seen["density"]))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns with ``score`` from 0 to 1, which replaces a column of that name.

    Null and empty texts score as a text without lexicon words.
    """
    return docs.withColumn("score", chance(model))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Documents that score below the threshold, unchanged."""
    return docs.where(chance(model) < threshold)
