"""Language identification with unigrams over a fixed vocabulary of pieces.

Every language has a probability for each piece of a public tokenizer's
vocabulary. A word's probability sums over all ways to cut it into pieces,
which a forward pass over its bytes computes for many words at once. Piece
probabilities are learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.common import on_texts

#: Words a task remembers before it starts afresh, and bytes it scores at once.
MEMORY, AT_ONCE = 500_000, 1 << 18
#: Runs of letters are words, as in the vocabulary's own rule for splitting text.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
#: All that a lower-cased word with its leading space can contain.
_IN_WORDS = re.compile(rb" ?[a-z\x80-\xff]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, however long."""
    return _WORD.findall((text or "").lower())


def _rolling(letters: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... letters of each row, modulo 2**64."""
    heads = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
    for i, column in enumerate(letters.T):
        heads[i + 1] = heads[i] * _BASE + column
    return heads


@dataclass(frozen=True)
class Pieces:
    """All pieces of a vocabulary that can occur in a word, and all single bytes, so that every word can be cut."""

    #: In ascending order; a piece's number is its place.
    hashes: np.ndarray
    #: _BASE to the power of 0, 1, ... up to the longest piece's length.
    powers: np.ndarray

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> Pieces:
        kept = {p for p in [*(bytes([b]) for b in range(256)), *vocabulary] if p and _IN_WORDS.fullmatch(p)}
        hashes = [_rolling(np.frombuffer(p, np.uint8)[None])[-1, 0] for p in kept]
        return cls(np.unique(np.array(hashes, np.uint64)), _BASE ** np.arange(max(map(len, kept)) + 1, dtype=np.uint64))

    def ends(self, letters: np.ndarray) -> Iterator[np.ndarray]:
        """For each end byte the numbers of the pieces of length 1, 2, ... there; the number after the last means none."""
        heads = _rolling(letters)
        for end in range(1, len(heads)):
            first = max(0, end - len(self.powers) + 1)
            hashes = heads[end] - heads[first:end][::-1] * self.powers[1:end - first + 1, None]
            at = np.searchsorted(self.hashes, hashes)
            yield np.where(self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes, at, len(self.hashes))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long words: their positions and their bytes with a leading space, a row for each."""
    coded = [b" " + w.encode() for w in words]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    for size in np.unique(sizes).tolist():
        every, step = np.flatnonzero(sizes == size), max(1, AT_ONCE // size)
        for at in (every[i:i + step] for i in range(0, len(every), step)):
            yield at, np.frombuffer(b"".join([coded[i] for i in at]), np.uint8).reshape(-1, size)


def forward(size: int, ends: Iterable[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """For each byte position, word and language the log of the summed probability of all cuts up to it.

    chance: log probabilities, a row for each piece and a column for each language.
    """
    sums = None
    for end, found in enumerate(ends, 1):
        if sums is None:
            sums = np.zeros((size + 1, found.shape[1], chance.shape[1]))
        ways = chance[found] + sums[end - len(found):end][::-1]
        top = ways.max(0)
        sums[end] = top + np.log(np.exp(ways - top).sum(0))
    return sums


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    pieces: Pieces
    #: Log probabilities: a row for each piece and one for none, a column for each language.
    chance: np.ndarray

    def log_chances(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)))
        for at, letters in by_length(words):
            out[at] = forward(letters.shape[1], self.pieces.ends(letters), self.chance)[-1]
        return out


def learn(words: list[str], n: np.ndarray, pieces: Pieces, rounds: int = 3, smoothing: float = 0.1) -> np.ndarray:
    """Log probabilities of all pieces in one language, and of none, from how often each word occurs."""
    none = len(pieces.hashes)
    chance = np.append(np.full(none, -np.log(none)), -np.inf)
    for _ in range(rounds):
        seen = np.append(np.full(none, smoothing), 0.0)
        for at, letters in by_length(words):
            size, ends = letters.shape[1], list(pieces.ends(letters))
            before = forward(size, ends, chance[:, None])[:, :, 0]
            # The log of the summed probability of all cuts from a position on.
            after = np.full_like(before, -np.inf)
            after[size] = 0
            for end in range(size, 0, -1):
                found = ends[end - 1]
                ways, start = chance[found] + after[end], slice(end - len(found), end)
                after[start] = np.logaddexp(after[start], ways[::-1])
                share = np.exp(ways + before[start][::-1] - before[size]) * n[at]
                seen += np.bincount(found.ravel(), share.ravel(), none + 1)
        seen[none] = 0
        with np.errstate(divide="ignore"):
            chance = np.log(seen / seen.sum())
    return chance


def fit(docs: DataFrame, vocabulary: Iterable[bytes], per_language: int = 1_000) -> Model:
    """Learns from ``text`` and ``lang``; rows where either is null are left out.

    At most ``per_language`` texts of each language, picked by a hash of their
    id, are used, with all their words.
    """
    labelled = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    # One row for each language, as in the model itself.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("_size")))
    # About twice the rows wanted stay, so the window below sorts few, however frequent a language is.
    share = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    thinned = labelled.join(sizes, "lang").where(share * F.col("_size") < 2 * per_language + 100).drop("_size")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = thinned.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language).drop("_n").distinct()
    # Bounded by per_language and the number of languages.
    rows = docs.drop("lang").join(F.broadcast(picked), "doc_id").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen.setdefault(lang, Counter()).update(words_of(text))
        for lang, words in seen.items():
            yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string()),
                                   pa.array(words.values(), pa.int64())], names=["lang", "word", "n"])

    # The words of the picked texts, so bounded like those.
    counts = rows.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    pieces = Pieces.of(vocabulary)
    by_lang = {lang: learn(own["word"].tolist(), own["n"].to_numpy(float), pieces) for lang, own in counts.groupby("lang")}
    chance = np.stack(list(by_lang.values()), 1) if by_lang else np.empty((len(pieces.hashes) + 1, 0))
    return Model(tuple(by_lang), pieces, chance)


@on_texts
def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns with ``lang_pred`` and its probability ``score``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        index, chances = {}, np.empty((0, len(model.languages)))
        for batch in texts:
            if len(index) > MEMORY:
                index, chances = {}, chances[:0]
            places = [[index.setdefault(w, len(index)) for w in words_of(text)] if model.languages else [] for text in batch]
            chances = np.concatenate([chances, model.log_chances(list(index)[len(chances):])])
            out = []
            for at in places:
                if at:
                    total = chances[at].sum(0)
                    best = int(total.argmax())
                    out.append((model.languages[best], 1 / np.exp(total - total[best]).sum()))
                else:
                    out.append(("und", 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")
