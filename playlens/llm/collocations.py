"""Finds phrases whose words belong together, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, over and over. Words are
counted from the start; a longer phrase joins in as soon as both phrases that
make it up, without its last and without its first word, have reached the threshold, and is counted until each shard
was scanned once since then. So lengths overlap, and a phrase that cannot be frequent
is never counted.

Counts are kept by a hash of the phrase, packed in sorted lists, and the set of
frequent phrases is a bitmap of fixed size. Both can only take a phrase for more
frequent than it is. A last scan counts the phrases found by their text.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_path

#: Bits of a phrase's hash, and of its place in the bitmaps (8 MB each).
KEY, PLACE = 48, 26
#: A block of coded text ends after so many words.
BLOCK = 1_000_000
#: Parts the counts are dealt into: at least so many, and one for so many words.
PARTS, PER_PART = 64, 4_000_000
#: Between pieces of text; UTF-8 never holds this byte.
CUT = b"\xff"
_PIECES = bytes(b + 32 if 65 <= b <= 90 else CUT[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words with CUT after each piece."""
    return ((text or "").encode().translate(_PIECES) + CUT).replace(CUT, b" " + CUT + b" ").split()


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one language: its distinct words with their hashes, and the text as places among them."""
    import xxhash

    def places() -> defaultdict[bytes, int]:
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        index[CUT]  # takes place 0
        return index

    def row(lang: str, index: dict[bytes, int], codes: list[np.ndarray]) -> pa.RecordBatch:
        seed, text = zlib.crc32(lang.encode()), np.concatenate(codes)
        keys = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in index), np.uint64, len(index)) >> np.uint64(64 - KEY)
        words = pa.array([b"", *list(index)[1:]], pa.binary()).cast(pa.string())
        lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (words, pa.array(keys.astype(np.int64)), pa.array(text))]
        return pa.record_batch([pa.array([lang]), pa.array([np.count_nonzero(text)]), *lists], names=["lang", "n", "words", "keys", "codes"])

    indexes, texts, sizes = defaultdict(places), defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = words_of(text)
            texts[lang].append(np.fromiter(map(indexes[lang].__getitem__, words), np.int32, len(words)))
            sizes[lang] += len(words)
            if sizes[lang] > BLOCK:
                yield row(lang, indexes.pop(lang), texts.pop(lang))
                sizes[lang] = 0
    for lang in texts:
        yield row(lang, indexes[lang], texts[lang])


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising keys as steps, lowest bytes first: the high ones are nearly all zero."""
    both = np.stack([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)])
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(both.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    steps, counts = np.ascontiguousarray(planes.T).view(np.uint64).reshape(2, -1)
    return np.stack([np.cumsum(steps, dtype=np.uint64), counts])


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's place in a bitmap is set."""
    place = keys >> np.uint64(KEY - PLACE)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(keys: np.ndarray, codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length the hash of the phrase at each place, and whether it lies within one piece."""
    word, inside = keys[codes], codes > 0
    phrase, whole = word, inside
    for length in range(1, longest + 1):
        yield length, phrase, whole
        mixed = (phrase[:-1] ^ _GOLDEN) * _GOLDEN + word[length:]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        phrase, whole = (mixed ^ (mixed >> np.uint64(32))) >> np.uint64(64 - KEY), whole[:-1] & inside[length:]


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            lang, words, keys, codes = (batch.column(c)[i] for c in ("lang", "words", "keys", "codes"))
            yield lang.as_py(), words.values, keys.values.to_numpy().astype(np.uint64), codes.values.to_numpy()


def _bitmaps(packed: dict[int, bytes]) -> dict[int, np.ndarray]:
    return {n: np.frombuffer(zlib.decompress(b), np.uint8) for n, b in packed.items()}


def _merge(parts: int, least: int):
    """Sums the lists of one part; ``active`` is the part's piece of the bitmap of phrases with at least ``least``."""

    def merge(rows: pa.Table) -> pa.Table:
        keys, counts = np.concatenate([_unpack(d) for d in rows.column("data").to_pylist()], axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts[order], first)
        width, bits = (1 << PLACE) // parts, np.zeros((1 << PLACE) // parts, np.uint8)
        bits[((keys[counts >= least] >> np.uint64(KEY - PLACE)) % np.uint64(width)).astype(np.int64)] = 1
        active = zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
        return pa.table({"length": rows.column("length")[:1], "part": rows.column("part")[:1],
                         "data": pa.array([_pack(keys, counts)]), "active": pa.array([active])})

    return merge


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in their language, and each language's size.

    The first table has lang, phrase (words joined by a space), length and n, the second lang
    and n, the number of words. Rows of ``docs`` (lang, text) without a language share ``und``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "coded")
    (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
     .mapInArrow(_code, "lang string, n long, words array<string>, keys array<long>, codes array<int>")
     .withColumn("_at", F.monotonically_increasing_id())
     .withColumn("shard", (F.col("_at") + F.shiftright("_at", 33)) % shards).drop("_at")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    schema = "lang string, n long, words array<string>, keys array<long>, codes array<int>, shard long"
    blocks = spark.read.schema(schema).parquet(path)
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    parts = max(PARTS, 1 << (total // PER_PART).bit_length())
    columns = ["lang", "words", "keys", "codes"]

    def scan(shard: int, lengths: range, now: dict[int, bytes], then: dict[int, bytes]) -> DataFrame:
        """Counts phrases of some lengths that joined in since the shard's last scan."""
        shared = spark.sparkContext.broadcast((now, then))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, then = map(_bitmaps, shared.value)
            for _, _, words, codes in _arrays(batches):
                pairs: dict[int, np.ndarray] = {}  # whether both phrases that a longer one is made of are frequent, now and then
                for length, keys, whole in _phrases(words, codes, lengths[-1]):
                    if length in lengths:
                        fresh = keys[whole if length == 1 else whole & pairs[0] & ~pairs[1]]
                        found, n = np.unique(fresh, return_counts=True)
                        ends = np.searchsorted(found >> np.uint64(KEY - parts.bit_length() + 1), np.arange(parts + 1))
                        some = np.flatnonzero(np.diff(ends))
                        lists = [_pack(found[ends[p]:ends[p + 1]], n[ends[p]:ends[p + 1]]) for p in some]
                        yield pa.record_batch([pa.array(np.full(len(some), length, np.int32)), pa.array(some.astype(np.int32)),
                                               pa.array(lists, pa.binary())], names=["length", "part", "data"])
                    if length + 1 in lengths:
                        for i, bits in enumerate((now, then)):
                            seen = _has(bits[length], keys) if length in bits else np.zeros(len(keys), bool)
                            pairs[i] = seen[:-1] & seen[1:]

        return (blocks.where(F.col("shard") == shard).select(columns)
                .mapInArrow(count, "length int, part int, data binary"))

    counts, active, before = None, {}, [{} for _ in range(shards)]
    for cycle in range(longest):
        # After as many cycles as it has words, every phrase of a length was counted in all shards.
        for shard in range(shards):
            new = scan(shard, range(cycle + 1, longest + 1), active, before[shard])
            before[shard] = dict(active)
            rows = new if counts is None else counts.drop("active").union(new)
            counts = (rows.groupBy("length", "part")
                      .applyInArrow(_merge(parts, least), "length int, part int, data binary, active binary").checkpoint())
            # The pieces make up one bitmap of fixed size for each length.
            pieces = defaultdict(dict)
            for row in counts.select("length", "part", "active").toLocalIterator():
                pieces[row.length][row.part] = bytes(row.active)
            none = bytes((1 << PLACE) // parts // 8)
            for length, found in pieces.items():
                whole = b"".join(zlib.decompress(found[p]) if p in found else none for p in range(parts))
                active[length] = zlib.compress(whole, 1)

    shared = spark.sparkContext.broadcast(active)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active = _bitmaps(shared.value)
        for lang, words, keys, codes in _arrays(batches):
            for length, phrase, whole in _phrases(keys, codes, longest):
                at = np.flatnonzero(whole & _has(active[length], phrase)) if length in active else np.empty(0, np.int64)
                same = codes[at].astype(np.int64)
                for i in range(1, length):
                    same = np.unique(same * len(words) + codes[at + i], return_inverse=True)[1]
                _, first, n = np.unique(same, return_index=True, return_counts=True)
                text = [words.take(pa.array(codes[at[first] + i])) for i in range(length)]
                joined = pc.binary_join_element_wise(*text, " ") if length > 1 else text[0]
                yield pa.record_batch([pa.repeat(pa.scalar(lang), len(n)), joined, pa.array(np.full(len(n), length, np.int32)),
                                       pa.array(n)], names=["lang", "phrase", "length", "n"])

    exact = blocks.select(columns).mapInArrow(spell, "lang string, phrase string, length int, n long")
    return exact.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint(), sizes


def _words(phrase: Column | str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more they are than their parts.

    Words end at spaces and tabs, phrases at ``.,;:!?`` and line ends; A-Z are lower-cased. With a
    the phrase's count and l and r those of its two parts, a cut scores floor(10^6 a^2 / (l r));
    the weakest cut counts, the first one of equals. Phrases inside a longer one with at least ``covered``
    percent of their count are left out. Equal scores are ranked by count, then by UTF-8 bytes.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Null and empty
    texts hold no words, rows without a language share ``und``, repeated rows count each time.
    """
    counts, sizes = frequent_phrases(docs, longest, least)
    long = counts.where("length > 1").withColumnRenamed("n", "a")
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: _words("phrase", at, size)))))
    around = (long.where("length > 2").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    free = long.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))

    cuts = (free.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .withColumns({"left": _words("phrase", F.lit(1), F.col("k")), "right": _words("phrase", F.col("k") + 1, F.col("length") - F.col("k"))}))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    # Products of two counts need up to 32 digits, and six more for the factor.
    wide = {x: F.col(x).cast("decimal(16,0)") for x in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), wide["l"] * wide["r"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
