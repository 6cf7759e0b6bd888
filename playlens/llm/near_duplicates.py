"""Near-duplicate documents by weighted MinHash over five-word shingles.

A shingle that occurs w times in a text weighs w. Signatures follow BagMinHash:
every shingle owns a Poisson process over time and weight, cut into dyadic
strata of weight; a text sees the points below its weight, and each register
keeps the earliest. Two registers agree with the probability of the texts'
weighted Jaccard similarity. Bands of registers propose pairs, and the overlap
of the shingle multisets decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import NO_ID
from playlens.llm.sharding import number_rows
from playlens.session import checkpoint_root

#: Words of a shingle. Of 32 bands with 6 registers, at least one agrees for
#: 99.99 % of the pairs with similarity 0.8, and for 2 % of those with 0.3.
WORDS, BANDS, ROWS = 5, 32, 6
#: Texts signed together, so that a step of the loop serves many of them.
TOGETHER = 1024
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles and how often each occurs; a shorter text is one shingle."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(words) - size + 1 + i]) * _GOLDEN
        out ^= out >> np.uint64(29)
    return np.unique(out, return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int = BANDS * ROWS) -> np.ndarray:
    """A row for each text with the earliest time in each register.

    texts: hashes and weights. Equal weighted sets give equal rows, and a set
    without elements gives infinite times.
    """
    hashes, weights = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
    doc = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    limit = (np.log(registers) + 2) / np.maximum(1, np.bincount(doc, weights, len(texts)))
    # Stratum 0 holds weights up to 1, stratum k those from 2^(k-1) to 2^k.
    own = np.ceil(np.log2(weights)).astype(np.int64) + 1
    level = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    every = {"seed": mix(np.repeat(hashes, own) + level.astype(np.uint64) * _GOLDEN), "doc": np.repeat(doc, own),
             "width": 2.0 ** np.maximum(level - 1, 0), "low": np.where(level > 0, 2.0 ** (level - 1), 0),
             "weight": np.repeat(weights, own), "time": np.zeros(len(level))}
    best = np.full((len(texts), registers), np.inf)
    while len(every["seed"]):
        x = every
        while len(x["seed"]):
            seed = mix(x["seed"] + _GOLDEN)
            wait = -np.log((seed >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            x = x | {"seed": seed, "time": x["time"] + wait / (registers * x["width"])}
            near = x["time"] <= limit[x["doc"]]
            x = {k: v[near] for k, v in x.items()}
            point = mix(x["seed"] ^ _GOLDEN)
            seen = x["low"] + x["width"] * ((point >> np.uint64(32)).astype(float) * 2.0**-32) < x["weight"]
            register = ((point & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(best.ravel(), (x["doc"] * registers + register)[seen], x["time"][seen])
        # Texts with an empty register look further ahead; the points seen so far come again.
        missing = ~np.isfinite(best).all(1)
        limit[missing] *= 2
        every = {k: v[missing[every["doc"]]] for k, v in every.items()}
    return best


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, TOGETHER):
            batch = whole.slice(start, TOGETHER)
            bits = signatures([shingles(t) for t in batch.column("text").to_pylist()]).view(np.uint64)
            value = np.zeros((batch.num_rows, BANDS), np.uint64)
            for r in range(ROWS):
                value = mix((value + _GOLDEN) ^ bits[:, r::ROWS])
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
            bands = pa.ListArray.from_arrays(ends, pa.array(value.view(np.int64).ravel()))
            yield pa.record_batch([*batch.columns[:3], bands], names=["_doc", "_a", "_b", "bands"])


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text a set that holds a shingle's n-th occurrence as an element of its own."""
    for batch in batches:
        sets = []
        for text in batch.column("text").to_pylist():
            hashes, n = shingles(text)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            sets.append((np.repeat(hashes, n) + nth.astype(np.uint64) * _GOLDEN).view(np.int64))
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "items"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds the id to compare by and 128 bits that stand for the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(NO_ID)).cast("long"),
                             "_a": F.xxhash64(text), "_b": F.xxhash64(F.lit(1), text)})


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links lead to.

    Each round takes over the smallest label among linked nodes and then that
    label's own label, so rounds grow with the logarithm of a chain's length.
    """
    both = links.select("x", "y").union(links.select("y", "x")).distinct().checkpoint()
    labels = nodes.join(both.select(F.col("x").alias("node")).distinct(), "node").select("node", F.col("node").alias("label"))
    while True:
        near = both.join(labels, both["y"] == labels["node"]).groupBy("x").agg(F.min("label").alias("_near"))
        moved = (labels.join(near, labels["node"] == near["x"])
                 .select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("_to")))
        hop = moved.select(F.col("node").alias("_via"), F.col("_to").alias("_hop"))
        jumped = moved.join(hop, moved["_to"] == hop["_via"]).select("node", "_old", F.col("_hop").alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("_old != label").isEmpty():
            return labels


def _may_reach(texts: DataFrame, similarity: float) -> DataFrame:
    """x and y: every pair of ``texts`` (node, label, items) with different labels that can be similar enough.

    With the elements of all texts in one order, from rare to common, two similar
    texts share one of their first elements, and what follows the shared one must
    suffice for the overlap. No pair is left out that reaches the similarity.
    """
    each = texts.select("node", "label", F.size("items").alias("size"), F.explode("items").alias("element"))
    often = each.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (each.join(often, "element").groupBy("node", "label", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("common")))
    # Elements that no other text has come first, so only their number matters.
    alone = F.col("size") - F.size("common")
    first = F.floor((1 - similarity) * F.col("size") + 1e-9) + 1
    start = (ranked.withColumns({"alone": alone, "first": first}).where("first > alone")
             .select("node", "label", "size", "alone", F.posexplode(F.slice("common", F.lit(1), (F.col("first") - F.col("alone")).cast("int"))))
             .select("node", "label", "size", F.col("col.element").alias("element"), (F.col("alone") + F.col("pos")).alias("at"))
             .checkpoint())
    # A text needs fewer of its first elements to meet the longer ones.
    share = similarity / (1 + similarity)
    short = start.where(F.col("at") <= F.col("size") * (1 - 2 * share) + 1e-9).select("element", *(F.col(c).alias(f"_{c}") for c in ("node", "label", "size", "at")))
    after = F.least(F.col("size") - F.col("at"), F.col("_size") - F.col("_at"))
    return (start.join(short, "element")
            .where((F.col("label") != F.col("_label")) & (F.struct("_size", "_node") < F.struct("size", "node"))
                   & (F.col("_size") >= similarity * F.col("size")) & (after >= share * (F.col("size") + F.col("_size")) - 1e-9))
            .select(F.least("node", "_node").alias("x"), F.greatest("node", "_node").alias("y")).distinct())


def classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, text_a, text_b (hashes of the text), class_id and n_tested_links for every row.

    Two different texts are linked when their shingle multisets share at least
    ``similarity`` of their union; classes are what links connect, and class_id
    is the smallest doc_id inside. Equal texts always share a class, null and
    empty ones too. n_tested_links counts a text's confirmed links, not all similar
    pairs: inside a class, links that would join nothing new are not tested.
    """
    checkpoint_root(docs.sparkSession)
    docs = _keyed(docs.select("doc_id", "text"))
    signed = (docs.select("_doc", "_a", "_b", "text")
              .mapInArrow(_bands, "_doc long, _a long, _b long, bands array<long>"))
    # One node for each distinct text, however many copies it has.
    distinct = signed.groupBy("_a", "_b").agg(F.min("_doc").alias("_first"), F.any_value("bands").alias("bands"))
    nodes = number_rows(distinct, ["_first", "_a", "_b"])[0].withColumnRenamed("row_number", "node")
    rows = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = rows.groupBy("band", "value").agg(F.count("*").alias("inside")).where("inside > 1")
    shared = rows.join(buckets, ["band", "value"]).checkpoint()
    # A bucket's hub is the text that meets most others: of edited copies, the one nearest to the original.
    central = shared.groupBy("node").agg(F.struct(F.sum("inside"), -F.col("node")).alias("central"))
    hubs = shared.join(central, "node").groupBy("band", "value").agg(F.max_by("node", "central").alias("hub"))

    # Every text that shares a band with another, as a multiset of shingles.
    wanted = shared.select("node").distinct().join(nodes, "node").select("node", F.col("_first").alias("_doc"), "_a", "_b")
    items = (docs.select("_doc", "_a", "_b", "text").join(wanted, ["_doc", "_a", "_b"]).select("node", "text")
             .mapInArrow(_multisets, "node long, items array<long>").groupBy("node").agg(F.any_value("items").alias("items"))
             .checkpoint())

    def confirm(pairs: DataFrame) -> DataFrame:
        left = items.select(F.col("node").alias("x"), F.col("items").alias("_x"))
        right = items.select(F.col("node").alias("y"), F.col("items").alias("_y"))
        common = F.size(F.array_intersect("_x", "_y"))
        fits = F.least(F.size("_x"), F.size("_y")) >= similarity * F.greatest(F.size("_x"), F.size("_y"))
        both = pairs.join(right, "y").join(left, "x").where(fits)
        return both.where(common >= similarity * (F.size("_x") + F.size("_y") - common)).select("x", "y")

    # First each text against the hub of its bucket: a bucket of n texts gives n - 1 pairs.
    stars = (shared.join(hubs, ["band", "value"]).where("node != hub")
             .select(F.least("hub", "node").alias("x"), F.greatest("hub", "node").alias("y")).distinct())
    links = confirm(stars).checkpoint()
    labels = connected(nodes, links).checkpoint()
    # Then, where a bucket still spans several classes, all pairs across them that can be similar.
    now = (shared.join(labels, "node", "left").select("band", "value", "node", F.coalesce("label", "node").alias("label")))
    mixed = now.groupBy("band", "value").agg(F.min("label").alias("_a"), F.max("label").alias("_b")).where("_a != _b")
    open_texts = now.join(mixed, ["band", "value"], "left_semi").select("node", "label").distinct()
    more = confirm(_may_reach(items.join(open_texts, "node"), similarity)).checkpoint()
    if not more.isEmpty():
        links = links.union(more).distinct().checkpoint()
        labels = connected(nodes, links)

    degree = (links.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count("*").alias("n_tested_links")))
    first = nodes.select(F.col("node").alias("label"), F.col("_first").alias("class_id"))
    named = labels.join(first, "label").join(degree, "node", "left").select("node", "class_id", "n_tested_links")
    found = (nodes.join(named, "node", "left")
             .select("_a", "_b", F.coalesce("class_id", "_first").alias("class_id"),
                     F.coalesce("n_tested_links", F.lit(0)).alias("n_tested_links")))
    return (docs.select("doc_id", "_a", "_b").join(found, ["_a", "_b"])
            .select("doc_id", F.col("_a").alias("text_a"), F.col("_b").alias("text_b"),
                    F.nullif("class_id", F.lit(NO_ID)).alias("class_id"), "n_tested_links"))


def keep_first(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class, the one whose id names it; all columns stay."""
    found = classes(docs, similarity).where("doc_id <=> class_id")
    kept = found.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_doc"), F.col("text_a").alias("_a"),
                        F.col("text_b").alias("_b"), F.col("class_id").alias("_class"))
    # Repeated ids may hold several texts of a class: the smallest hash stays.
    one = kept.groupBy("_doc", "_class").agg(F.min(F.struct("_a", "_b")).alias("_t")).select("_doc", "_t.*")
    whole = _keyed(docs.select("doc_id", "text", F.struct("*").alias("_row")))
    return whole.join(one, ["_doc", "_a", "_b"]).dropDuplicates(["_doc", "_a", "_b"]).select("_row.*")
