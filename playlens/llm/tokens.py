"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut into blocks. A block lists its distinct pre-tokens once, and
every document becomes positions in that list. The lists meet in one shuffle
by word, where a task encodes each of its distinct words once; the ids go
back to the blocks and are put in the places of the words. Memory is bounded
by the block, whatever the corpus holds.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cuts a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block ends after so many distinct words or characters of text.
BLOCK_WORDS, BLOCK_CHARS = 300_000, 16_000_000
#: Into so many parts a block's word list is dealt, by a hash of the word.
PARTS = 64
#: Words an encoding task remembers before it starts afresh.
MEMORY = 1_000_000
#: Marks the rows of documents, and the one with the places of a block's words.
DOCUMENT, ORDER = -1, -2


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken file on the machine that plans the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: pa.Array) -> bytes:
    table = pa.record_batch([values], names=["x"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(table)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch().column(0)


def _pack_places(places: list[int]) -> bytes:
    """Lowest bytes first, then the next: the high ones are nearly all zero."""
    planes = np.array(places, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor().compress(planes.tobytes())


def _unpack_places(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block a row for each document, its distinct words in parts (part >= 0) and their places (ORDER)."""
    from pyspark import TaskContext

    cut = regex.compile(PATTERN).findall
    block, chars, index, docs = TaskContext.get().partitionId() << 32, 0, {}, []

    def rows(values: list[tuple]) -> pa.RecordBatch:
        columns = zip(*values, strict=True) if values else [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ROW.types, strict=True)], schema=_ROW)

    def word_list() -> Iterator[pa.RecordBatch]:
        words = sorted(index)  # neighbours that begin alike take less room
        parts = np.fromiter((zlib.crc32(w.encode()) % PARTS for w in words), np.int64, len(words))
        order = np.argsort(parts, kind="stable")
        ends = np.searchsorted(parts[order], np.arange(PARTS + 1))
        yield rows([(block, ORDER, None, _pack_places([index[words[i]] for i in order]))])
        for p in range(PARTS):
            if ends[p] < ends[p + 1]:
                yield rows([(block, p, None, _pack(pa.array([words[i] for i in order[ends[p]:ends[p + 1]]], pa.string())))])

    for batch in batches:
        docs = []
        for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = cut(text or "")
            places = [index.setdefault(w, len(index)) for w in words]
            docs.append((block, DOCUMENT, doc, _pack_places(places)))
            chars += len(text or "")
            if len(index) > BLOCK_WORDS or chars > BLOCK_CHARS:
                yield rows(docs)
                yield from word_list()
                block, chars, index, docs = block + 1, 0, {}, []
        yield rows(docs)
    yield from word_list()


_ROW = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()), ("data", pa.binary())])
_COLUMNS = "block long, part int, doc_id long, data binary"


def encode(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False, digests: bool = False) -> DataFrame:
    """doc_id and ``tokens`` of every row's whole text; null and empty texts have none.

    Equal rows are all returned. No special tokens are recognised. ``decoded``
    adds the bytes that the ids decode to. ``digests`` adds ``ids_sha256``, of the
    ids as little-endian unsigned 32-bit integers, and ``decoded_sha256``. Both
    are made where the ids are put together, which saves a second Python worker.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    extra = ["decoded"] * decoded + ["ids_sha256", "decoded_sha256"] * digests
    types = {"decoded": pa.binary(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    kind = pa.uint16() if max(ranks.values()) < 1 << 16 else pa.int32()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read this one shuffle; Spark finds the equal plans.
    blocks = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, _COLUMNS)
              .repartition(partitions, "block"))

    def only_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.compute.greater_equal(batch.column("part"), 0))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            out = []
            for data in batch.column("data").to_pylist():
                if len(known) > MEMORY:
                    known.clear()
                ids = [known.get(w) or known.setdefault(w, coder.encode_ordinary(w)) for w in _unpack(data).to_pylist()]
                out.append(_pack(pa.array(ids, pa.list_(kind))))
            yield batch.set_column(3, "data", pa.array(out, pa.binary()))

    def put_back(own: pa.Table, lists: pa.Table) -> pa.Table:
        rows = list(zip(*(own.column(c).to_pylist() for c in ("part", "doc_id", "data")), strict=True))
        ids, sizes = np.empty(0, np.int32), np.empty(0, np.int64)
        if len(lists):
            order = next(_unpack_places(data) for part, _, data in rows if part == ORDER)
            parts = sorted(zip(lists.column("part").to_pylist(), lists.column("data").to_pylist(), strict=True))
            coded = pa.concat_arrays([_unpack(data) for _, data in parts]).take(pa.array(np.argsort(order)))
            ids, sizes = coded.flatten().to_numpy().astype(np.int32), np.diff(coded.offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        docs, flat = [], []
        made: dict[str, list] = {name: [] for name in extra}
        table = {i: b for b, i in shared.value.items()} if extra else {}
        for part, doc, data in rows:
            if part != DOCUMENT:
                continue
            at = _unpack_places(data)
            n = sizes[at]
            # Of each word, its first id's index, counted up over the word's ids.
            before = np.cumsum(n) - n
            flat.append(ids[np.repeat(starts[at] - before, n) + np.arange(n.sum())])
            docs.append(doc)
            text = _decode(flat[-1], table) if extra else b""
            if decoded:
                made["decoded"].append(text)
            if digests:
                made["ids_sha256"].append(hashlib.sha256(flat[-1].astype("<u4").tobytes()).hexdigest())
                made["decoded_sha256"].append(hashlib.sha256(text).hexdigest())
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in flat])]).astype(np.int32)
        values = pa.array(np.concatenate([*flat, np.empty(0, np.int32)]), pa.int32())
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "tokens": pa.ListArray.from_arrays(offsets, values),
                         **{name: pa.array(made[name], types[name]) for name in extra}})

    # With more partitions than parts, slices of the blocks are encoded apart, so that all tasks have work.
    slices = F.pmod(F.xxhash64("block"), F.lit(-(-partitions // PARTS)))
    coded = blocks.mapInArrow(only_words, _COLUMNS).repartition(partitions, "part", slices).mapInArrow(encoded, _COLUMNS)
    return blocks.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        put_back, ", ".join(["doc_id long, tokens array<int>", *(f"{name} {types[name]}" for name in extra)]))


def _decode(ids: np.ndarray, table: dict[int, bytes]) -> bytes:
    return b"".join([table[i] for i in ids.tolist()])


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[..., Column]:
    """A column function from token ids to the text's bytes, by the table of token bytes."""
    shared = spark.sparkContext.broadcast({i: b for b, i in ranks.items()})

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda ids: _decode(ids, shared.value))

    return decode
