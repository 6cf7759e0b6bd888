"""Packs tokenized documents into sequences of one length with little padding.

Whole sequences are cut off a document first. What remains of many documents
is dealt over as few windows as can hold it, by Karmarkar-Karp multiway
differencing: partial partitions are merged so that the fullest windows of one
meet the emptiest of the other, which leaves all windows nearly equal. Each task
packs the documents it reads, so no token crosses the network.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Documents whose ends are packed together, or fewer with so many bytes of ids.
TOGETHER, BYTES = 2000, 64_000_000
#: A document's end is cut once more at a multiple of this, which leaves small pieces to even out windows.
GRAIN = 128
#: Words remembered with their ids, and the longest of them in bytes.
MEMORY, LONG = 1_000_000, 64
#: The first character after the precomposed Latin letters.
LATIN_END = "\u0250"
#: Byte-level vocabularies spell bytes without a visible character by those from 256 on.
VISIBLE = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class Words(dict):
    """From a word between white space to its ids as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, nor a letter with
    a punctuation mark after it, so words can be encoded apart and remembered.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.coder = Tokenizer.from_str(tokenizer)
        self.coder.encode_special_tokens = True  # a text that spells one is still text
        self.coder.no_truncation()
        self.coder.no_padding()
        self.merge = self.coder.model.tokenize
        self.end_marks = re.compile(rb"(.*[A-Za-z])([.,;:!?]+)", re.DOTALL).fullmatch

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = word.isalpha()  # ASCII letters alone
        if plain or text.isalpha() and max(text) < LATIN_END and text.lower().isalpha():
            lower = text.lower()  # no other normalising and no splitting needed
            if text != lower:
                ids = self[lower.encode()]
            else:
                spelled = text if plain else word.decode("latin-1").translate(VISIBLE)
                ids = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        elif parts := self.end_marks(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = array("I", self.coder.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONG:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > MEMORY:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def deal(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """The window of each size, with nearly equal sums, and the greatest sum."""
    # Partial partitions by the difference of their fullest and emptiest window;
    # sums are in descending order, and windows without anything are left out.
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    joined = []
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        free = windows - len(a)
        meet = len(b) - free
        if meet > 0:
            a = a.copy()
            a[-meet:] += b[free:][::-1]
            joined.append((in_a[-meet:], in_b[free:][::-1]))
            b, in_b = b[:free], in_b[:free]
        sums, inside = np.concatenate([a, b]), np.concatenate([in_a, in_b])
        order = np.argsort(-sums, kind="stable")
        sums, inside = sums[order], inside[order]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[0]), turn, sums, inside))
    _, _, sums, inside = heap[0]
    window = np.zeros(len(sizes), np.int64)
    window[inside] = np.arange(len(inside))
    for kept, gone in reversed(joined):
        window[gone] = window[kept]
    return window, int(sums[0])


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, so that no window's sum exceeds the capacity.

    Starts with the fewest windows possible and takes more while one overflows.
    """
    total = int(sizes.sum())
    count = -(-total // capacity)
    while True:
        window, most = deal(sizes, count)
        if most <= capacity:
            return window
        # Half of what the fullest window has above the mean is a careful guess of the room needed.
        count = max(count + 1, -(-total // int(capacity - (most - total / count) / 2)))


_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """One row for each piece of each document of ``docs`` (doc_id, text).

    tokenizer: the JSON text of a word-level BPE tokenizer. Each document's ids,
    closed by ``end``, are cut into pieces of at most ``capacity``; null and empty
    texts are the end alone. Returns doc_id, start (ids of the document before
    the piece), tokens (little-endian unsigned 32-bit ids), doc_tokens, sequence_id
    and offset (place in the sequence). Equal rows and rows without an id are packed
    like all others. Sequence ids are unique, with gaps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(zlib.compress(tokenizer.encode()))
    last = np.array([end], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = Words(zlib.decompress(shared.value).decode())
        used = TaskContext.get().partitionId() << 33
        whole: list[tuple] = []
        rest: list[tuple] = []

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal used, whole, rest
            found = [(*piece, used + i, 0) for i, piece in enumerate(whole)]
            used += len(whole)
            if rest:
                sizes = np.array([len(piece[2]) // 4 for piece in rest])
                window = fill(sizes, capacity)
                order = np.argsort(window, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                offset = before - before[np.searchsorted(window[order], window[order])]
                found += [(*rest[i], used + int(window[i]), int(at)) for i, at in zip(order, offset, strict=True)]
                used += int(window.max()) + 1
            whole, rest = [], []
            for at in range(0, len(found), 4096):
                columns = zip(*found[at:at + 4096], strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)

        waiting = size = 0
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = words.encode(text) + last
                n = len(ids) // 4
                full = n - n % capacity
                whole += [(doc, at, ids[4 * at:4 * (at + capacity)], n) for at in range(0, full, capacity)]
                edge = n - (n - full) % GRAIN
                rest += [(doc, a, ids[4 * a:4 * b], n) for a, b in ((full, edge), (edge, n)) if a < b]
                waiting, size = waiting + 1, size + len(ids)
                if waiting >= TOGETHER or size > BYTES:
                    yield from rows()
                    waiting = size = 0
        yield from rows()

    schema = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(packed, schema)
