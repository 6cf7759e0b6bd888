"""Packed sequences against the tokenizer applied to each whole text."""

import os
from itertools import product

import numpy as np
import pytest

from playlens.llm import packing

CAPACITY = 2048


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Invented texts that are awkward to cut into words.
ODD = [None, "", " ", "\n\n", "Don't  stop,it's 'rest' THE END...", "a,'s b.'ll c!?", "日本語のテキスト、長い文。 混合text", "İstanbul T̈ ẗ",
       "nbsp and　wide line", "x\x1cy \x85 z\x00", "<|endoftext|> is text <|startoftext|>,", "1234 5.6,7", " ́accent",
       "😀👍🏽 ok", "word " * 5000, "y" * 70_000, "unbé CAFÉ, café."]


def test_words_encode_like_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    words = packing.Words(tokenizer)
    for text in ODD * 2:
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids, text


def test_every_id_lies_in_one_piece_and_little_is_padded(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(3)
    texts = ODD + [" ".join(rng.choice(["alpha", "Beta,", "gammadelta", "e"], n)) for n in rng.integers(0, 1500, 400)]
    rows = [(None if i == 5 else i // 2, t, "a name that clashes") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").coalesce(1)
    pieces = packing.pack(docs, tokenizer).collect()
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True

    want = sorted((-1 if doc is None else doc, tuple(whole.encode(t or "", add_special_tokens=False).ids + [1])) for doc, t, _ in rows)
    # Ids occur twice, so pieces are put together by every way that fits.
    sizes, parts = {}, {}
    for p in pieces:
        key = (-1 if p.doc_id is None else p.doc_id, p.doc_tokens)
        sizes[key] = sizes.get(key, 0) + len(p.tokens) // 4
        parts.setdefault(key, {}).setdefault(p.start, []).append(np.frombuffer(p.tokens, "<u4").tolist())
    for doc, ids in want:
        pieces_of = parts[doc, len(ids)]
        choices = (sum(chosen, []) for chosen in product(*(pieces_of[s] for s in sorted(pieces_of))))
        assert list(ids) in choices
        sizes[doc, len(ids)] -= len(ids)
    assert not any(sizes.values())

    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.tokens) // 4))
    total = padding = 0
    for inside in sequences.values():
        at = 0
        for offset, size in sorted(inside):
            assert offset == at
            at += size
        assert at <= CAPACITY
        total, padding = total + at, padding + CAPACITY - at
    assert padding < 0.02 * total


def test_deal_is_close_to_the_best_partition():
    rng = np.random.default_rng(0)
    for _ in range(30):
        sizes = rng.integers(1, 50, 7)
        window, most = packing.deal(sizes, 3)
        assert most == np.bincount(window, sizes, 3).max()
        best = min(np.bincount(way, sizes, 3).max() for way in product(range(3), repeat=7))
        assert best <= most <= best * 7 / 6 + 1
    assert packing.fill(np.full(9, 700), 2048).max() == 4  # three do not fit into one, so five windows


def test_no_documents(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).isEmpty()
