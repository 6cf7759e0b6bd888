"""Operators against plain Python over the small odd tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from playlens.llm import queries
from playlens.llm.common import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def texts(spark, root):
    return [(r.doc_id, r.text) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def same(df, columns, expected):
    found = Counter(tuple(r[c] for c in columns) for r in df.collect())
    assert found == Counter(expected)


def test_dedup_lines(spark, root):
    docs, holders = texts(spark, root), defaultdict(set)
    key = lambda line: low(line.strip(" \t\n\x0b\f\r"))
    order = lambda d: (d is None, d or 0)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(order(doc))
    expected = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(key(x), ())) < 2 or min(h) == order(doc)]
        expected.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    same(queries.dedup_lines(spark, root), ["doc_id", "n_lines", "n_dropped", "kept_sha256"], expected)


def test_judge_quality(spark, root):
    expected = []
    for doc, text in texts(spark, root):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(again), len(words) < 50 or 2 * len(again) > len(words)))
    found = queries.judge_quality(spark, root)
    same(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    assert not found.where("base_failed AND kept").count()


def test_find_benchmark_passages(spark, root):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t or ""))
    windows = defaultdict(set)
    for item, text in read_table(spark, root, "benchmark").select("item_id", "text").collect():
        w = words(text)
        for i in range(max(1, len(w) - 9)):
            if w:
                windows[tuple(w[i:i + 10])] |= set() if item is None else {str(item)}
    sizes, expected = {len(w) for w in windows}, []
    for doc, text in texts(spark, root):
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[i:i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    items |= found
        expected.append((doc, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(e[-1] for e in expected)
    same(queries.find_benchmark_passages(spark, root),
         ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_shard_documents(spark, root):
    docs = texts(spark, root)
    rows = queries.shard_documents(spark, root).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_toxicity_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    rows = queries.score_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    hit = sum(r.predicted and r.toxic for r in rows)
    assert hit / sum(r.toxic for r in rows) > 0.8
    assert hit / sum(r.predicted for r in rows) > 0.9
    langs = {r.doc_id: r.lang for r in read_table(spark, root, "documents").select("doc_id", "lang").collect()}
    toxic, found = (Counter(langs[r.doc_id] for r in rows if r.toxic and r.predicted >= least) for least in (0, 1))
    assert all(found[lang] > n / 3 for lang, n in toxic.items())
