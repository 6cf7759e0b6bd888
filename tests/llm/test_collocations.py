"""Phrases and their scores against plain Python over all word runs."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlens.llm import collocations


def plain(rows, longest, least, covered, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in long.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        found = []
        for p, a in long.items():
            if p not in hidden:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    words = ["the", "new", "york", "times", "of", "Of", "é", "日本", "a\x1cb", "x", "y\xa0z", "<|>"]
    glue = [" ", " ", " ", " ", "\t ", ", ", "\n", ". "]
    made = []
    for _ in range(300):
        picked = rng.choice(words, rng.integers(0, 40), p=np.array([5, 4, 4, 3, 3, 2, 1, 1, 1, 1, 1, 1]) / 27)
        text = "".join(w + str(rng.choice(glue)) for w in picked) + "new york times " * int(rng.integers(0, 3))
        made.append((rng.choice(["en", "de", None]), text))
    made = [(None if lang is None else str(lang), text) for lang, text in made]
    return made + made[:30] + [("en", None), ("fr", ""), (None, " \t"), ("es", "once only"), ("en", "long " * 3000)]


def test_equals_plain_python(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string")
    for longest, least, top in ((3, 10, 2000), (4, 3, 15)):
        found = collocations.collocations(docs, longest, least, top=top).collect()
        assert len(found) == len(set(found)) > 20
        assert {tuple(r) for r in found} == plain(rows, longest, least, 50, top)


def test_any_number_of_shards_and_blocks_finds_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = set(collocations.frequent_phrases(docs)[0].collect())
    monkeypatch.setattr(collocations, "BLOCK", 50)
    for shards in (1, 4):
        assert set(collocations.frequent_phrases(docs, shards=shards)[0].collect()) == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
