"""The divergence audit against plain Python with whole numbers of any size."""

import re
from collections import Counter, defaultdict

import numpy as np

from playlens.llm import divergence


def plain(rows, min_docs, top):
    times, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        times[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((c for (a, _), c in times.items() if a == lang), Counter())

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        p = shares(times[lang, source])
        found = {"pair": [], "term": []}
        for other in (s for a, s in groups if a == lang and s != source):
            q = shares(times[lang, other])
            found["pair"].append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)))
        q = shares(whole)
        found["term"] = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if times[lang, source][t] and p[t] > q[t]]
        for part, items in found.items():
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(items, 1) if part == "pair" or i <= top}
    return out


def test_equals_plain_python(spark):
    rng = np.random.default_rng(5)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)] + ["Éa", "éa", "日本", "ΣΑΣ", "don't"]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(str(rng.choice(["en", "de"])), str(rng.choice(["a", "b", "c", "Ä"], p=[0.7, 0.1, 0.1, 0.1])),
             " ".join(rng.choice(words, rng.integers(0, 60), p=weights / weights.sum()))) for _ in range(400)]
    rows += [("en", "only here", None), (None, None, "X1y,z x"), (None, "s", "x"), ("", "s", "x"), ("fr", "s", "rare"), ("fr", "t", None)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, source string, text string, term int")
    for min_docs, top in ((3, 200), (1, 7)):
        found = divergence.audit(docs, min_docs, top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain(rows, min_docs, top)


def test_shares_stay_exact_beyond_64_bits():
    counts, totals = np.array([10**14, 0, 3 * 10**12]), np.array([10**14 + 1, 10**15, 7 * 10**12])
    assert divergence.share(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals, strict=True)]


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()
