"""Near-duplicate classes of many edited copies against all pairs."""

from itertools import combinations

import numpy as np

from playlens.llm import near_duplicates


def all_pairs(texts, similarity=0.8):
    sets = [dict(zip(*(x.tolist() for x in near_duplicates.shingles(t)), strict=True)) for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = sum(min(n, sets[b].get(k, 0)) for k, n in sets[a].items())
        if common >= similarity * (sum(sets[a].values()) + sum(sets[b].values()) - common):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def edited_copies():
    """Copies of one text with edits of their own, copies of such copies, and unrelated texts."""
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in rng.integers(0, 5000, 160)]
    texts = []
    for i in range(120):
        words = list(texts[rng.integers(0, len(texts))].split() if i % 3 == 2 else base)
        for at in rng.integers(0, len(words), rng.integers(1, 7)):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words[:len(words) - int(rng.integers(0, 12))]))
    return texts + [" ".join(f"o{x}" for x in rng.integers(0, 5000, 60)) for _ in range(10)]


def test_edited_copies_share_a_class_exactly_if_links_lead_there(spark):
    texts = edited_copies()
    want = all_pairs(texts)
    assert len(set(want)) > 15  # some copies are too different
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_pairs_that_reach_the_similarity_are_candidates(spark):
    texts = edited_copies()[:60]
    sets = [near_duplicates.shingles(t)[0].view(np.int64).tolist() for t in texts]
    table = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "node long, label long, items array<long>")
    pairs = {tuple(r) for r in near_duplicates._may_reach(table, 0.8).collect()}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2)
               if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= pairs and len(pairs) < 60 * 59 / 2


def test_all_columns_stay_whatever_their_names(spark):
    rows = [(3, "a b c", 1, "x"), (2, "a b c", 2, "y"), (None, None, 3, "z"), (7, "", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _a long, class_id string")
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3]}
