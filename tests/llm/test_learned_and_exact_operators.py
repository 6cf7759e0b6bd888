"""Round trips, brute force and held-out measures for the operators SQL can't state."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import tiktoken

from playlens.llm import decontamination, language, near_duplicates, queries, surrogates, tokens, toxicity
from playlens.llm.common import read_table


def test_tokens_equal_whole_text_encoding(spark, odd_dir):
    ranks = tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect():
        text = r.text or ""
        ids = coder.encode_ordinary(text)
        expected[r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, queries.tokenize_documents(spark, odd_dir).collect())) == expected
    made_up = spark.createDataFrame([(1, "It's  naïve 12!\n"), (2, None)], "doc_id long, text string")
    coded = tokens.encode(made_up, ranks, decoded=True).withColumn("again", tokens.decoder(spark, ranks)("tokens"))
    assert {(r.doc_id, bytes(r.decoded), bytes(r.again)) for r in coded.collect()} == {
        (1, "It's  naïve 12!\n".encode(), "It's  naïve 12!\n".encode()), (2, b"", b"")}


def test_items_without_an_id_are_found(spark):
    # Made-up texts.
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {passage} end"), (2, "a brief one"), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), (None, "brief one"), ("b", "brief")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (11, []), 2: (2, ["b"]), 3: (0, [])}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [3]


def test_classes_equal_all_pairs_comparison(spark):
    base = " ".join(f"w{i}" for i in range(60))
    texts = [base, base, base + " more words", base.replace("w59", "x"), "short", "short", "", None, "a b c d e f",
             " ".join(f"v{i}" for i in range(60)), "again " * 40, "again " * 38]  # made-up texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [dict(zip(*(x.tolist() for x in near_duplicates.shingles(t)), strict=True)) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = sum(min(n, sets[b].get(k, 0)) for k, n in sets[a].items())
            either = sum(sets[a].values()) + sum(sets[b].values()) - common
            if (texts[a] or "") == (texts[b] or "") or common >= 0.8 * either > 0:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == label
    assert near_duplicates.keep_first(docs).count() == len(set(label))
    assert near_duplicates.classes(docs.limit(0)).count() == 0
    assert near_duplicates.classes(docs).columns == ["doc_id", "text_a", "text_b", "class_id", "n_tested_links"]


def test_surrogates_are_consistent_and_keep_formats(spark):
    # Made-up people, addresses and numbers.
    rows = [(1, "Write Bo.b@x.com, or bo.b@x.com. Call +1 (017) 555-7713. Frau Klara Berg"),
            (2, "bo.b@x.com 10.20.30.40 +1 017 555 7713 Г-н Иван Петров"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert text[3] is None and text[4] == ""
    mails = re.findall(r"\w+@example\.net", text[1] + " " + text[2])
    assert len(mails) == 3 and len(set(mails)) == 1
    phones = [re.search(r"\+\d \(?\d{3}\)? \d{3}.\d{4}", text[i])[0] for i in (1, 2)]
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1
    assert re.search(r"Г-н [а-яА-Я]+ [а-яА-Я]+$", text[2]) and re.search(r"Frau [A-Z][a-z]+ [A-Z][a-z]+$", text[1])
    assert not re.search("x.com|7713|10.20.30.40|Klara Berg|Иван Петров", text[1] + " " + text[2])


def test_people_stay_linked_and_apart(spark):
    # Made-up people.
    rows = [(1, "Frau Klara Berg came. Klara Berg sat. Berg, not Bergen, spoke to Herr Berg and Herr Karl Berg."),
            (2, "Mr John Smith met Mr Smith and Mrs Ann Smith. Smith left. Mr Jones stayed."), (3, "Berg and Smith"),
            (4, " ".join(f"Mr {chr(65 + i)}o Lund," for i in range(26)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    given, name = r"([A-Z][\w-]+)", r"([A-Z][\w-]+) ([A-Z]\w+)"
    first = re.fullmatch(rf"Frau {name} came\. \1 \2 sat\. \2, not Bergen, spoke to Herr \2 and Herr {given} \2\.", found[1].text)
    assert first and first[1].split("-")[0] in surrogates.NAMES["name_f", "latin"]
    assert first[3].split("-")[0] in surrogates.NAMES["name_m", "latin"]
    assert [e.kind for e in found[1].entities] == ["name_f"] * 3 + ["name_m"] * 2
    second = re.fullmatch(rf"Mr {name} met Mr \2 and Mrs {given} \2\. \2 left\. Mr (\w+) stayed\.", found[2].text)
    assert second and len({first[2], second[2], second[4], "Berg", "Smith", "Jones"}) == 6
    assert found[3].text == "Berg and Smith"
    assert len({e.surrogate for e in found[4].entities}) == 26


def test_toxic_words_of_a_rare_language(spark):
    # Made-up words: 12 of 500 toxic texts are in another language, whose toxic word has three letters.
    texts = ["you blorfing one"] * 488 + ["ti zuk mare"] * 12 + ["you kind one"] * 1400 + ["ti zuka mare"] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id < 500) AS toxic"))
    assert set(model.weights) == {"blor", "zuk"}
    matcher = model.matcher()
    assert toxicity.features("mare ZUK!", matcher)[0] > 0 == toxicity.features("zuka mazuk", matcher)[0]


def test_languages_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = read_table(spark, root, "documents").select("doc_id", "lang")
    rows = queries.identify_languages(spark, root).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_word_chances_sum_over_all_cuts():
    # A made-up vocabulary with a long piece and one that ends inside a letter.
    vocabulary = [" long", "longer", "er", "é"[:1].encode(), " überlan".encode(), b" \xc3", b"12"]
    pieces = language.Pieces.of(vocabulary := [v.encode() if isinstance(v, str) else v for v in vocabulary])
    words = ["longer", "überlang", "x", "漢字" * 500]
    chance = language.learn(words, np.array([3.0, 1, 2, 1]), pieces)
    assert math.isclose(np.exp(chance).sum(), 1)
    number = lambda piece: np.searchsorted(pieces.hashes, language._rolling(np.frombuffer(piece, np.uint8)[None])[-1, 0])
    known = {bytes([b]) for b in range(256)} | set(vocabulary) - {b"12"}
    found = language.Model(("a",), pieces, chance[:, None]).log_chances(words)[:, 0]
    for word, total in zip(words[:3], found):
        text = b" " + word.encode()
        sums = [1.0]
        for end in range(1, len(text) + 1):
            sums.append(sum(sums[i] * math.exp(chance[number(text[i:end])]) for i in range(end) if text[i:end] in known))
        assert math.isclose(math.log(sums[-1]), total)
    assert -1e5 < found[3] < -1000


def test_rare_languages_keep_their_words(spark):
    # Made-up texts: every word of the frequent language occurs more often than any of the rare one.
    texts = [("the cat and the dog", "en")] * 20 + [("kissa ja koira", "fi")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.fit(docs, [])
    assert model.languages == ("en", "fi")
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == [lang for _, lang in texts]
    unknown = spark.createDataFrame([(1, "5½ ² _"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in language.identify(unknown, model).collect()] == [("und", 0.0)] * 3


def test_language_model_beats_word_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = {r.doc_id: r for r in queries.score_language_model(spark, root).collect()}
    docs = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text)) + ["\n"]
            for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    counts = Counter(w for d, words in docs.items() if not rows[d].held_out for w in words)
    total = sum(counts.values())
    for d, words in docs.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(rows[d].base_score, base, rel_tol=1e-9)
        assert (rows[d].n_tokens, rows[d].n_known) == (len(words), sum(w in counts for w in words))
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
