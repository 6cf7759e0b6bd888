"""The corpus pipeline from documents to tokens."""

import corpus_pipeline
from playlens.llm import toxicity
from playlens.llm.common import read_table


def test_stages_filter_documents_and_end_in_tokens(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and docs.count() == len(left)
        ids = left
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(texts) > 100
    done = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in done} == texts


def test_harmless_phrases_end_with_a_word():
    # A made-up lexicon of one mild insult.
    matcher = toxicity.Model({"trash": 5.0}, (-5.0, 1.0, 1.0)).matcher()
    assert toxicity.features("put it in the trash can, please", matcher)[0] == 0
    assert toxicity.features("this trash cannot speak", matcher)[0] == 5
