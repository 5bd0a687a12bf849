"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

from random import Random

import corpus_pipeline
from funnelworks.llm.jobs import TRAINING_RANKS, read_table
from funnelworks.llm.vocabularies import get_vocabulary_path
from funnelworks.sources.scratch import materialize
from tests.llm import naive
from tests.llm.corpora import words, write_corpus


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_texts = [" ".join(words(rng, 120)) for _ in range(20)]
    leaked_passage = " ".join(words(rng, 10))
    texts = {
        **dict(enumerate(clean_texts)),
        **{n: f"{clean_texts[n]}\nsign up to our list" for n in range(5)},
        **{20: None, 21: "", 22: "404 500"},
        **dict.fromkeys(range(23, 28), clean_texts[10]),
        **{28: clean_texts[11], 29: f"{clean_texts[12]} and more"},
        30: " ".join([*words(rng, 50), leaked_passage]),
    }
    rows = [
        (n, text, "xx", f"site{n}", text and len(text) or None)
        for n, text in texts.items()
    ]
    corpus = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, f"question {leaked_passage}")]
    )

    docs, dropped_by_stage = read_table(spark, corpus, "documents"), {}
    input_dtypes, input_ids = docs.dtypes, set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus))
        output_ids = {row.doc_id for row in docs.collect()}
        dropped_by_stage[name], input_ids = sorted(input_ids - output_ids), output_ids

    assert list(dropped_by_stage.values()) == [
        [20, 21, 22],
        [23, 24, 25, 26, 27],
        [28, 29],
        [30],
        [],
    ]
    decode = naive.load_tiktoken_encoding(get_vocabulary_path(TRAINING_RANKS)).decode
    final_rows = sorted(docs.collect())
    assert [decode(row.token_ids) for row in final_rows] == [texts[0], *clean_texts[1:]]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in final_rows
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_all_stages_handle_duplicate_rows_nulls_long_texts_and_column_collisions(
    spark, tmp_path
):
    rng = Random(1)
    texts = [" ".join(words(rng, count)) for count in (30, 30, 30, 50_000)]
    rows = [(1, texts[0], "xx", "a", 0)] * 2 + [(None, texts[1], None, None, None)]
    rows += [(2, texts[2], "xx", None, None), (3, texts[3], "xx", "a", 0)]
    corpus = write_corpus(tmp_path, documents=rows, benchmark=[(None, None)])
    docs = read_table(spark, corpus, "documents")
    for _, stage in corpus_pipeline.STAGES:
        colliding_columns = (
            "score",
            "n_removed",
            "component_id",
            "hit_words",
            "token_ids",
        )
        docs = materialize(
            stage(
                spark,
                docs.selectExpr("*", *(f"0 AS {c}" for c in colliding_columns)),
                corpus,
            )
        )
    assert sorted(str(row.doc_id) for row in docs.collect()) == [
        "1",
        "1",
        "2",
        "3",
        "None",
    ]
