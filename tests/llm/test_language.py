"""Test language identification on held-out texts in synthetic languages."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm import language
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents_df, words

# More than eight languages, so the bitmasks need two bytes. They share an alphabet but no syllables.
SYLLABLES = {f"l{i}": words(Random(i), 25, "aeioubdgklmnst") for i in range(10)}
SYLLABLES["el"] = words(Random(0), 25, "αεικλμνοπρτ")


def generate_text(lang, rng, n_words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(generate_text(lang, rng), lang) for lang in SYLLABLES for _ in range(40)]
    rows += [
        (None, "l0"),
        ("жук " * 50, None),
        *[(generate_text("l2", rng), "l1")] * 500,
    ]
    return language.fit_language_model(make_df(spark, rows, "text STRING, lang STRING"))


def test_classifies_unseen_texts_despite_duplicated_mislabeled_row(spark, model):
    rng, langs = Random(2), list(SYLLABLES) * 10
    texts = [generate_text(lang, rng, 5).upper() for lang in langs]
    predictions = collect_sorted(
        language.with_language(make_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions] == langs
    assert all(0.7 < score <= 1 for _, score in predictions)


@pytest.mark.parametrize("wanted", [20, 50])
def test_duplicates_do_not_affect_training_sample(spark, wanted):
    def fit_model(rows):
        labeled_df = make_df(spark, rows, "text STRING, lang STRING")
        return language.fit_language_model(labeled_df, texts_per_language=wanted)

    rng = Random(6)
    rows = [
        (generate_text(lang, rng), lang) for lang in ("l0", "l1") for _ in range(40)
    ]
    assert np.array_equal(
        fit_model(rows + rows[:1] * 1_000).slots, fit_model(rows).slots
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = Random(3)
    texts = [
        generate_text("l3", rng, 20_000) + generate_text("l4", rng, 30_000),
        "ab",
        generate_text("el", rng),
    ]
    langs, scores = model.predict(pa.array(texts))
    assert langs[0].as_py() == "l4"
    assert scores.tolist() == [model.predict(pa.array([text]))[1][0] for text in texts]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 + 456 🙂", "жук"]
    predictions = collect_sorted(
        language.with_language(make_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_prediction_corrects_for_saturated_bloom_filter_false_positives(model):
    slots = model.slots.copy()
    rates = model.false_positive_rates.copy()
    slots[0] |= np.random.default_rng(0).random(slots.shape[1]) < 0.9
    rates[0] = 0.9**3
    rng = Random(4)
    unknown_words = words(rng, 900, "".join(map(chr, range(0x4E00, 0x5E00))))
    text = pa.array([" ".join([generate_text("el", rng, 500), *unknown_words])])
    assert replace(model, slots=slots).predict(text)[0].to_pylist() == [
        model.languages[0]
    ]
    corrected_model = replace(model, slots=slots, false_positive_rates=rates)
    assert corrected_model.predict(text)[0].to_pylist() == ["el"]


def test_filter_preserves_duplicate_rows_and_colliding_columns(spark, model):
    valid_row = (None, generate_text("l5", Random(5)), "mine")
    rows = [valid_row, valid_row, (1, "жук жук", ""), (2, None, ""), (3, "404", "")]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, score STRING")
    assert_same_rows(
        language.keep_known_languages(docs, model).collect(), [valid_row, valid_row]
    )
    assert dict(language.with_language(docs, model).dtypes)["score"] == "double"


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_df(
        spark, [("some words", None), ("404", None)], "text STRING, lang STRING"
    )
    empty_model = language.fit_language_model(docs)
    assert [row[2:] for row in language.with_language(docs, empty_model).collect()] == [
        ("und", 0.0)
    ] * 2
    assert language.keep_known_languages(docs, empty_model).collect() == [
        ("some words", None)
    ]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than 512 languages"):
        language.fit_language_model(
            spark.range(600).selectExpr("'a' AS text", "id AS lang")
        )
