"""Test base PII spans against reference regexes, and check the spans learned by bootstrapping.

All names, numbers and addresses are synthetic test data.
"""

from random import Random

import pytest

from funnelworks.llm.personal_data import LEARNED_KIND, find_pii_spans
from tests.builders import make_df
from tests.llm import naive
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents_df

TRICKY_TEXTS = [
    "🙂 ann@example.org_bob@example.net, a@b, x@y..z",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.00 99999999999.1.1.1 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 0000, 0000000000000",
    "+1 (555) 010-0000. +1 555 0100; +4111 1111 1111 14; +1.20.30.40.50.60",
    "1.2.3.4@example.com",
]

# Phone numbers seed the "call me" context, which matches two handles. These help seed "ask for".
TRAINING_TEXTS = [
    *(f"Please call me +1 555 010 000{n}" for n in range(8)),
    *(f"Or call me {handle}" for handle in ("ann_1987", "bob_1990")),
    *(
        f"Just ask for {contact}"
        for contact in ("ann_1987", "bob_1990", "a@example.org", "b@example.org")
    ),
    "Then ask for eve_2001",
    "Nobody has seen ann_1987 since 2024-01-01",
    *(f"In the {n}@example.org the cat and the dog saw the bird" for n in range(8)),
    "Order the item_4711",
]


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"0149..--  +@()a_é\n",
        "255",
        "1.1.",
        "4111 1111 ",
        "0000",
        "@b.c",
        "+1 555 ",
    ]
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)
    ]
    spans_per_doc = collect_sorted(
        find_pii_spans(make_documents_df(spark, texts), rounds=1), "spans"
    )
    base_spans = [
        [(s.kind, s.start, s.end) for s in spans if s.kind != LEARNED_KIND]
        for spans in spans_per_doc
    ]
    assert base_spans == list(map(naive.base_spans, texts))
    assert {kind for spans in base_spans for kind, _, _ in spans} == set(
        naive.BASE_PII_PATTERNS
    )


@pytest.mark.parametrize(("session", "rounds"), [("spark", 1), ("cramped", 4)])
def test_confidence_propagates_one_hop_per_round_and_skips_common_words(
    request, session, rounds
):
    docs = make_documents_df(request.getfixturevalue(session), TRAINING_TEXTS)
    spans_per_doc = collect_sorted(find_pii_spans(docs, rounds=rounds), "spans")
    learned_identifiers = [
        text[span.start : span.end]
        for text, spans in zip(TRAINING_TEXTS, spans_per_doc, strict=True)
        for span in spans
        if span.kind == LEARNED_KIND
    ]
    assert sorted(learned_identifiers) == ["ann_1987"] * 3 + ["bob_1990"] * 2 + [
        "eve_2001"
    ] * (rounds > 1)


def test_known_identifiers_seed_context_learning(spark):
    texts = [f"Patient record MRN-000{n} was opened" for n in range(5)]
    texts += ["Was mrn-0000 seen?", "Part AX-40001 was opened", "It was opened. " * 20]
    identifiers_df = make_df(
        spark, [(f"mrn-000{n}",) for n in (0, 0, 1, 2, 3)] + [(None,)], "value STRING"
    )
    spans_df = find_pii_spans(
        make_documents_df(spark, texts), rounds=1, known_identifiers=identifiers_df
    )
    actual = [
        [(text[span.start : span.end], span.confidence) for span in spans]
        for text, spans in zip(texts, collect_sorted(spans_df, "spans"), strict=True)
    ]
    seeds = [[(f"MRN-000{n}", 1.0)] for n in range(4)]
    assert actual == [*seeds, [("MRN-0004", 0.8)], [("mrn-0000", 1.0)], [], []]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "a." * 100_000,
        "+1" + " " * 10**5,
    ]
    texts = [*(f"{run}, 10.0.0.1 @" for run in runs), "10.0.0.1, " * 20_000]
    spans_per_doc = collect_sorted(
        find_pii_spans(make_documents_df(spark, texts), rounds=1), "spans"
    )
    assert [spans[-1].start for spans in spans_per_doc] == [
        text.rindex("10.0.0.1") for text in texts
    ]
    assert list(map(len, spans_per_doc)) == [1, 1, 1, 2, 1, 20_000]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "1.1.1.1", 0),
        *[(1, "at 1.1.1.1 or 2.2.2.2", 0)] * 2,
        (1, "nothing", 0),
    ]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, spans INT")
    actual = (
        find_pii_spans(docs, rounds=1).selectExpr("spans.start", "doc_id").collect()
    )
    assert sorted(actual) == [([], 1), ([0], None), ([3, 14], 1), ([3, 14], 1)]
