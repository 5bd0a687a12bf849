"""Test the corpus jobs on sample, edge-case and empty tables, and check their query plans."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from funnelworks.llm import jobs, statements
from funnelworks.llm.__main__ import main
from funnelworks.llm.vocabularies import get_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm import naive
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, write_corpus
from tests.plans import recorded_plans

STATEMENTS = {
    jobs.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    jobs.texts_without_boilerplate: statements.TEXTS_WITHOUT_BOILERPLATE_SQL,
    jobs.near_duplicate_documents: statements.NEAR_DUPLICATE_DOCUMENTS_SQL,
    jobs.url_verdicts: statements.URL_VERDICTS_SQL,
}
SQL_ONLY_JOBS = (jobs.texts_without_boilerplate, jobs.personal_data, jobs.url_verdicts)


def digest(text):
    return sha256(text.encode()).hexdigest()


def read_corpus_rows(corpus, table):
    return pq.read_table(f"{corpus}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def corpus(spark, sample, tmp_path_factory):
    """Write the sample tables plus edge-case rows, including texts of 2,048 and 2,049 tokens."""
    tables = {
        name: [tuple(row.values()) for row in read_corpus_rows(sample, name)]
        for name in SCHEMAS
    }
    texts = [*EDGE_CASE_TEXTS, "a " * 2_048, "a " * 2_049]
    tables["documents"] += [
        (-n, text, None, None, None) for n, text in enumerate(texts, 1)
    ]
    tables["pages"] += [(-1, None, None), (-2, "http://a.net", "")]
    tables["embeddings"] += [(-1, None, None), (-2, tables["embeddings"][0][1], None)]
    tables["benchmark"] += [(-1, None), (-2, "Two spaces")]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def runs(new_session, corpus, tmp_path_factory):
    """Run all jobs concurrently, mapping each to a future of (rows, plans, empty-input rows)."""
    empty_corpus = write_corpus(tmp_path_factory.mktemp("empty"))

    def run_job(job):
        session = new_session()
        with plans.of(session) as job_plans:
            result_df = job(session, corpus)
            job_plans.add(result_df)
        empty_result_df = job(session, empty_corpus)
        assert empty_result_df.dtypes == result_df.dtypes
        return result_df.collect(), job_plans.text, empty_result_df.collect()

    with recorded_plans() as plans, ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in jobs.JOBS}


@pytest.fixture
def result(runs):
    return lambda job: runs[job].result()[0]


@pytest.fixture
def texts(corpus):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_corpus_rows(corpus, "documents")
    }


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_tables_produce_no_rows(runs, job):
    assert runs[job].result()[2] == []


@pytest.mark.parametrize("job", jobs.JOBS)
def test_plans_have_no_cross_joins_or_unnecessary_python_udfs(runs, job):
    python_operators = (
        "Python|Arrow|Pandas" if job in SQL_ONLY_JOBS else "BatchEvalPython"
    )
    assert (
        re.findall(
            f"CartesianProduct|NestedLoopJoin|{python_operators}", runs[job].result()[1]
        )
        == []
    )


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(result, corpus, job):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(STATEMENTS[job])
        assert list(result(job)[0].asDict()) == expected.columns
        assert_same_rows(result(job), expected.fetchall())


def test_cli_exports_job_result(spark, result, corpus, target):
    main(["benchmark_contamination", "--corpus", corpus, "--export", target])
    assert_same_rows(
        spark.read.parquet(target).collect(), result(jobs.benchmark_contamination)
    )


def test_token_counts(result, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(jobs.COUNTING_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2_048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(result(jobs.token_counts), expected)


def test_bpe_digests(result, texts):
    encode = naive.load_tiktoken_encoding(
        get_vocabulary_path(jobs.TRAINING_RANKS)
    ).encode_ordinary
    expected = [
        (
            doc_id,
            len(encode(text)),
            digest(" ".join(map(str, encode(text)))),
            digest(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result(jobs.bpe_round_trip), expected)


def test_detects_base_pii_without_learning_from_random_contexts(result, texts):
    def build_expected_row(doc_id):
        spans = naive.base_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in naive.BASE_PII_PATTERNS
        )
        return doc_id, *counts, digest(serialized_spans), serialized_spans

    assert_same_rows(result(jobs.personal_data), map(build_expected_row, texts))


def test_page_texts_match_article_blocks(result, corpus):
    def build_expected_row(page):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        result(jobs.page_texts),
        map(build_expected_row, read_corpus_rows(corpus, "pages")),
    )


def test_embedding_groups(result, corpus):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_corpus_rows(corpus, "embeddings")
    ]
    groups = naive.cosine_groups(vectors)
    expected = [
        (vec_id, n_links, group_id, vec_id == group_id, 1.0)
        for vec_id, (n_links, group_id) in groups.items()
    ]
    assert_same_rows(result(jobs.near_duplicate_embeddings), expected)


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, result, corpus, tmp_path
):
    docs = read_corpus_rows(corpus, "documents")
    predictions = result(jobs.document_languages)
    held_out = {
        doc["doc_id"]: doc
        for doc in docs
        if crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    assert {row.doc_id for row in predictions if row.held_out} == set(held_out)
    labeled = [
        row for row in predictions if row.held_out and held_out[row.doc_id]["lang"]
    ]
    correct = [row for row in labeled if row.lang_pred == held_out[row.doc_id]["lang"]]
    assert len(correct) >= 0.95 * len(labeled)

    for doc in held_out.values():
        doc["lang"] = "xx"
    relabeled_corpus = write_corpus(
        tmp_path, documents=[tuple(doc.values()) for doc in docs]
    )
    assert_same_rows(
        jobs.document_languages(spark, relabeled_corpus).collect(), predictions
    )
