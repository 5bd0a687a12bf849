"""Jobs that run the operators on full corpus tables with production settings.

A corpus is a directory with the Parquet files or directories `documents` (doc_id, text, lang,
source, n_chars), `pages` (page_id, url, html), `embeddings` (vec_id, embedding) and `benchmark`
(item_id, text). Each job reads only the data it needs and returns one row per input row.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.sqltext import literal
from funnelworks.llm import bpe, urls
from funnelworks.llm.decontamination import with_benchmark_matches
from funnelworks.llm.embeddings import find_embedding_groups
from funnelworks.llm.jaccard import find_near_duplicate_groups
from funnelworks.llm.language import fit_language_model, with_language
from funnelworks.llm.lines import remove_boilerplate_lines
from funnelworks.llm.main_text import extract_main_texts
from funnelworks.llm.personal_data import BASE_KINDS, LEARNED_KIND, find_pii_spans
from funnelworks.llm.token_counts import with_token_counts
from funnelworks.llm.vocabularies import get_vocabulary_path
from funnelworks.operators.frames import derive, project
from funnelworks.sources.extracts import file_name

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048

# Selects the 20% of documents that are held out from language model training.
HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 5 = 0)"

# Site-specific (host, path, verdict) rules. They take precedence over the general rules.
SITE_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(corpus).rstrip('/')}/{file_name(table)}")


def token_counts(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    tokenizer_path = get_vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = with_token_counts(
        read_table(spark, corpus, "documents"), tokenizer_path
    )
    over_limit_expr = f"n_tokens > {CONTEXT_TOKENS}"
    return project(
        counts_df, "doc_id", "n_bytes", "n_tokens", over_limit=over_limit_expr
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items by 10-gram overlap."""
    docs_df, benchmark_df = (
        read_table(spark, corpus, table) for table in ("documents", "benchmark")
    )
    return project(
        with_benchmark_matches(docs_df, benchmark_df),
        "doc_id",
        "n_words",
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="size(hit_words) > 0",
    )


def texts_without_boilerplate(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, corpus, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    ranks_path = get_vocabulary_path(TRAINING_RANKS, tokenizer_dir)
    return project(
        bpe.round_trip(read_table(spark, corpus, "documents"), ranks_path),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs_df = read_table(spark, corpus, "documents")
    predictions_df = with_language(
        docs_df, fit_language_model(docs_df.filter(f"NOT {HELD_OUT}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs_df = read_table(spark, corpus, "documents")
    return find_near_duplicate_groups(docs_df, shingle_words=4, threshold=0.85)


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads and comments."""
    return derive(
        extract_main_texts(read_table(spark, corpus, "pages")),
        n_chars="bigint(length(text))",
    )


def near_duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Link and group vectors at a cosine threshold of 0.9, marking each group's first as `kept`."""
    groups_df = find_embedding_groups(read_table(spark, corpus, "embeddings"))
    kept_expr = "vec_id = component_id AS kept"
    return groups_df.selectExpr(
        "vec_id", "n_links", "component_id", kept_expr, "audited_recall"
    )


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the base PII kinds."""

    def serialize_spans(spans_expr: str) -> str:
        format_expr = "span -> concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_expr}, {format_expr}), ',')"

    def filter_by_kind(condition: str) -> str:
        return f"filter(spans, span -> span.kind {condition})"

    return project(
        find_pii_spans(read_table(spark, corpus, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size({filter_by_kind(f'= {literal(kind)}')}))"
            for kind in BASE_KINDS
        },
        base_sha256=f"sha2({serialize_spans(filter_by_kind(f'<> {literal(LEARNED_KIND)}'))}, 256)",
        spans=serialize_spans("spans"),
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each URL by site `rule`, then by blocked host `pattern`, allowing it by default."""
    rules = [(*rule, 1) for rule in SITE_RULES] + urls.build_host_word_rules(
        urls.BLOCKED_HOST_WORDS, 0
    )
    verdicts_df = urls.with_url_verdicts(
        read_table(spark, corpus, "pages"), urls.rule_table(spark, rules)
    )
    return verdicts_df.selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority = 1, rule, NULL) AS rule",
        "verdict",
        "if(priority = 0, rule, NULL) AS pattern",
    )


JOBS = (
    url_verdicts,
    page_texts,
    document_languages,
    texts_without_boilerplate,
    near_duplicate_documents,
    near_duplicate_embeddings,
    personal_data,
    benchmark_contamination,
    token_counts,
    bpe_round_trip,
)
