"""Convert raw documents to training token ids: filter, clean, deduplicate and encode.

Each stage consumes the previous stage's output, and all but the last return the `documents` schema.
In every stage, texts are processed without truncation, extra columns are dropped regardless of
name, and empty input yields empty output. Identical rows are kept or dropped together, and
deduplication retains the document with the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.llm import bpe
from funnelworks.llm.decontamination import drop_contaminated
from funnelworks.llm.jaccard import drop_near_duplicates
from funnelworks.llm.jobs import HELD_OUT, TRAINING_RANKS, read_table
from funnelworks.llm.language import fit_language_model, keep_known_languages
from funnelworks.llm.lines import remove_boilerplate_lines
from funnelworks.llm.vocabularies import get_vocabulary_path
from funnelworks.operators.frames import derive, project
from funnelworks.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Unlabelled documents are excluded from training but are still classified and filtered.
    """
    model = fit_language_model(docs.filter(f"NOT {HELD_OUT}"))
    return keep_known_languages(docs.select(*DOCUMENT_COLUMNS), model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document containing them.

    Documents left blank are dropped and `n_chars` is recomputed. Null sources are not counted, and
    texts that were already null or empty pass through unchanged.
    """
    cleaned = remove_boilerplate_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    filtered = cleaned.filter(r"n_removed = 0 OR text RLIKE r'\S'")
    return derive(filtered, n_chars="bigint(length(text))").select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with a null id, or null or blank text, are not clustered and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Documents with null or empty text are kept.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to the original text.

    Null and empty texts produce no tokens.
    """
    return project(
        bpe.round_trip(
            docs.select(*DOCUMENT_COLUMNS), get_vocabulary_path(TRAINING_RANKS)
        ),
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens="bigint(size(token_ids))",
        round_trips="decoded = CAST(coalesce(text, '') AS BINARY)",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
