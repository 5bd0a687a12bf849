"""Suggest keyword rules for texts currently classified as OTHER."""

import math

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import OTHER, Rules
from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators.frames import (
    create_literal_df,
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.rule_table import (
    RuleTable,
    apply_rule_table,
    find_keyword_matches,
    rules_to_df,
)
from funnelworks.operators.skew import salted_join
from funnelworks.plans.model import Source, open_model
from funnelworks.quality.mappings import get_rule_sets, count_text_usage
from funnelworks.sources.scratch import materialize

# Synonyms for the existing groups, in English and in languages common among restaurateurs.
SYNONYMS = {
    "PAID_SOCIAL": ("INSTAGRAM", "TIKTOK", "LINKEDIN", "REDES SOCIALES"),
    "OUTBOUND": ("SALES CALL", "COLD EMAIL", "LLAMADA"),
    "MEDIA": ("PODCAST", "RADIO", "NEWSPAPER", "MAGAZINE", "TELEVISION"),
    "SEARCH": ("BING", "SEARCH ENGINE", "BÚSQUEDA", "搜索"),
    "REFERRAL": ("REFERRED", "REFERIDO"),
    "WOM": ("FRIEND", "AMIGO", "BOCA A BOCA", "朋友"),
    "NO_SHOW": ("NO SHOW", "MISSED DEMO"),
    "NO_DECISION": ("UNRESPONSIVE", "NO RESPONSE", "GHOSTED", "SIN RESPUESTA"),
    "PRICE": ("EXPENSIVE", "BUDGET", "PRICING", "PRECIO", "价格"),
    "COMPETITOR": ("COMPETITOR", "COMPETENCIA"),
}

# A phrase that starts or ends with a stop word is a fragment and cannot name a new group.
STOP_WORDS = (
    "A AN THE MY OUR HIS HER THEIR I WE HE SHE IT THEY ME US YOU THEM AND OR BUT AS AT BY FOR FROM "
    "IN OF ON TO VIA WITH ABOUT IS ARE WAS WERE HAS HAVE HAD DE DEL EL EN LA POR UN Y"
).split()

# Fuzzy matching allows one edit per this many letters of a known keyword.
_LETTERS_PER_TYPO = 6

_NOT_LETTERS = r"r'\P{L}+'"


def extract_phrases(texts_df: DataFrame, max_words: int) -> DataFrame:
    """Explode each text into distinct phrases: n-grams of up to `max_words`, plus the full text.

    The text is replaced by a `text_id` hash so that output size stays linear in text length.
    """

    def ngram_expr(start: str, num_words: str) -> str:
        joined = f"concat_ws('', slice(pieces, {start}, {num_words}))"
        return rf"regexp_extract({joined}, r'(?s).*\p{{L}}', 0)"

    tokenized_df = derive(
        texts_df,
        text_id="md5(text_key)",
        pieces=r"regexp_extract_all(text_key, r'\p{L}++\P{L}*+', 0)",
    ).filter("size(pieces) > 0")
    ngrams_at_position = f"transform(sequence(1, {max_words:d}), words -> {ngram_expr('at + 1', 'words')})"
    ngrams = f"flatten(transform(pieces, (piece, at) -> {ngrams_at_position}))"
    full_text = f"array({ngram_expr('1', 'size(pieces)')})"
    return derive(
        tokenized_df, phrase=f"explode(array_union({ngrams}, {full_text}))"
    ).drop("text_key", "pieces")


def build_keyword_vocabulary(
    spark: SparkSession, rules_by_set: dict[str, Rules | RuleTable]
) -> DataFrame:
    """Return the keywords of each `rule_set` and the synonyms of its groups as `known` structs."""
    keywords_df = union_by_name(
        *(
            derive(
                rules_to_df(spark, rules), rule_set=literal(name), evidence="'spelling'"
            )
            for name, rules in rules_by_set.items()
        )
    )
    synonyms = [
        (word, group, "synonym") for group, words in SYNONYMS.items() for word in words
    ]
    synonyms = create_literal_df(
        spark, synonyms, keyword="STRING", group_name="STRING", evidence="STRING"
    )
    groups_df = keywords_df.select("rule_set", "group_name").distinct()
    letters_only = f"regexp_replace(keyword, {_NOT_LETTERS}, '')"
    known_struct = (
        f"struct({letters_only} AS bare, keyword AS resembles, group_name, evidence)"
    )
    vocabulary_df = union_by_name(
        keywords_df, groups_df.join(synonyms, "group_name")
    ).filter(f"{letters_only} <> ''")
    return project(vocabulary_df, "rule_set", known=known_struct)


def find_closest_keywords(
    candidates_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Find the closest keyword by edit distance for each `rule_set` and MD5 of `letters`.

    `vocabulary_df` comes from `build_keyword_vocabulary`. A keyword that allows n edits is split
    into n + 1 segments. At least one must match exactly, so a keyword is only compared with
    candidates that contain one of its segments.
    """
    max_edits = f"int(length(known.bare) / {_LETTERS_PER_TYPO})"
    segment_length = f"(length(known.bare) DIV ({max_edits} + 1))"
    segment = f"substring(known.bare, 1 + at * {segment_length}, {segment_length})"
    segments_df = derive(
        vocabulary_df,
        keyword=f"explode(transform(sequence(0, {max_edits}), at -> {segment}))",
    )
    matches_df = find_keyword_matches(candidates_df, "letters", segments_df).select(
        "text_id", "rule_set", "known"
    )
    spellings_df = project(
        candidates_df, "rule_set", "letters", text_id="md5(letters)"
    ).distinct()
    # Caseless scripts usually have no spaces either, so match their keywords as substrings.
    edit_distance = f"""if(
        lower(known.bare) = known.bare AND contains(letters, known.bare),
        0,
        levenshtein(letters, known.bare, {max_edits}))"""
    distances_df = derive(
        matches_df.distinct().join(spellings_df, ["text_id", "rule_set"]),
        slips=edit_distance,
    )
    closest = "min(struct(slips, known))"
    return summarize(
        distances_df.filter("slips >= 0"),
        "rule_set",
        "text_id AS spelling",
        alike=closest,
    )


def propose_rules(
    texts_df: DataFrame,
    rules_by_set: dict[str, Rules | RuleTable],
    min_deals: dict[str, int],
    max_words: int,
) -> DataFrame:
    """Propose rules from texts with `rule_set`, `text_key`, `opportunities` and `unmapped`.

    One phrase is selected per unmapped text. A fuzzy match to a known keyword or synonym ranks
    first and is assigned to that group. Otherwise, the phrase with the highest deal count times
    letter count is proposed as a new group. It must occur in at least its rule set's `min_deals`
    unmapped deals, and in more unmapped than mapped deals, which filters out generic phrases.
    """
    # An explicit "other" is a deliberate answer, so exclude phrases containing that word.
    contains_other = f"array_contains(split(phrase, {_NOT_LETTERS}), {literal(OTHER)})"
    occurrences_df = materialize(
        extract_phrases(texts_df, max_words).filter(f"NOT {contains_other}")
    )
    phrase_counts_df = summarize(
        occurrences_df,
        "phrase",
        "rule_set",
        deals="sum(if(unmapped, opportunities, 0))",
        mapped_deals="sum(if(unmapped, 0, opportunities))",
        letters=f"regexp_replace(phrase, {_NOT_LETTERS}, '')",
    )
    candidates_df = materialize(
        derive(phrase_counts_df.filter("deals > 0"), spelling="md5(letters)")
    )
    closest_df = find_closest_keywords(
        candidates_df, build_keyword_vocabulary(texts_df.sparkSession, rules_by_set)
    )
    enriched_df = candidates_df.join(closest_df, ["rule_set", "spelling"], "left")
    thresholds = ", ".join(map(literals, min_deals.items()))
    is_informative = f"deals >= map({thresholds})[rule_set] AND deals > mapped_deals AND length(letters) > 3"
    boundary_words = ", ".join(
        f"element_at(split(phrase, {_NOT_LETTERS}), {index})" for index in (1, -1)
    )
    has_boundary_stop_word = (
        f"arrays_overlap(array({boundary_words}), array({literals(STOP_WORDS)}))"
    )
    eligible_df = enriched_df.filter(
        f"alike IS NOT NULL OR ({is_informative} AND NOT {has_boundary_stop_word})"
    )
    ranking_key = "struct(-alike.slips, deals * length(letters), phrase)"
    best_phrases_df = summarize(
        salted_join(
            occurrences_df.filter("unmapped"),
            eligible_df,
            ["phrase", "rule_set"],
            "inner",
        ),
        "rule_set",
        "text_id",
        choice=f"max_by(struct(phrase, alike.known), {ranking_key})",
    )
    new_group_name = f"regexp_replace(choice.phrase, {_NOT_LETTERS}, '_')"
    return best_phrases_df.selectExpr(
        "rule_set",
        "choice.phrase AS keyword",
        f"coalesce(choice.known.group_name, {new_group_name}) AS group_name",
        "coalesce(choice.known.evidence, 'frequent_phrase') AS evidence",
        "choice.known.resembles AS resembles",
    ).distinct()


def with_rule_impact(rules: DataFrame, texts_df: DataFrame, rule_set: str) -> DataFrame:
    """Apply a rule set and return the rules that classify any text, with their impact metrics."""
    in_rule_set = f"rule_set = {literal(rule_set)}"
    classified_df = apply_rule_table(
        texts_df.filter(in_rule_set),
        "text_key",
        rules.filter(in_rule_set),
        group="group_name",
        rule_id="rule_id",
    )
    impact_df = summarize(
        classified_df,
        "rule_id",
        texts="count(*)",
        **build_sum_measures("opportunities"),
        example="min(struct(-opportunities, text_key)).text_key",
    )
    return rules.join(impact_df, "rule_id")


def suggest_keyword_rules(
    spark: SparkSession,
    source: Source,
    min_deals: int = 3,
    max_words: int = 5,
    priority: int = 1_000,
    min_share: float = 0.0,
) -> DataFrame:
    """Suggest rules for misspelled, foreign-language and free-form texts that match no keyword.

    A keyword is an n-gram of up to `max_words` words, or a full text. The first five columns can be
    appended directly to the rule table: the id is a hash of the rule set and keyword, and
    `priority` should sort after the existing rules. Rules for new groups get `priority` + 1. The
    other columns give each rule's evidence and the number of texts and opportunities it would move
    out of OTHER. `share` is the fraction of the rule set's unmapped opportunities that it covers.

    A new group requires `min_deals` deals, regardless of input size. To keep only larger groups,
    set `min_share` to also require that fraction of the rule set's unmapped deals.
    """
    model = open_model(spark, source)
    usage_df = union_by_name(
        *(
            derive(
                count_text_usage(model["typed_opportunities"], column, rules),
                rule_set=literal(name),
            )
            for name, (column, rules) in get_rule_sets(model).items()
        )
    )
    is_unmapped = f"group_name = {literal(OTHER)}"
    texts_df = materialize(
        project(usage_df, "rule_set", "text_key", "opportunities", unmapped=is_unmapped)
    )
    rules_by_set = {name: rules for name, (_, rules) in get_rule_sets(model).items()}
    unmapped_df = texts_df.filter("unmapped")
    deal_counts = dict(
        summarize(
            unmapped_df, "rule_set", **build_sum_measures("opportunities")
        ).collect()
    )
    min_deals_by_set = {
        name: max(min_deals, math.ceil(min_share * deal_counts.get(name, 0)))
        for name in rules_by_set
    }
    proposals_df = propose_rules(
        texts_df, rules_by_set, min_deals_by_set, max_words
    ).selectExpr(
        "shiftrightunsigned(xxhash64(rule_set, keyword), 1) AS rule_id",
        "rule_set",
        f"{priority:d} + int(resembles IS NULL) AS priority",
        "* EXCEPT (rule_set)",
    )
    proposals_df = materialize(proposals_df)

    def measure_impact(name: str) -> DataFrame:
        share = f"opportunities / {deal_counts.get(name, 1)}"
        return derive(with_rule_impact(proposals_df, unmapped_df, name), share=share)

    return union_by_name(*map(measure_impact, rules_by_set))
