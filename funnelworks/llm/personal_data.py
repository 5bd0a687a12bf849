"""PII detection using format matching and bootstrapped context patterns. Spark SQL only.

Email addresses, IP addresses, card numbers and phone numbers can be validated by format and serve
as seeds. The words before and after an identifier form context patterns, such as
`account number _`. Patterns and identifiers are then scored iteratively (Pantel and Pennacchiotti,
"Espresso", 2006): a pattern is reliable if it occurs next to known PII, and identifiers that occur
next to a reliable pattern are in turn labeled as PII.
"""

from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier, literal, literals
from funnelworks.llm.joins import (
    count_occurrences,
    lookup_join,
    row_key,
    join_by_row_key,
)
from funnelworks.llm.texts import text_or_empty
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.sources.scratch import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time
# linear and prevent stack overflows on very long runs of letters or digits.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++(?:\.\d++){3}",
    "card": r"\d(?:[ -]?\d){13,}+",
    "phone": r"\+\d[ ().\d-]+\d",
    # Grouped digits, or a word of six or more characters that contains a digit, `_` or `@`.
    LEARNED_KIND: r"(?<![\w.@+-])(?:\+?\(?\d(?:[ ().-]{0,2}\d){6,}+(?![\w@])"
    r"|(?=[A-Za-z.+-]*+[\d_@])[\w@+][\w.@+-]{4,}\w)",
}

# Cheap predicates that a text must pass before the full regex for each kind is run.
_PREFILTERS = {
    "email": "contains(text, '@')",
    "ip": r"text RLIKE r'\d\.\d'",
    "card": "true",
    "phone": "contains(text, '+')",
    LEARNED_KIND: "true",
}

_DIGITS = r"regexp_extract_all(value, r'\d', 0)"
_LUHN_SUM = f"""aggregate(
    transform(reverse({_DIGITS}), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""
_IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> (try_cast(part AS INT) <= 255) IS TRUE)
    WHEN 'card' THEN size({_DIGITS}) <= 19 AND {_LUHN_SUM} % 10 = 0
    WHEN 'phone' THEN size({_DIGITS}) BETWEEN 10 AND 15
    ELSE true END"""

_WORD = literal(r"[\p{L}\p{N}]+")
_CONTEXT_CHARS = 64
_PATTERN_KEYS = ("phrase", "side")


def find_pii_spans(
    docs: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    rounds: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    known_identifiers: DataFrame | None = None,
) -> DataFrame:
    """Return each row's id and PII `spans` (start, end, kind, confidence), sorted by start and kind.

    Offsets are zero-based code point positions, and the end is exclusive. Each base kind is matched
    independently (leftmost, non-overlapping) and has confidence 1. Matches that fail validation
    (IP octet range, Luhn checksum, digit count) do not produce base spans.

    A pattern is reliable once it occurs next to `min_support` known identifiers and its confidence
    reaches `min_confidence`. Confidence is the fraction of the phrase's corpus occurrences that are
    adjacent to an identifier, times the mean confidence of those identifiers. Every occurrence of a
    learned identifier is labeled unless it overlaps a base span. `rounds` caps the number of
    propagation steps from a seed, which limits semantic drift.

    The `value` column of `known_identifiers` supplies extra seeds that cannot be validated by
    format, such as customer numbers. They are matched case-insensitively against whole identifiers
    and labeled with confidence 1. Null and duplicate values are ignored.

    Null and empty texts have no spans. Texts are never truncated, and empty input returns no rows.
    Every row is returned, including those with null or duplicate ids. Other columns are ignored.
    """
    text = text_or_empty(text_column)
    texts = project(docs, doc=row_key(id_column, text), text=text)
    mentions = materialize(_extract_mentions(texts))
    edges = materialize(
        _build_pattern_graph(mentions, texts, min_confidence, min_support)
    )
    known_instances = project(edges.filter("false"), "instance")
    if known_identifiers is not None:
        known_hashes = project(
            known_identifiers, instance=_instance_hash(text_or_empty("value"))
        )
        known_instances = materialize(known_hashes.distinct())
    learned_instances = _bootstrap_instances(
        edges,
        derive(known_instances, confidence="1D"),
        min_confidence,
        min_support,
        rounds,
    )

    spans = union_by_name(
        derive(mentions.filter("seed"), confidence="1D"),
        lookup_join(
            mentions.filter("NOT seed").drop("patterns"),
            learned_instances,
            ["instance"],
        ),
    )
    kind_rank = f"array_position(array({literals(_PII_REGEXES)}), kind)"
    sortable_span = (
        f"struct(start, {kind_rank}, struct(start, `end`, kind, confidence) AS span)"
    )
    spans_by_doc = summarize(
        spans, "doc", spans=f"sort_array(collect_set({sortable_span})).span"
    )
    return project(
        join_by_row_key(texts.select("doc"), spans_by_doc, "doc"),
        f"doc.id AS {identifier(id_column)}",
        spans="coalesce(spans, array())",
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidate identifiers with their offsets, `instance` hash and `patterns`.

    Spark does not expose match offsets, so they are computed as a running sum of gap and match
    lengths.
    """
    # Deduplicate matches from duplicate rows first, so each window partition covers only one text.
    matches = _find_regex_matches(texts).distinct().repartition("doc")
    end_expr = "sum(gap + length(value)) OVER (PARTITION BY doc, kind ORDER BY number)"
    spans = derive(
        derive(matches, end=end_expr).filter(_IS_VALID),
        start="`end` - length(value)",
        seed=f"kind <> {literal(LEARNED_KIND)}",
    )
    overlaps_seed = (
        "start < max(if(seed, `end`, 0)) OVER (PARTITION BY doc ORDER BY start) OR "
        "`end` > min(if(seed, start, NULL)) OVER (PARTITION BY doc ORDER BY start DESC)"
    )
    mentions = derive(spans, covered=overlaps_seed).filter(
        "seed OR covered IS NOT TRUE"
    )

    def build_patterns(
        side: str, unigram_index: int, bigram_indices: tuple[int, int]
    ) -> str:
        unigram, first, second = (
            f"try_element_at({side}, {i})" for i in (unigram_index, *bigram_indices)
        )
        hashes = f"slice(array(xxhash64({unigram}), xxhash64({first}, {second})), 1, size({side}))"
        return (
            f"transform({hashes}, phrase -> struct(phrase AS phrase, '{side}' AS side))"
        )

    tokenized = derive(mentions, before=_words("before"), after=_words("after"))
    patterns = f"concat({build_patterns('before', -1, (-2, -1))}, {build_patterns('after', 1, (1, 2))})"
    output_columns = ("doc", "kind", "start", "`end`", "seed")
    return project(
        tokenized, *output_columns, instance=_instance_hash("value"), patterns=patterns
    )


def _find_regex_matches(texts: DataFrame) -> DataFrame:
    """Return each kind's matches with their `number`, `gap` from the previous match and context."""
    value_exprs, gap_exprs, match_exprs = {}, {}, []
    for kind, pattern in _PII_REGEXES.items():
        values_column = f"{kind}_values"
        gaps_column = f"{kind}_gaps"
        extract_expr = f"regexp_extract_all(text, {literal(pattern)}, 0)"
        value_exprs[values_column] = f"if({_PREFILTERS[kind]}, {extract_expr}, array())"
        gap_exprs[gaps_column] = (
            f"if(size({values_column}) > 0, split(text, {literal(pattern)}), array())"
        )
        match_exprs.append(f"""transform({values_column}, (value, at) -> struct(
                '{kind}' AS kind, at AS number, value AS value, length({gaps_column}[at]) AS gap,
                right({gaps_column}[at], {_CONTEXT_CHARS}) AS before,
                left({gaps_column}[at + 1], {_CONTEXT_CHARS}) AS after))""")
    extracted = derive(
        derive(texts.filter(r"text RLIKE r'[\d_@]'"), **value_exprs), **gap_exprs
    )
    matches_by_doc = project(
        extracted, "doc", matches=f"concat({', '.join(match_exprs)})"
    )
    # With plain `inline`, Spark would run the regexes twice, once just to check for empty arrays.
    return matches_by_doc.selectExpr("doc", "inline_outer(matches)").filter(
        "kind IS NOT NULL"
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Build one edge per instance and candidate pattern, with the pattern's `fill` rate."""
    occurrences = mentions.selectExpr("instance", "seed", "inline(patterns)")
    edges = materialize(
        summarize(
            occurrences, *_PATTERN_KEYS, "instance", seen="count(*)", seed="max(seed)"
        )
    )
    patterns = summarize(
        edges, *_PATTERN_KEYS, instances="count(*)", sightings="sum(seen)"
    )
    patterns = materialize(patterns.filter(f"instances >= {min_support}"))

    tokenized = project(texts, words=_words("text"))
    bigrams = tokenized.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (a, b)"
    )
    phrases = bigrams.selectExpr(
        "stack(2, xxhash64(a), nvl2(b, xxhash64(a, b), NULL)) AS phrase"
    )
    phrase_counts = count_occurrences(phrases, patterns, "phrase")
    fill_rates = derive(
        patterns.join(phrase_counts, "phrase"), fill="least(1D, sightings / uses)"
    )
    candidate_patterns = materialize(
        fill_rates.filter(f"fill >= {literal(min_confidence)}")
    )
    return lookup_join(edges, candidate_patterns, _PATTERN_KEYS).select(
        *_PATTERN_KEYS, "instance", "seed", "fill"
    )


def _bootstrap_instances(
    edges: DataFrame,
    known_instances: DataFrame,
    min_confidence: float,
    min_support: int,
    rounds: int,
) -> DataFrame:
    """Return `known_instances` plus each learned instance with its best pattern's `confidence`."""
    instances = known_instances
    instance_count = known_instances.count()
    for _ in range(rounds):
        scored_edges = derive(
            lookup_join(edges, instances, ["instance"], "left"),
            trust="if(seed, 1, confidence)",
        )
        scored_patterns = summarize(
            scored_edges,
            *_PATTERN_KEYS,
            support="count(trust)",
            confidence="max(fill) * sum(trust) / count(*)",
        )
        reliable_patterns = scored_patterns.filter(
            f"support >= {min_support} AND confidence >= {literal(min_confidence)}"
        )
        accepted = lookup_join(
            edges.filter("NOT seed"), materialize(reliable_patterns), _PATTERN_KEYS
        )
        accepted = union_by_name(
            accepted.select(*known_instances.columns), known_instances
        )
        instances = materialize(
            summarize(accepted, "instance", confidence="max(confidence)")
        )
        previous_count = instance_count
        instance_count = instances.count()
        if instance_count == previous_count:
            break
    return instances


def _instance_hash(value: str) -> str:
    return f"xxhash64(lower({value}))"


def _words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {_WORD}, 0)"
