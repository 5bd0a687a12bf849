"""URL filtering with any number of allow and block pattern rules. Spark SQL only.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one token that all matching URLs must contain, choosing the token that is rarest among the URLs.
URLs are joined to the index by token, and only the candidate rules' regexes are evaluated.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.sqltext import literal
from funnelworks.llm.joins import (
    count_occurrences,
    lookup_join,
    row_key,
    unique_column_name,
    join_by_row_key,
)
from funnelworks.llm.texts import lower_ascii, text_or_empty
from funnelworks.operators.frames import create_literal_df, derive, project, summarize
from funnelworks.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pornography, drug spam or advertising.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "spam", "viagra"),
    *("ads", "adserver", "tracker"),
)

_TOKEN = "[a-z0-9]+"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# A rule token matches a whole URL token unless it is next to a `*` wildcard or ends the path prefix.
_WHOLE_HOST_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_WHOLE_PATH_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?=[^*])"


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`."""
    return lower_ascii(f"regexp_extract({url}, '://([^/?#]*)', 1)")


def extract_path(url: str) -> str:
    """Return SQL for the path, from the end of the host up to `?` or `#`."""
    return f"regexp_extract({url}, '://[^/?#]*([^?#]*)', 1)"


def rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str, int]]
) -> DataFrame:
    """Create a small DataFrame of rules from (host, path, verdict, priority) tuples."""
    return create_literal_df(
        spark, rules, host="STRING", path="STRING", verdict="STRING", priority="INT"
    )


def build_host_word_rules(
    words: Iterable[str], priority: int
) -> list[tuple[str, str, str, int]]:
    """Build rules that block hosts containing any of `words` as a whole word."""
    return [(f"*^{word}^*", "", BLOCK, priority) for word in words]


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule`, its `priority` and the `verdict`.

    A rule (`host`, `path`, `verdict`, `priority`) matches its host and all subdomains if its path
    is a prefix of the URL's path. In both host and path, `*` matches any characters and `^` matches
    a word boundary. Precedence is highest priority, then longest rule, then `block`. If no rule
    matches, `rule` and `priority` are null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. URLs are never truncated, and
    empty input returns no rows. Every row is returned, including duplicates, and existing columns
    with these five names are overwritten. In a rule, a null host defaults to `*`, a null path to an
    empty string and a null priority to 0. Rules with a null verdict are ignored.
    """
    url = text_or_empty(url_column)
    join_key = unique_column_name(pages, "_row")
    match_column = unique_column_name(pages, "_winner")
    url_columns = {
        join_key: row_key(id_column, url),
        "host": extract_host(url),
        "path": extract_path(url),
    }
    url_tokens = project(
        project(pages, **url_columns),
        join_key,
        address="concat(host, path)",
        token=f"explode({_extract_url_tokens(_TOKEN, _TOKEN)})",
    )
    candidates = lookup_join(
        url_tokens, materialize(build_rule_index(rules, url_tokens)), ["token"]
    )
    best_match_expr = "max(struct(priority, length(rule) AS length, verdict, rule))"
    best_matches = summarize(
        candidates.filter("regexp_like(address, regex)"),
        join_key,
        **{match_column: best_match_expr},
    )
    return derive(
        join_by_row_key(derive(pages, **url_columns), best_matches, join_key),
        rule=f"{match_column}.rule",
        priority=f"{match_column}.priority",
        verdict=f"coalesce({match_column}.verdict, {literal(default)})",
    ).drop(join_key, match_column)


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule and its `regex` by the rule token that occurs in the fewest URLs.

    A rule with no whole token is indexed by the empty token, which every URL has.
    """
    normalized_rules = project(
        rules.filter("verdict IS NOT NULL"),
        "verdict",
        host=lower_ascii("coalesce(host, '*')"),
        path="coalesce(path, '')",
        priority="coalesce(priority, 0)",
    )
    tokens_expr = _extract_url_tokens(_WHOLE_HOST_TOKEN, _WHOLE_PATH_TOKEN)
    rule_tokens = materialize(derive(normalized_rules, token=f"explode({tokens_expr})"))
    token_counts = materialize(count_occurrences(url_tokens, rule_tokens, "token"))
    rarest_token = (
        "min(struct(token = '', coalesce(uses, 0), -length(token), token)).token"
    )
    indexed_rules = summarize(
        lookup_join(rule_tokens, token_counts, ["token"], "left"),
        *normalized_rules.columns,
        token=rarest_token,
    )

    subdomain_regex = f"if(startswith(host, '*'), '', {literal(r'(?:[^/]*\.)?')})"
    host_regex = _pattern_to_regex("host", "[^/]*")
    path_regex = _pattern_to_regex("path", ".*")
    regex = (
        f"concat('(?s)^', {subdomain_regex}, {host_regex}, '(?![^/])', {path_regex})"
    )
    return project(
        indexed_rules,
        "token",
        "verdict",
        "priority",
        rule="concat(host, path)",
        regex=regex,
    )


def _extract_url_tokens(host_token_regex: str, path_token_regex: str) -> str:
    """Return SQL for the distinct tokens of `host` and `path`. Path tokens are prefixed with `/`."""
    host_tokens = f"regexp_extract_all(host, {literal(host_token_regex)}, 0)"
    path_tokens = (
        f"regexp_extract_all({lower_ascii('path')}, {literal(path_token_regex)}, 0)"
    )
    return f"array_distinct(concat(array(''), {host_tokens}, transform({path_tokens}, t -> '/' || t)))"


def _pattern_to_regex(pattern: str, wildcard_regex: str) -> str:
    escaped = f"regexp_replace({pattern}, {literal(r'[\p{Punct}&&[^*^]]')}, {literal(r'\\$0')})"
    return f"replace(replace({escaped}, '^', {literal(_TOKEN_BOUNDARY)}), '*', {literal(wildcard_regex)})"
