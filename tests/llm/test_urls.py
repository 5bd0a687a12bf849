"""Compare indexed URL rule matching with a brute-force reference. All hosts are synthetic."""

from random import Random

from funnelworks.llm import urls
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_sorted

RULE_COLUMNS = "host STRING, path STRING, verdict STRING, priority INT"


def collect_url_verdicts(spark, page_urls, rules, *columns):
    pages_df = make_df(spark, list(enumerate(page_urls)), "page_id BIGINT, url STRING")
    return collect_sorted(
        urls.with_url_verdicts(pages_df, make_df(spark, rules, RULE_COLUMNS)), *columns
    )


def test_longest_matching_rule_takes_precedence(any_session):
    rng = Random(0)

    def random_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "net"], k=rng.randint(1, max_parts))
        )
        path_parts = rng.choices(
            ["/", "/", "en", "En", "e", ".", "(+\\"], k=rng.randrange(max_parts + 1)
        )
        return host, rng.choice(["", *["/" + "".join(path_parts)] * 5])

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"]), 0)
        for _ in range(150)
    ]
    host_path_pairs = [random_host_and_path(4) for _ in range(600)]

    def match_brute_force(host, path):
        matches = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict, _ in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[1:] if matches else ("allow", None)

    page_urls = [f"http://{host}{path}?q=/en/" for host, path in host_path_pairs]
    expected = [match_brute_force(*pair) for pair in host_path_pairs]
    assert (
        collect_url_verdicts(any_session, page_urls, rules, "verdict", "rule")
        == expected
    )


def test_parses_host_and_path_from_edge_case_urls(spark):
    cases = {
        None: ("", ""),
        "": ("", ""),
        "example.net/en/": ("", ""),
        "HTTP://WWW.É.Example:80/A b\n/c#d?e": ("www.É.example:80", "/A b\n/c"),
        "x://host?next=y://other/path": ("host", ""),
        "file:///" + "a/" * 50_000: ("", "/" + "a/" * 50_000),
    }
    assert collect_url_verdicts(spark, cases, [], "host", "path") == list(
        cases.values()
    )


def test_wildcards_word_boundaries_and_priorities(spark):
    rules = [
        *urls.build_host_word_rules(["casino"], priority=0),
        (None, "*.ex", "block", None),
        ("*bad*", None, "block", 0),
        ("museum", "", "allow", 1),
        ("example", "/", None, 9),
    ]
    cases = {
        "http://www.casino-win.example/": "block",
        "http://casinos.example/casino": "allow",
        "http://casino.museum/": "allow",
        "http://files.example/setup.exe": "block",
        "http://sinbad.example": "block",
        "http://good.example/bad": "allow",
    }
    assert collect_url_verdicts(spark, cases, rules, "verdict") == list(cases.values())


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    rules = [("shop.example", "/en/sal"), ("example", "/de/"), ("*shop*", "")]
    tokens_df = make_df(
        spark, [("example",), ("shop",)] * 3 + [("/en",), ("/de",)] * 2, "token STRING"
    )
    index_df = urls.build_rule_index(
        urls.rule_table(spark, [(*rule, "block", 0) for rule in rules]), tokens_df
    )
    assert dict(index_df.select("rule", "token").collect()) == {
        "shop.example/en/sal": "/en",
        "example/de/": "/de",
        "*shop*": "",
    }


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [*[(None, "http://a.net/", 1, 2)] * 2, (None, "http://a.org/", 1, 2)]
    pages_df = make_df(spark, rows, "page_id BIGINT, url STRING, host INT, _row INT")
    rules = urls.rule_table(spark, [("net", "/", "block", 0)] * 2)
    assert_same_rows(
        urls.with_url_verdicts(pages_df, rules)
        .select("host", "_row", "verdict")
        .collect(),
        [("a.net", 2, "block"), ("a.net", 2, "block"), ("a.org", 2, "allow")],
    )
