"""Test main-text extraction on synthetic sites, with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm import main_text
from funnelworks.llm.main_text import find_lcs_positions, extract_main_texts
from funnelworks.llm.markup import LineRole, text_lines
from funnelworks.operators.skew import SALT_COLUMN
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import naive
from tests.llm.corpora import SCHEMAS, collect_sorted

line_id_lists = st.lists(st.integers(0, 5), max_size=25)


def make_plain_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    lines = [
        "Welcome",
        f"All about {section}",
        *paragraphs,
        f"More {section}",
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def make_paragraphs(page_id):
    return [
        f"Part {part} of the long story that only page {page_id} tells."
        for part in (1, 2)
    ]


def extract_content_lines(html):
    return [text for text, role in text_lines(html) if role != LineRole.FURNITURE]


@settings(max_examples=300, deadline=None, database=None)
@given(line_id_lists, line_id_lists)
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = find_lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[i] in remaining for i in positions)
    assert len(positions) == naive.common_subsequence_length(left, right)


def test_page_diff_removes_section_templates_regardless_of_host_partitioning(
    any_session,
):
    sections = [f"topic{n // 2:02d}" for n in range(90)]
    rows = [
        (
            n,
            f"https://Big.example/{section}/{n}",
            make_plain_page(section, *make_paragraphs(n)),
        )
        for n, section in enumerate(sections)
    ]
    texts = extract_main_texts(make_df(any_session, rows, SCHEMAS["pages"]))
    assert collect_sorted(texts, "text") == [
        "\n\n".join(make_paragraphs(n)) for n in range(90)
    ]


def test_preserves_articles_with_exact_near_and_cross_host_duplicates(spark):
    articles = [
        make_paragraphs(0),
        make_paragraphs(1),
        make_paragraphs(1),
        [*make_paragraphs(1), "Updated."],
        make_paragraphs(4),
        make_paragraphs(0),
    ]
    urls = [
        "a.example/0",
        "a.example/1",
        "a.example/1?x",
        "a.example/1b",
        "a.example/2",
        "b.example/",
    ]
    rows = [
        (n, f"http://{url}", make_plain_page("news", *article))
        for n, (url, article) in enumerate(zip(urls, articles, strict=True))
    ]
    single_page_host_lines = [
        "Welcome",
        "All about news",
        *make_paragraphs(0),
        "More news",
        "Imprint",
    ]
    texts = collect_sorted(
        extract_main_texts(make_df(spark, rows, SCHEMAS["pages"])), "text"
    )
    assert texts == [
        "\n\n".join(lines) for lines in [*articles[:5], single_page_host_lines]
    ]


@pytest.mark.parametrize("trust_markup", [True, False])
def test_markup_overrides_page_diff_only_when_trusted(spark, trust_markup):
    def make_page_row(n):
        article = f"<p>{make_paragraphs(n)[0]}<p>A quote.<div>Print this</div>"
        return (
            n,
            f"http://a.example/{n}",
            f"<div class=ad>Offer {n}</div><article>{article}",
        )

    texts = extract_main_texts(
        make_df(spark, [make_page_row(0), make_page_row(1)], SCHEMAS["pages"]),
        trust_markup,
    )
    expected = (
        [make_paragraphs(0)[0], "A quote."]
        if trust_markup
        else ["Offer 0", make_paragraphs(0)[0]]
    )
    assert collect_sorted(texts, "text")[0] == "\n\n".join(expected)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a <b>bo</b>ld\n\t move<br>on&nbsp;&amp;&#x41; &lt;p&gt;",
            ["a bold move on &A <p>"],
        ),
        (
            "<TITLE>t</TITLE><script>x='</p>'</script ><!-- <p>no --><style>p{}</style>y",
            ["y"],
        ),
        ("<a title='a > b' href=/x>link</a> text, 1 < 2", ["link text, 1 < 2"]),
        (
            "<header>h</header><nav>n</nav>x<aside>s</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "out<article><header><h1>T</h1></header>in<footer>f</footer></article>",
            ["T", "in"],
        ),
        (
            "<main><p>x</p><div id=comments><article>first!</article></div></main>",
            ["x"],
        ),
        (
            "<div class='shadow has-sidebar'>x<p class='cookie-notice'>c<p>y</div>",
            ["x", "y"],
        ),
        ("<ul><li class=ad>buy<li>x<li><a href=/>Home</a></ul><p hidden>h", ["x"]),
        (
            "<article class=tag-ads><h2 id=ads>Ads</h2><pre><i class=comment>#</i>",
            ["Ads", "#"],
        ),
        ("</div></p>x<div class='cut", ["x"]),
        ("x<script>never closed", ["x"]),
    ],
)
def test_extracts_content_lines_from_edge_case_markup(html, lines):
    assert extract_content_lines(html) == lines


def test_handles_edge_case_rows_and_very_long_pages(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    angle_brackets = " ".join("<" * 50_000)
    rows = [
        (None, None, None),
        *[(1, "no scheme", "<p>twice")] * 2,
        (2, "http://a.example/", ""),
        (
            3,
            "http://a.example/long",
            "<div>" * 20_000 + make_plain_page("x", *many_lines),
        ),
        (4, "http://a.example/longer", make_plain_page("x", angle_brackets)),
    ]
    pages = make_df(spark, rows, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS text", "2 AS host"
    )
    assert_same_rows(
        extract_main_texts(pages).drop("url").collect(),
        [
            (None, ""),
            (1, "twice"),
            (1, "twice"),
            (2, ""),
            (3, "\n\n".join(many_lines)),
            (4, angle_brackets),
        ],
    )


def test_heavily_duplicated_page_is_salted_and_parsed_only_twice(cramped, monkeypatch):
    parse_count = cramped.sparkContext.accumulator(0)

    def parse_and_count(html):
        parse_count.add(1)
        return text_lines(html)

    monkeypatch.setattr(main_text, "text_lines", parse_and_count)
    stories = [
        *["A story copied all over the site"] * 90,
        "A second story",
        "A third story",
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", f"<div>Menu</div><div>{story}</div>")
        for page_id, story in enumerate(stories)
    ]
    texts = extract_main_texts(
        make_df(cramped, rows, "page_id BIGINT, url STRING, html STRING")
    )
    assert [row.text for row in sorted(texts.collect())] == stories
    assert SALT_COLUMN in texts._jdf.queryExecution().executedPlan().toString()
    assert parse_count.value == 2 * len(rows)
