"""Parse an HTML page into lines of text and classify each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class LineRole(IntEnum):
    """Markup-based classification of a line: boilerplate (`FURNITURE`), undeclared or prose."""

    FURNITURE = 0
    UNDECLARED = 1
    PROSE = 2


# Inline tags do not break a line, void tags have no content, and prose tags hold body text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union("blockquote dd dt figcaption li p pre td th".split())

# Tags, and keywords in class, id or role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget"
).split()

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_BOILERPLATE_NAME = re.compile(
    "(?<![a-z0-9])(?<!has-)(?<!no-)(?<!with-)(?<!tag-)(?<!category-)"
    f"(?:{'|'.join(_BOILERPLATE_WORDS)})(?![a-z])"
)


class _Element(NamedTuple):
    name: str
    furniture: bool = False
    prose: bool = False
    link: bool = False
    code: bool = False
    # Content priority: 2 inside an article element, otherwise 1 inside the main element, else 0.
    nearness: int = 0


def text_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return the non-empty text blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Malformed HTML is parsed on a best-effort basis. If
    the page has an article element (or, failing that, a main element), everything outside it is
    classified as boilerplate.
    """
    blocks, fragments = [], []
    stack, open_tag_counts = [_Element("")], Counter()

    def flush_block() -> None:
        retained = [
            fragment for fragment in fragments if not fragment[1].furniture
        ] or fragments
        if text := " ".join("".join(text for text, _ in retained).split()):
            only_links = not any(
                map(str.isalnum, "".join(t for t, elem in retained if not elem.link))
            )
            blocks.append(
                (
                    text,
                    retained[0][1],
                    only_links and any(elem.link for _, elem in retained),
                )
            )
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_tag_counts[tag]:
            popped_tag = stack.pop().name
            open_tag_counts[popped_tag] -= 1
            if popped_tag == tag:
                break

    for _, closing, tag, attributes, text in _TOKEN.findall(html):
        tag = tag.lower()
        if text or tag == "br":
            fragments.append((unescape(text) if text else " ", stack[-1]))
        elif tag:
            if tag not in _INLINE_TAGS:
                if fragments:
                    flush_block()
                close_tag("p")
                if (
                    tag == stack[-1].name
                    and tag in _PROSE_TAGS - {"blockquote"}
                    and not closing
                ):
                    close_tag(tag)
            if closing:
                close_tag(tag)
            elif tag not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
                stack.append(_open_element(tag, attributes, stack[-1]))
                open_tag_counts[tag] += 1
    flush_block()

    max_priority = max(
        (elem.nearness for _, elem, _ in blocks if not elem.furniture), default=0
    )
    return [
        (text, _classify_line(elem, only_links, max_priority))
        for text, elem, only_links in blocks
    ]


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attr_values = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    is_main = tag == "main" or attr_values.get("role", "").strip("\"'") == "main"
    if is_main or tag in ("html", "body"):
        is_boilerplate = False
    else:
        is_article_header = tag == "header" and parent.nearness == 2
        # Skip headings, whose IDs repeat their text, and code, whose classes mark syntax.
        check_attrs = attr_values and not parent.code and tag not in _HEADING_TAGS
        attr_text = (
            " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
            if check_attrs
            else ""
        )
        is_boilerplate = (
            parent.furniture
            or (tag in _BOILERPLATE_TAGS and not is_article_header)
            or "hidden" in attr_values
            or bool(_BOILERPLATE_NAME.search(attr_text))
        )
    priority = max(parent.nearness, 2 if tag == "article" else int(is_main))
    is_prose = parent.prose or tag in _PROSE_TAGS
    is_link = parent.link or tag == "a"
    return _Element(
        tag,
        is_boilerplate,
        is_prose,
        is_link,
        parent.code or tag in ("code", "pre"),
        priority,
    )


def _classify_line(elem: _Element, only_links: bool, max_priority: int) -> LineRole:
    if elem.furniture or elem.nearness < max_priority:
        return LineRole.FURNITURE
    if elem.nearness and elem.prose:
        return LineRole.PROSE
    return LineRole.FURNITURE if only_links else LineRole.UNDECLARED
