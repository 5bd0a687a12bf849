"""Extract the main text of web pages by diffing each against its neighbors on the same host.

Pages with similar URLs are assumed to share a template. Their lines are aligned by longest common
subsequence (LCS), and the aligned lines are removed as template content. Only line hashes are
sorted and compared; the HTML itself is never shuffled.

Diffing cannot detect menus and ads that vary between pages, or distinguish a paragraph shared by
two articles from the template. Markup that identifies either case takes precedence.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier, literal
from funnelworks.llm.batches import Columns, map_partitions, with_computed_columns
from funnelworks.llm.joins import lookup_join
from funnelworks.llm.markup import LineRole, text_lines
from funnelworks.llm.texts import decoded, text_or_empty
from funnelworks.llm.urls import extract_host, extract_path
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.operators.skew import hot_keys_from_counts
from funnelworks.sources.scratch import materialize

_BLOCK_SEPARATOR = literal("\n\n")
_PARSING_BATCH_BYTES = 1024**2


def extract_main_texts(
    pages: DataFrame,
    trust_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ID, URL and main `text`, with blocks separated by a blank line.

    If `trust_markup` is false, only diffing is used. Pages on the same host with identical lines
    are deduplicated before diffing, so duplicates never remove each other's content. For pages
    with no host or neighbor, only boilerplate identified by markup is removed. Null or empty HTML
    yields an empty text. Pages are never truncated, ties on path are ordered by content hash, and
    empty input returns no rows. All rows are returned, including those with null or duplicate IDs.
    Other columns are ignored.
    """

    def parse_html(html_batch: pa.Array) -> Columns:
        return [list(map(text_lines, decoded(html_batch)))]

    input_df = project(
        pages,
        id=identifier(id_column),
        url=identifier(url_column),
        html=text_or_empty(html_column),
    )
    lines_schema = "lines ARRAY<STRUCT<text: STRING, role: INT>>"
    parsed_df = with_computed_columns(
        input_df, "html", parse_html, lines_schema, _PARSING_BATCH_BYTES
    ).drop("html")
    if not trust_markup:
        reset_role_expr = (
            f"line -> struct(line.text AS text, {LineRole.UNDECLARED} AS role)"
        )
        parsed_df = derive(parsed_df, lines=f"transform(lines, {reset_role_expr})")
    parsed_df = derive(
        parsed_df, host=extract_host(text_or_empty("url")), content="xxhash64(lines)"
    )

    outlines_df = materialize(_slice_by_path(_build_page_outlines(parsed_df)))
    template_positions_df = materialize(
        _find_template_positions(_with_neighbors(outlines_df.filter("host <> ''")))
    )
    hot_keys = hot_keys_from_counts(
        outlines_df.filter("copies > 1"), "content", "copies"
    )
    retained_positions = (
        "array_except(transform(lines, (line, at) -> at), coalesce(cuts, array()))"
    )
    content_lines = f"filter(transform({retained_positions}, at -> lines[at]), line -> line.role <> {LineRole.FURNITURE})"
    return project(
        lookup_join(
            parsed_df, template_positions_df, ["content", "host"], "left", hot_keys
        ),
        f"id AS {identifier(id_column)}",
        f"url AS {identifier(url_column)}",
        text=f"array_join({content_lines}.text, {_BLOCK_SEPARATOR})",
    )


def find_lcs_positions(own: list[int], other: list[int]) -> list[int]:
    """Return the positions in `own` of a longest common subsequence with `other`."""
    common = set(own).intersection(other)
    positions = [i for i, line in enumerate(own) if line in common]
    aligned = _align(
        [own[i] for i in positions], [line for line in other if line in common]
    )
    return [positions[i] for i in aligned]


def _build_page_outlines(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate pages per host, returning the first path, `copies` count and line hashes."""
    outlines_df = project(
        parsed_df,
        "host",
        "content",
        path=extract_path("url"),
        hashes="transform(lines, line -> xxhash64(line.text))",
        sizes="transform(lines, line -> length(line.text))",
        roles="lines.role",
    )
    group_columns = ("content", "host", "hashes", "sizes", "roles")
    return summarize(outlines_df, *group_columns, path="min(path)", copies="count(*)")


def _slice_by_path(outlines_df: DataFrame) -> DataFrame:
    """Range-partition pages by host and path to spread large hosts evenly across tasks."""
    partitioned_df = outlines_df.repartitionByRange("host", "path", "content")
    return derive(partitioned_df, slice="spark_partition_id()")


def _with_neighbors(partitioned_df: DataFrame) -> DataFrame:
    """Add the previous (`before`) and next (`after`) page on the same host, ordered by path.

    Neighbors across partition boundaries are resolved in a second, small window.
    """

    def fill_neighbors(df: DataFrame, partition_by: str) -> DataFrame:
        window_suffix = f"(struct(path, hashes)) OVER (PARTITION BY {partition_by} ORDER BY path, content)"
        return derive(
            df,
            before=f"coalesce(before, lag{window_suffix})",
            after=f"coalesce(after, lead{window_suffix})",
        )

    neighbors_df = fill_neighbors(
        derive(partitioned_df, before="NULL", after="NULL"), "slice, host"
    )
    is_boundary = "before IS NULL OR after IS NULL"
    return union_by_name(
        neighbors_df.filter(f"NOT ({is_boundary})"),
        fill_neighbors(neighbors_df.filter(is_boundary), "host"),
    )


def _find_template_positions(pages: DataFrame) -> DataFrame:
    """Return the positions of the template lines to remove, omitting pages that have none."""

    def diff_partition(batches):
        for batch in batches:
            positions = list(map(_find_template_lines, batch.to_pylist()))
            matched_batch = batch.filter(pa.array(map(bool, positions), pa.bool_()))
            yield matched_batch["content"], matched_batch["host"], list(
                filter(None, positions)
            )

    return map_partitions(
        pages, diff_partition, "content BIGINT, host STRING, cuts ARRAY<INT>"
    )


def _find_template_lines(page: dict) -> list[int]:
    """Return the positions of `UNDECLARED` lines that the page shares with its nearest neighbor.

    A neighbor containing all of the page's text is a duplicate and is skipped. One containing most
    of it may be a near-duplicate, so a line must then also appear in the other neighbor.
    """
    sizes = [
        size * (role != LineRole.FURNITURE)
        for size, role in zip(page["sizes"], page["roles"])
    ]
    neighbors = sorted(
        filter(None, (page["before"], page["after"])),
        key=lambda neighbor: -len(commonprefix([neighbor["path"], page["path"]])),
    )
    template = None
    for neighbor in neighbors:
        shared = set(find_lcs_positions(page["hashes"], neighbor["hashes"]))
        shared_size = sum(sizes[i] for i in shared)
        if shared_size < sum(sizes):
            template = shared if template is None else template & shared
        if 2 * shared_size <= sum(sizes):
            break
    return sorted(i for i in template or () if page["roles"][i] == LineRole.UNDECLARED)


def _align(a: list[int], b: list[int]) -> list[int]:
    """Return the LCS positions in `a` using Hirschberg's linear-space algorithm.

    The common prefix and suffix are matched first and excluded from the recursion.
    """
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    trimmed_a = a[prefix_len : len(a) - suffix_len]
    trimmed_b = b[prefix_len : len(b) - suffix_len]
    if len(trimmed_a) < 2 or not trimmed_b:
        positions = [i for i, line in enumerate(trimmed_a) if line in trimmed_b]
    else:
        mid = len(trimmed_a) // 2
        forward = _lcs_lengths(trimmed_a[:mid], trimmed_b)
        backward = _lcs_lengths(trimmed_a[mid:][::-1], trimmed_b[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        positions = _align(trimmed_a[:mid], trimmed_b[:split])
        positions += [mid + i for i in _align(trimmed_a[mid:], trimmed_b[split:])]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in positions),
        *range(len(a) - suffix_len, len(a)),
    ]


def _lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length of `a` and each prefix of `b`."""
    lines = np.array(b)
    lengths = np.zeros(len(b) + 1, np.int32)
    for line in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (lines == line))
        )
    return lengths
