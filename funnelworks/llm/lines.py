"""Remove boilerplate lines that appear on many different sites, using only Spark SQL.

Raw line frequency is a weak signal because a site can repeat its own text any number of times, so
lines are measured by distinct site count instead. That count is estimated for all lines with
HyperLogLog sketches, which merge in a regular aggregation, and computed exactly only where the
estimate is close to the threshold.
"""

import math

from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier, literal
from funnelworks.llm.joins import (
    lookup_join,
    row_key,
    unique_column_name,
    join_by_row_key,
)
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.sources.scratch import materialize

_LINE_BREAK = literal("\n")
_PADDING = literal(" \t\r")

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate_lines(
    docs_df: DataFrame,
    min_sites: int = 5,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove every line that occurs on at least `min_sites` distinct sites.

    Adds or overwrites `n_lines` (before removal) and `n_removed`. Lines are compared by 64-bit hash
    after trimming spaces, tabs and carriage returns. Blank lines are preserved. With `keep_first`,
    the document with the smallest ID retains the line, so widely syndicated articles are not
    removed from the corpus entirely.

    All rows are returned, including duplicates. A null text stays null and has no lines; a text
    with all lines removed becomes empty. Null sites are excluded from site counts, but their
    documents are still cleaned. A null ID is never treated as the first. Texts are never
    truncated, and empty input returns no rows.
    """
    text_expr = f"CAST({identifier(text_column)} AS STRING)"
    split_expr = f"split({text_expr}, {_LINE_BREAK})"
    site_expr = identifier(site_column)
    doc_lines_df = project(
        docs_df,
        doc=row_key(id_column, text_expr),
        site=f"nvl2({site_expr}, xxhash64({site_expr}), NULL)",
        lines=split_expr,
    )
    trimmed_df = derive(
        doc_lines_df.selectExpr("doc", "site", "posexplode(lines) AS (position, line)"),
        line=f"btrim(line, {_PADDING})",
    )
    occurrences_df = materialize(
        derive(trimmed_df.filter("line <> ''"), line="xxhash64(line)")
    )

    removals_df = lookup_join(
        occurrences_df,
        find_boilerplate_lines(occurrences_df, min_sites, sketch_bits),
        ["line"],
    )
    if keep_first:
        removals_df = materialize(removals_df.drop("site"))
        first_ids_df = materialize(
            summarize(removals_df, "line", first_id="min(doc.id)")
        )
        removals_df = lookup_join(removals_df, first_ids_df, ["line"]).filter(
            "(doc.id = first_id) IS NOT TRUE"
        )

    key_column, removed_column, lines_column = (
        unique_column_name(docs_df, name) for name in ("_row", "_cuts", "_lines")
    )
    positions_df = summarize(
        removals_df, f"doc AS {key_column}", **{removed_column: "collect_set(position)"}
    )
    joined_df = join_by_row_key(
        derive(docs_df, **{key_column: row_key(id_column, text_expr)}),
        positions_df,
        key_column,
    )
    retained_expr = f"transform(array_except(sequence(0, size({lines_column}) - 1), {removed_column}), at -> {lines_column}[at])"
    cleaned_df = derive(
        derive(joined_df, **{lines_column: split_expr}),
        **{
            text_column: f"if({removed_column} IS NULL, {text_expr}, array_join({retained_expr}, {_LINE_BREAK}))"
        },
        n_lines=f"bigint(coalesce(array_size({lines_column}), 0))",
        n_removed=f"bigint(coalesce(array_size({removed_column}), 0))",
    )
    return cleaned_df.drop(key_column, removed_column, lines_column)


def find_boilerplate_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` that occurs on at least `min_sites` distinct sites.

    `occurrences_df` should be materialized and have the columns `line` and `site`.
    """
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))"
    margin = math.ceil(
        _SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    estimates_df = summarize(occurrences_df, "line", sites=estimate_expr).filter(
        f"sites >= {min_sites - margin}"
    )
    estimates_df = materialize(estimates_df)

    borderline_df = estimates_df.filter(f"sites <= {min_sites + margin}").select("line")
    borderline_occurrences_df = lookup_join(
        occurrences_df, borderline_df, ["line"], "left_semi"
    )
    exact_counts_df = summarize(
        borderline_occurrences_df, "line", sites="count(DISTINCT site)"
    )
    above_margin_df = estimates_df.filter(f"sites > {min_sites + margin}")
    return materialize(
        union_by_name(
            above_margin_df, exact_counts_df.filter(f"sites >= {min_sites}")
        ).select("line")
    )
