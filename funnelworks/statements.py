"""Plain SQL statements of what the jobs compute, for cross-checking them in DuckDB.

Each package keeps its statements in `sql/`, one per file. They favor the obvious formulation
over the scalable one and share no code with the jobs. A statement may select from the raw tables
and from other statements by name, and apply the value rules in `functions/sql/` to a column.
Written as `name(a => b)`, another statement is computed with relation b in place of relation a.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_RULES_DIR = _PACKAGE_DIR / "functions" / "sql"
_VARIANT_PATTERN = re.compile(r"(\w+)\((\w+) => (\w+)\)")


def build_statement(name: str, **stand_ins: str) -> str:
    """One self-contained query over the raw tables, with some relations read in place of others."""
    needed: dict[str, str] = {}

    def add(relation: str) -> None:
        text = _load_statements()[relation]
        for usual, actual in stand_ins.items():
            if relation != actual:
                text = re.sub(rf"\b(FROM|JOIN) {usual}\b", rf"\1 {actual}", text)
        for source in re.findall(r"\b(?:FROM|JOIN) (\w++)(?!\()", text):
            if source in _load_statements() and source not in needed:
                add(source)
        needed[relation] = _VARIANT_PATTERN.sub(
            lambda m: f"({build_statement(m[1], **{m[2]: m[3]})})", text
        )

    add(name)
    steps = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in needed.items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def list_statement_names() -> set[str]:
    """The names that `statement` accepts."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    rules = {
        path.stem: path.read_text("utf-8") for path in _SQL_RULES_DIR.glob("*.sql")
    }
    call = re.compile(rf"\b({'|'.join(rules)})\(([\w.]+)\)")

    def inline(match: re.Match[str]) -> str:
        return f"({rules[match[1]].replace('$1', match[2])})"

    return {
        path.stem: call.sub(inline, path.read_text("utf-8"))
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.parent != _SQL_RULES_DIR
    }
