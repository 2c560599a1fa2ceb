"""Reference implementations of the jobs in plain DuckDB SQL. Tests compare job output against these queries.

``<job>.sql`` is in the ``sql`` directory next to the job's module. It may reference the named queries (terms) in
``plans/sql/terms``, which are prepended as common table expressions (CTEs). A line
``-- open: a, b`` lists the job's columns whose values the query leaves unspecified.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from typing import NamedTuple

_PACKAGE = Path(__file__).parent


class Specification(NamedTuple):
    """A self-contained query over the source tables, and the job's columns that it leaves unspecified."""

    sql: str
    open_columns: list[str]


def load_specifications() -> dict[str, Specification]:
    """Load all available job specifications, keyed by job name."""
    return {
        job: Specification(
            prepend_term_definitions(sql), _parse_unspecified_columns(sql)
        )
        for job, sql in _read_sql_files("*/sql/*.sql").items()
    }


def prepend_term_definitions(query: str) -> str:
    """Prepend a CTE for each term that ``query`` depends on."""
    terms = _read_sql_files("plans/sql/terms/*.sql")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{terms[name]})"
        for name in _resolve_term_dependencies(query, terms)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


@cache
def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE.glob(pattern))
    }


def _parse_unspecified_columns(query: str) -> list[str]:
    match = re.search(r"^-- open: (.*)$", query, re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_term_dependencies(query: str, terms: dict[str, str]) -> list[str]:
    """Return the terms that a query transitively depends on, in topological order."""
    references = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in terms
    ]
    return list(
        dict.fromkeys(
            dep
            for name in references
            for dep in (*_resolve_term_dependencies(terms[name], terms), name)
        )
    )
