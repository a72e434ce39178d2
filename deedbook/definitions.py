"""Reference SQL queries for validating job output with DuckDB.

Each query is stored in the ``sql`` directory next to its job and reads the feed and the books by table
name. Two header directives are supported: ``-- uses: a, b`` lists other queries that it reads as
tables, and ``-- books: empty`` runs the query and its dependencies against empty book tables.
"""

import re
from pathlib import Path

from deedbook.schema.books import BOOKS


def get_definition(name: str) -> str:
    """Return the named SQL query with its dependencies included as CTEs."""
    return _prepend_ctes(_collect_dependencies(name, {}), f"SELECT * FROM {name}")


def _collect_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    if name in ctes:
        return ctes
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    statement = path.read_text()
    uses_empty_books = "-- books: empty" in statement
    scope = (
        {book: f"SELECT * FROM {book} WHERE false" for book in BOOKS}
        if uses_empty_books
        else ctes
    )
    for line in re.findall(r"^-- uses: (.*)", statement, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, scope)
    ctes[name] = (
        _prepend_ctes(scope, f"SELECT * FROM (\n{statement})")
        if uses_empty_books
        else statement
    )
    return ctes


def _prepend_ctes(ctes: dict[str, str], query: str) -> str:
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{statement})" for name, statement in ctes.items())
        + f"\n{query}"
    )
