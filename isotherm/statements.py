"""Reference SQL statements, in DuckDB's dialect, that define each query's expected result.

The statements live in each package's `sql` folder and are written naively, without the
optimisations that make the Spark code scale. The tests compare each query with its statement.
A `$name` placeholder expands to the statement of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return a statement's fully expanded SQL, which expects views named after the raw tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8").strip())
    subqueries = {
        identifier: f"(\n{statement(identifier)}\n)"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
