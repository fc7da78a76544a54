"""Reference SQL queries for the jobs, which the tests run on DuckDB and compare with the Spark results.

Each query lives in the ``sql`` folder of its job's package and favours clarity and correctness over
performance. A ``$name`` placeholder expands to the query of that name, as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_query(name: str) -> bool:
    return name in _find_sql_files()


def load_query(name: str) -> str:
    """Load a query and inline its subqueries. It reads from views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            subquery: f"(\n{load_query(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
