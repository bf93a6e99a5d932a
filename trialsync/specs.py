"""Load the DuckDB SQL statements that specify each job's expected output.

Each statement is stored next to its job's code and references the raw tables by name. A ``$name``
placeholder expands to the contents of ``name.sql`` in parentheses.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Check whether a SQL statement with this name exists."""
    return name in _files()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with the referenced statement as a subquery."""
    template = Template(sql)
    subqueries = {name: f"(\n{load_sql(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)
