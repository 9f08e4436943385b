"""Reference SQL definitions of the query results.

Each definition is stored in the `sql` directory next to its query's code. The definitions run on
DuckDB against views named after the input tables and are not optimized for performance. Tests
use them to verify the Spark jobs. A `${name}` placeholder expands to the contents of `name.sql`,
wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition and recursively expand its `${name}` includes."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
