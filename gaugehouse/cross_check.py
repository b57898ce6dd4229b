"""DuckDB reference SQL for cross-checking query results against a second engine.

Each statement lives in the `sql` directory next to its query and reads the input tables by name.
The statements favour clarity over speed and share no code with the Spark jobs. A `$name`
placeholder expands to the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$([a-z_]+)")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement and expand its placeholders."""
    return expand_placeholders(statement_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each `$name` placeholder in `sql` with its subquery."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
