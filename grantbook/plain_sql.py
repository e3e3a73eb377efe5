"""Reference implementations of each query in plain DuckDB SQL, used by the tests to verify the Spark jobs.

The statements live in each package's ``sql`` folder. Within a statement, ``${name}`` expands to another
statement as a subquery, and ``${spaces}`` expands to the Unicode whitespace characters.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

from grantbook.functions.text import WHITE_SPACE

_WHITESPACE_SQL = (
    "concat(" + ", ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)


def list_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


@cache
def statement(name: str) -> str:
    """Render the named statement as a self-contained SELECT over the input tables."""
    template = Template(list_statement_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        key: f"(\n{statement(key)})"
        for key in template.get_identifiers()
        if key != "spaces"
    }
    return template.substitute(subqueries, spaces=_WHITESPACE_SQL)
