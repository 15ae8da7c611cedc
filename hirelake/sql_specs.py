"""Reference DuckDB queries that define each job's expected output for the tests.

The queries live in the ``sql`` folder next to each job and favour readability over performance. An ``@name`` or
``@name(argument)`` directive includes the file ``name.sql``, substituting the argument for ``$1``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_INCLUDE = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def expand_includes(statement: str) -> str:
    """Recursively expand every ``@name`` include in a SQL statement."""
    return _INCLUDE.sub(
        lambda match: f"(\n{load_sql_spec(match[1]).replace('$1', match[2] or '')})",
        statement,
    )


def load_sql_spec(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes."""
    return expand_includes(_FILES[name].read_text(encoding="utf-8"))


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _FILES
