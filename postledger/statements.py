"""Reference SQL statements for the jobs, in DuckDB's dialect.

The ``.sql`` file next to a job defines its expected output as simply as possible, ignoring
scalability. Tests compare each job with its statement. ``{{name}}`` includes another statement.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including fragments only used as includes."""
    return set(_files())


def load_statement(name: str) -> str:
    """Load ``name.sql`` and recursively expand its includes."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_statement(match.group(1)), sql)
