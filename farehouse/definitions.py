"""Reference definitions of the named queries, in plain DuckDB SQL over a dataset's tables.

The library never runs these. They document each query's semantics without its performance optimizations,
and the tests check the Spark results against them. Each is ``sql/<query name>.sql`` in the query's package.
A ``-- include NAME`` line expands to the common table expressions in this package's ``sql/NAME.sql``.

The recurring expression ``((total * 1000)::BIGINT // count * 0.001)::DECIMAL(12, 2)`` is an exact mean,
truncated to three decimal places and then rounded to two. DuckDB's ``avg`` would use a double instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)", re.MULTILINE)


def load_sql_definition(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a named query, or None if its result has no exact definition."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path.read_text("utf-8")) if path.is_file() else None


def _expand_includes(sql: str) -> str:
    sql_dir = resources.files("farehouse") / "sql"
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(
            (sql_dir / f"{match[1]}.sql").read_text("utf-8")
        ).rstrip(),
        sql,
    )
