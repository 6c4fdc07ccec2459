"""Independent DuckDB SQL implementations of the queries, used as references in tests.

A query's SQL is in ``sql/<name>.sql`` in its package. In these files, ``{{name}}`` includes the
statement from another file as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none (nondeterministic result)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        (include_path,) = _PACKAGE.glob(f"*/sql/{match[1]}.sql")
        return f"(\n{_expand_includes(include_path)})"

    return _INCLUDE_PATTERN.sub(render_subquery, path.read_text(encoding="utf-8"))
