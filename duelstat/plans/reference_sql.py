"""Plain SQL statements of what each query returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file is one SELECT over the input tables (``game_events``,
``map_catalog``, ``event_lines``) and over other statements by name.  ``statement``
inlines the statements a query depends on as a WITH list, giving one self-contained
query that a SQL engine can run over the same Parquet files.  The statements are
written in the most direct form (correlated counts, full re-aggregation), so they check
the distributed rewrites independently.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INPUT_TABLES = ("game_events", "map_catalog", "event_lines")


@lru_cache(maxsize=None)
def _sources() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def names() -> list[str]:
    return sorted(_sources())


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _dependencies(name: str) -> list[str]:
    sources = _sources()
    body = _body(sources[name])
    return [other for other in sources if other != name and re.search(rf"\b{other}\b", body)]


def statement(name: str) -> str:
    """A self-contained SQL query for ``name`` with its dependencies inlined."""
    sources = _sources()
    if name not in sources:
        raise KeyError(f"no SQL statement named {name!r}")
    order: list[str] = []

    def visit(node: str, trail: tuple[str, ...]) -> None:
        if node in order:
            return
        if node in trail:
            raise ValueError(f"cyclic SQL dependencies: {' -> '.join((*trail, node))}")
        for dep in _dependencies(node):
            visit(dep, (*trail, node))
        order.append(node)

    visit(name, ())
    deps = order[:-1]
    main = _body(sources[name])
    if not deps:
        return main
    ctes = ",\n".join(f"{dep} AS (\n{_body(sources[dep])}\n)" for dep in deps)
    if main.lstrip().upper().startswith("WITH "):
        main = main.lstrip()[5:]
        return f"WITH {ctes},\n{main}"
    return f"WITH {ctes}\n{main}"
