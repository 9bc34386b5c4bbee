"""Reference SQL for the jobs, used by the tests as an independent check.

Each ``sql/<name>.sql`` file states one table over the landed tables (as
views named after them) or over other named tables. ``compose(name)`` inlines
every table a statement refers to as a common table expression, in
dependency order, so the result runs on any SQL engine that reads the landed
tables (the tests use DuckDB).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _deps(name: str, known: set[str]) -> list[str]:
    body = statement(name)
    return [n for n in known if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def compose(name: str) -> str:
    """The statement for ``name`` with all referenced named tables inlined."""
    known = set(names())
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in sorted(_deps(n, known)):
            visit(d)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{statement(n)}\n)" for n in order[:-1]]
    body = statement(name)
    if not ctes:
        return body
    if re.match(r"(?is)^WITH\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def all_queries() -> dict[str, str]:
    return {n: compose(n) for n in names()}
