"""Plain-SQL statements of what each query returns, for checking the Spark plans.

Each ``<name>.sql`` file beside a query's code states its result in portable
SQL over the input tables (registered as views under their names), written for
DuckDB. A line ``-- include: other`` makes ``other`` available as a CTE named
``other``. The tests run these statements and compare them with the Spark
results on small tables.
"""

from __future__ import annotations

import re
from pathlib import Path

ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"^--\s*include:\s*([\w, ]+)$", re.M)


def sql_path(name: str) -> Path:
    hits = sorted(ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0]


def _includes(text: str) -> list[str]:
    names: list[str] = []
    for m in _INCLUDE.finditer(text):
        names += [n.strip() for n in m.group(1).split(",") if n.strip()]
    return names


def load_sql(name: str) -> str:
    """The statement for ``name`` with its includes expanded into a WITH clause."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _includes(sql_path(n).read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = sql_path(name).read_text().strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_path(d).read_text().strip().rstrip(';')}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in ROOT.rglob("*.sql"))
