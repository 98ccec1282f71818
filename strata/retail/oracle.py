"""Reference SQL of the retail queries, for checking the Spark results with DuckDB.

Each file in ``sql/`` defines one relation over the landing export tables
(``products``, ``order_headers``, ``order_lines``, ``stock_snapshots``,
``web_events``, ``customer_changes``).  A first line ``-- uses: a, b`` names the
relations it reads; ``sql(name)`` inlines those (and theirs) as CTEs so each
query is one standalone statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Relations that only serve other statements.
HELPERS = {"parsed_times"} | {
    f"flagged_{f}" for f in ("products", "orders", "order_items", "inventory", "clickstream", "customers")
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _dependencies(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def sql(name: str) -> str:
    """The standalone DuckDB statement computing relation ``name``."""
    deps = _dependencies(name)
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) result"


def all_sql() -> dict[str, str]:
    """Statement per query name, for every query that has reference SQL."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
    return {n: sql(n) for n in names}
