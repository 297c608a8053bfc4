"""Reference SQL (DuckDB dialect) for the results this library computes.

Each ``NAME.sql`` file holds one SELECT over the raw tables and over other
results named on its ``-- after:`` line.  ``reference_sql(NAME)`` chains the
file with everything it depends on into a single self-contained query, so it
runs on any engine session that has the raw tables registered under their
names, and the staged tables that ``given_tables`` lists.  The tests compare the Spark jobs with these queries; the definitions
are plain all-pairs forms with no pruning, written independently of the
DataFrame code.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _read(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    deps: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- after:"):
            deps = [d.strip() for d in line[len("-- after:"):].split(",") if d.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return deps, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen and d in available():
            _order(d, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The query for ``name`` with all its dependencies inlined as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in chain[:-1]]
    body = _read(name)[1]
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)") if ctes else body


def given_tables(name: str) -> set[str]:
    """Staged tables that the query for ``name`` reads besides the raw ones."""
    chain: list[str] = []
    _order(name, chain)
    return {d for n in chain for d in _read(n)[0]} - set(available())
