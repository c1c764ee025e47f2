"""Reference SQL of the deterministic queries, kept as ``<query>.sql`` files in
this folder. The SQL runs in DuckDB over the landed tables registered as views
under their own names, and the tests compare each query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
