"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the source tables as
views of the same names; ``(other.sql)`` stands for the query in that file.
The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``{name}.sql``, with the queries that it names filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\((\w+)\.sql\)", lambda part: f"(\n{load(part[1])})", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
