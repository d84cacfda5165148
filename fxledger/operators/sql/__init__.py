"""Reference SQL of the read-only queries, one file per query, written for
DuckDB over the stored tables registered as views under their names.  Tests
compare each query's result with its SQL.  `{name.sql}` in a file stands for
the text of another."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return re.sub(r"\{(\w+)\.sql\}", lambda other: load(other[1]), (_HERE / f"{name}.sql").read_text())
