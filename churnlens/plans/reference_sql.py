"""Reference SQL (DuckDB dialect) stating what many queries return.

Each ``churnlens/operators/sql/<query>.sql`` file is an independent, plainly
written statement of one query's result over the stored tables registered
as views under their own names. ``{other_query}`` inside a file stands for
that query's statement, and ``{channel_label:col}`` / ``{product_key:col}``
for the shared label expressions. The tests compare the Spark queries with
these statements.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"
SNIPPETS = ("channel_label", "product_key")
_REF = re.compile(r"\{([a-z_]+)(?::([a-z_]+))?\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """The expanded statement of query ``name``."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())

    def expand(m: re.Match) -> str:
        ref, arg = m.group(1), m.group(2)
        if ref in SNIPPETS:
            return "(" + _strip_comments((SQL_DIR / f"{ref}.sql").read_text()).replace("{x}", arg or "x") + ")"
        if (SQL_DIR / f"{ref}.sql").exists():
            return statement(ref)
        return m.group(0)

    return _REF.sub(expand, text)


def reference_sql() -> dict[str, str]:
    """Query name to its reference statement, for every query that has one."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SNIPPETS)
    return {n: statement(n) for n in names}
