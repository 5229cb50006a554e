"""Reference SQL of the registered jobs, for checking them with another engine.

Each ``sql/<job>.sql`` file states in DuckDB SQL what the job of the same name
returns, over the input tables registered as views under their names
(``stage_files``, ``load_ledger``, ``raw_<table>``).  ``{name}`` in a file stands for the text of the
file ``name``, another job's or one of ``sql/parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INPUT_TABLES = ("stage_files", "load_ledger") + tuple(
    f"raw_{name}" for name in ("regions", "categories", "suppliers", "products", "customers", "orders", "order_items")
)


def _whole(text: str) -> str:
    """``text`` with every ``{name}`` replaced by the file it names."""

    def named(match: re.Match) -> str:
        path = next(SQL_DIR.rglob(f"{match[1]}.sql"))
        return _whole(path.read_text().rstrip())

    return re.sub(r"\{([a-z_]+)\}", named, text)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: _whole(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
