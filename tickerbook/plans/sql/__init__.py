"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file reads the landed tables by name; `{name}` placeholders are replaced by
the text of another file, so a statement built on the daily price table can
include it.  `statement(name, columns)` wraps a file to select a job's columns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def text(name: str) -> str:
    raw = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in raw.splitlines() if not line.startswith("--"))
    for other in ("price_daily", "earnings_history"):
        marker = "{" + other + "}"
        if marker in body:
            body = body.replace(marker, text(other))
    return body


def statement(name: str, columns: list[str] | None = None) -> str:
    body = text(name)
    if not columns:
        return body
    return f"SELECT {', '.join(columns)} FROM ({body}) AS q"
