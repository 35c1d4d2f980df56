"""DuckDB SQL stating what several jobs return, used to check them (the expected results).

Each ``sql/<job>.sql`` file is one job's result over the input tables (registered as views
under their names). Files starting with ``_`` are shared building blocks, spliced in by
name: ``{staged_facts}`` stands for ``_staged_facts.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str, parts: dict[str, str]) -> str:
    for _ in range(10):
        new = text
        for name, body in parts.items():
            new = new.replace("{" + name + "}", body)
        if new == text:
            return text
        text = new
    return text


def expected_sql() -> dict[str, str]:
    parts = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    return {
        p.stem: _expand(p.read_text().strip(), parts)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.stem.startswith("_")
    }
