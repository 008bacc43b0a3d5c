"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each statement reads the input tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# A statement whose first line names what it reads gets those fragments as leading CTEs:
# landed remote tables (remote_movies, remote_episodes), candidates, and the new pairs of the
# pairing walk (new_pairs, with all_pairs adding the stored pairs), and the repaired tables.
FRAGMENTS = {
    "-- reads: remote_movies, remote_episodes": ["landing"],
    "-- reads: candidates": ["landing", "candidates"],
    "-- reads: pairs": ["landing", "candidates", "pairs"],
    "-- reads: repair": ["landing", "candidates", "pairs", "repair"],
}


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _compose(fragments: list[str], sql: str) -> str:
    parts = [_strip((SQL_DIR / "fragments" / f"{name}.sql").read_text()) for name in fragments]
    recursive = any(p.upper().startswith("RECURSIVE ") for p in parts)
    parts = [p[len("RECURSIVE "):] if p.upper().startswith("RECURSIVE ") else p for p in parts]
    body = _strip(sql)
    head = "WITH RECURSIVE " if recursive else "WITH "
    if body.upper().startswith("WITH "):
        return head + ",\n".join(parts) + ",\n" + body[5:]
    return head + ",\n".join(parts) + "\n" + body


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for the jobs whose result plain SQL can state."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text()
        first = text.splitlines()[0] if text else ""
        out[path.stem] = _compose(FRAGMENTS[first], text) if first in FRAGMENTS else text
    return out
