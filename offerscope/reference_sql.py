"""Reference SQL for the jobs whose result plain SQL can state.

The statements run on DuckDB over the same tables, registered as views under
their file names (``offers``, ``search_requests``, ...).  The tests compare each
job with its statement; they are a check of the Spark plans, not a second
implementation the jobs rely on.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = [_ROOT / "operators" / "sql", _ROOT / "plans" / "sql"]


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        if folder.is_dir():
            names.extend(p.stem for p in folder.glob("*.sql"))
    return sorted(n for n in names if n != "request_matches")


def reference_sql(name: str) -> str:
    """The statement for job ``name``, with shared sub-queries filled in."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            if "{matches}" in text:
                matches = (_ROOT / "operators" / "sql" / "request_matches.sql").read_text()
                text = text.replace("{matches}", matches)
            return text
    raise KeyError(name)
