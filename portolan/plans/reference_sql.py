"""Reference SQL for the jobs that SQL can state exactly.

Each ``sql/<job>.sql`` file is an independent formulation, in DuckDB's
dialect, of what the job of the same name returns over the input tables
(registered as views under their table names). Tests run both and compare.
Files may start with ``-- uses: <fragment>``; the named fragments from
``sql/_<fragment>.sql`` are then prepended as common table expressions.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def query(name: str) -> str:
    """The reference SQL of job ``name``, fragments expanded."""
    return expand(_read(f"{name}.sql"))


def expand(text: str) -> str:
    """Expands the ``-- uses:`` fragments of a SQL text into leading CTEs."""
    lines = text.splitlines()
    uses = []
    body = []
    for line in lines:
        if line.startswith("-- uses:"):
            uses.extend(u.strip() for u in line[len("-- uses:"):].split(",") if u.strip())
        else:
            body.append(line)
    if not uses:
        return text
    ctes = ",\n".join(_read(f"_{u}.sql").strip() for u in uses)
    comments = [line for line in body if line.startswith("--")]
    rest = "\n".join(line for line in body if not line.startswith("--")).strip()
    head = "\n".join(comments + [""]) if comments else ""
    if rest.upper().startswith("WITH "):
        return f"{head}WITH {ctes},\n{rest[5:]}"
    return f"{head}WITH {ctes}\n{rest}"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names()}
