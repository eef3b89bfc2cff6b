"""DuckDB SQL that states what some jobs return, used to check them.

``clean_facts.sql`` is a chain of views (latest deliveries, parsed values,
clean facts, owner labels, team totals, category points, standings); each
other file is the final SELECT of one job over those views.  The views read
the input tables under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "clean_facts"


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_query(name: str) -> str:
    prefix = "\n".join(line for line in read_sql(PREFIX).splitlines() if not line.startswith("--"))
    return f"{prefix}\n{read_sql(name)}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PREFIX}
