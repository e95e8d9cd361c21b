"""Reference SQL for the queries whose result can be stated exactly.

Each ``<name>.sql`` file beside the code that computes ``<name>`` states,
in DuckDB's dialect over the raw tables registered as views under their
own names, what the Spark job must return.  The SQL is written in a
different shape from the Spark plans (for example the nation as a
``UNION ALL`` copy of the rows) so the two do not share mistakes.
Rounding is half away from zero on the shortest decimal text of a double,
as Spark's ``round`` does.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "indicators" / "sql", Path(__file__).parent / "sql"]


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS if folder.exists() for p in folder.glob("*.sql"))
