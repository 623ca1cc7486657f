"""Reference SQL of the jobs, one file per job in ``sql/``.

Each file states, in plain SQL over the shop tables registered under their
names, what its job returns. The files are written independently of the
Spark plans (windows and joins instead of pivots), so comparing the two checks
the plans. They target DuckDB's dialect.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (resources.files("shoplake.plans") / "sql" / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("shoplake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
