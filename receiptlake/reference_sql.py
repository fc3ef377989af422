"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each query's SQL lives in ``receiptlake/sql/<query>.sql`` and reads the raw
export tables (``user_exports``, ``brand_exports``, ``receipt_exports``) as
views.  The shared normalisation steps are in ``_loaded_tables.sql`` and are
prepended as common table expressions.  The SQL is an independent statement
of the rules, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "_loaded_tables.sql"


def _read(name: str) -> str:
    return resources.files("receiptlake.sql").joinpath(name).read_text()


def reference_queries() -> dict[str, str]:
    """Query name → complete DuckDB SQL."""
    folder = resources.files("receiptlake.sql")
    names = sorted(p.name for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    if not names:
        return {}
    prelude = _read(_PRELUDE).strip().rstrip(",")
    out = {}
    for name in names:
        body = _read(name).strip().rstrip(";")
        out[name[: -len(".sql")]] = f"{prelude}\n{body}"
    return out
