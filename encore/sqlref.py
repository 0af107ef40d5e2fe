"""Reference SQL for the queries whose result SQL can state.

Each ``<name>.sql`` file sits in a ``sql`` folder beside the operators that
compute ``<name>``.  The SQL is written in the DuckDB dialect over the landed
tables registered as views under their own names; tests run it and compare
its rows with the Spark query's rows.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["encore.operators", "encore.sources", "encore.plans"]


def reference_sql(name: str) -> str | None:
    """The reference SQL text for query ``name``, or None when it has none."""
    for pkg in PACKAGES:
        path = resources.files(pkg).joinpath("sql").joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL file, keyed by query name."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
