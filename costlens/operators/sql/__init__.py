"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file reads the raw tables registered as views under
their own names. Files over cost rows start with ``,`` or ``SELECT`` and are
prefixed with ``canonical_rows.sql``, which defines the ``canonical`` rows.
Tests run them on DuckDB and compare with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

_RAW_TABLE_QUERIES = ("bill_restatements", "list_imports", "file_fingerprints", "new_files", "read_legacy_costs")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def canonical_prefix() -> str:
    """The ``canonical`` rows CTE that query bodies over cost rows continue."""
    return _read("canonical_rows").rstrip() + "\n"


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    body = _read(name)
    if name in _RAW_TABLE_QUERIES:
        return body
    return _read("canonical_rows").rstrip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has a file here, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                   if p.name.endswith(".sql") and p.name != "canonical_rows.sql")
    return {n: reference_sql(n) for n in names}
