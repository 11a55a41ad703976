"""Reference SQL (DuckDB dialect) stating what a query returns, one ``.sql`` file per query.

The files are plain SQL over the input tables registered as views under their own names;
the test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """{query name: SQL} for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
