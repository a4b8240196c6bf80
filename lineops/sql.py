"""Reference SQL kept beside the operators.

Where a query's result can be stated as plain SQL, the statement lives next to
the operator's code as ``<query name>.sql``. It is written for DuckDB over the
tables registered as views under their own names, and the test suite runs it
against the same Parquet files to check the Spark job independently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("lineops.operators", "lineops.sources", "lineops.plans", "lineops.streaming")


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` from the package that holds it, or None."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all reference SQL statements shipped with the package."""
    names = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[:-4])
    return sorted(names)
