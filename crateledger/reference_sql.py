"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file sits beside the module that builds the query and
runs over the export tables registered as views under their own names.
Tests run the SQL and the Spark job on the same tables and compare results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("crateledger.sources", "crateledger.operators")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file of the library."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
