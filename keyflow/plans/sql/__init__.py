"""SQL stating the expected result of queries that plain SQL can express exactly.

Each ``<query>.sql`` file computes, over the landed tables registered as
views under their own names, the same rows as the query of that name.  The
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text of its expected result."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
