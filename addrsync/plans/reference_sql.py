"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder computes that query's result from the
raw tables, registered as views under their own names. Tests compare the Spark
query with it; the SQL is written independently of the Spark code (bottom-up
recursive walks where Spark walks top-down).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
