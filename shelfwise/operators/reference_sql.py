"""Reference SQL of the operators, for testing them against an independent engine.

Each ``<name>.sql`` file beside the operator modules states in plain SQL
(DuckDB dialect, over views named like the landed tables) what the query of
the same name returns.  Tests run both and compare the results as bags.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files("shelfwise.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files("shelfwise.operators").iterdir() if p.name.endswith(".sql")
    )
