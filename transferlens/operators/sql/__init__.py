"""DuckDB statements stating what some queries return, used to test them.

Each file is named for the query it describes and reads the service tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of the statement for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries with a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

# NaN is tested through its text form: DuckDB can fold isnan() to false from
# Parquet column statistics that leave NaN out.

# Statements that state only some of a query's columns; the others (new ids,
# free-text wording) are open and are not compared.
PARTIAL = frozenset({"fallback_score", "register_users", "transfer_intake", "rate_table_maintenance", "upsert_rates"})


def complete() -> list[str]:
    """Names whose statement gives every column of the query's result."""
    return [n for n in available() if n not in PARTIAL]
