"""Plain SQL statements of what some reports return, for checking them with another engine.

Each ``sql/<report>.sql`` file states a report with its default parameters in the simple
join-and-distinct form, over tables named as in ``clickcart.sources.schemas.TABLES``. The
statements are written for DuckDB; tests run them over the same Parquet files and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of report ``name``."""
    return resources.files("clickcart.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have a SQL statement."""
    folder = resources.files("clickcart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
