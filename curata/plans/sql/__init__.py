"""DuckDB SQL stating the exact result of some queries, one ``<query>.sql`` file each.

Each file reads the raw tables as views of the same names; the tests compare the Spark
query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_all() -> dict[str, str]:
    """Query name to SQL text, for every .sql file beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
