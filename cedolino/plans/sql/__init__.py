"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` reads the programme's tables registered as views under
their own names and returns the same rows as the job with default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a SQL statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
