"""Text clean-up shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (any Unicode white space), keeping nulls."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def after_first(c: Column, marker: str) -> Column:
    """Text after the first occurrence of a literal ``marker``; null when absent."""
    pos = F.instr(c, marker)
    return F.when(pos > 0, c.substr(pos + F.lit(len(marker)), F.lit(1 << 30)))
