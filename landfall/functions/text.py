"""Text cleanup used when comparing keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces trimmed at both ends of names and addresses: ASCII whitespace and the full-width space.
_EDGE_SPACES = "^[\\s　]+|[\\s　]+$"


def trim_spaces(c: Column) -> Column:
    """Trim ASCII whitespace and U+3000 (full-width space) at both ends; inner text is kept."""
    return F.regexp_replace(c, _EDGE_SPACES, "")


def store_key(c: Column) -> Column:
    """Store codes compare trimmed and upper-cased: ``s0000001 `` matches ``S0000001``."""
    return F.upper(F.trim(c))
