"""String helpers for manifests bound from CSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included.

    ``trim`` only removes spaces, which leaves the ``\\t`` and ``\\r`` that
    hand-edited sheets carry.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def count_matching(col: Column | str, char_class: str) -> Column:
    """Number of characters of ``col`` that match the regex class ``char_class``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c) - F.length(F.regexp_replace(c, char_class + "+", ""))
