"""SAM flag bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRED = 0x1
PROPER_PAIR = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
FIRST_IN_PAIR = 0x40
SECOND_IN_PAIR = 0x80
SECONDARY = 0x100
QC_FAIL = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800

# Records left out of depth: unmapped, secondary, QC-fail, duplicate (1796).
DEPTH_EXCLUDE = UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE
# Records left out of read counting for copy number (adds supplementary).
COUNT_EXCLUDE = DEPTH_EXCLUDE | SUPPLEMENTARY


def has_any(flag: Column | str, mask: int) -> Column:
    """True when any bit of ``mask`` is set."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return (c.bitwiseAND(F.lit(mask))) != 0


def has_none(flag: Column | str, mask: int) -> Column:
    """True when no bit of ``mask`` is set."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return (c.bitwiseAND(F.lit(mask))) == 0


def mate_number(flag: Column | str) -> Column:
    """1 for first-in-pair, 2 for second-in-pair, else null."""
    return F.when(has_any(flag, FIRST_IN_PAIR), F.lit(1)).when(has_any(flag, SECOND_IN_PAIR), F.lit(2))
