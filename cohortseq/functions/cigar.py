"""CIGAR arithmetic as column expressions.

Positions: ``pos`` is 1-based; spans returned here are 0-based half-open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sum_lengths(cigar: Column, ops: str) -> Column:
    lengths = F.regexp_extract_all(cigar, F.lit(rf"(\d+)[{ops}]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def ref_length(cigar: Column | str) -> Column:
    """Reference bases consumed: sum of M, D, N, = and X lengths (null for null cigar)."""
    c = _c(cigar)
    return F.when(c.isNotNull(), _sum_lengths(c, "MDN=X"))


def aligned_length(cigar: Column | str) -> Column:
    """Bases aligned to the reference: sum of M, = and X lengths."""
    c = _c(cigar)
    return F.when(c.isNotNull(), _sum_lengths(c, "M=X"))


def leading_soft_clip(cigar: Column | str) -> Column:
    """S length at the CIGAR's left end (after any hard clip), 0 when none."""
    c = _c(cigar)
    v = F.regexp_extract(c, r"^(?:\d+H)?(\d+)S", 1)
    return F.when(v == "", F.lit(0)).otherwise(v.cast("int"))


def trailing_soft_clip(cigar: Column | str) -> Column:
    """S length at the CIGAR's right end (before any hard clip), 0 when none."""
    c = _c(cigar)
    v = F.regexp_extract(c, r"(\d+)S(?:\d+H)?$", 1)
    return F.when(v == "", F.lit(0)).otherwise(v.cast("int"))


def leading_clip(cigar: Column | str) -> Column:
    """S plus H lengths at the CIGAR's left end."""
    c = _c(cigar)
    lead = F.regexp_extract(c, r"^((?:\d+[SH])+)", 1)
    return _sum_lengths(lead, "SH").cast("int")


def trailing_clip(cigar: Column | str) -> Column:
    """S plus H lengths at the CIGAR's right end."""
    c = _c(cigar)
    trail = F.regexp_extract(c, r"((?:\d+[SH])+)$", 1)
    return _sum_lengths(trail, "SH").cast("int")


# Aligned blocks: one struct per M, = or X operation with the 0-based genome
# start, the 0-based offset in the read sequence and the length.  The fold
# walks the operations once, advancing the genome offset on M/D/N/=/X and the
# read offset on M/I/S/=/X.
_BLOCKS_SQL = """
aggregate(
  regexp_extract_all({cigar}, '(\\\\d+)([MIDNSHP=X])', 0),
  named_struct('r', cast({start} as long), 'q', 0,
               'blocks', cast(array() as array<struct<ref_start:bigint,read_start:int,len:int>>)),
  (acc, tok) -> named_struct(
      'r', acc.r + CASE WHEN right(tok, 1) IN ('M','D','N','=','X')
                        THEN cast(left(tok, length(tok) - 1) as long) ELSE 0L END,
      'q', acc.q + CASE WHEN right(tok, 1) IN ('M','I','S','=','X')
                        THEN cast(left(tok, length(tok) - 1) as int) ELSE 0 END,
      'blocks', CASE WHEN right(tok, 1) IN ('M','=','X')
                     THEN concat(acc.blocks, array(named_struct(
                          'ref_start', acc.r, 'read_start', acc.q,
                          'len', cast(left(tok, length(tok) - 1) as int))))
                     ELSE acc.blocks END),
  acc -> acc.blocks)
"""


def aligned_blocks(cigar: str = "cigar", start: str = "start") -> Column:
    """Array of ``struct<ref_start, read_start, len>`` for the record's M/=/X operations."""
    return F.expr(_BLOCKS_SQL.format(cigar=cigar, start=start))
