"""Sample identifiers: ``date_library_platform_case_type_event``.

A canonical ID is the first six ``_``-separated fields of a name, so metric
entries such as ``<id>_R1`` or ``<id>_S3`` fold onto their sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex search giving the canonical six-field ID as its first group.
CANONICAL_ID_PATTERN = r"^([^_]+(?:_[^_]+){5})"

# Metric entry names that describe a mate, a cleaned mate, a flag count or a
# side table, not the sample's own cleaning summary (case-insensitive).
SKIPPED_ENTRY_PATTERN = r"(?i)(_R1|_R2|_R1_clean|_R2_clean|_flagstat)$|insert_size|quality_yield"


def canonical_id(name: Column | str, pattern: str = CANONICAL_ID_PATTERN) -> Column:
    """Group 1 of the pattern's match (or the whole match), else the name unchanged."""
    c = F.col(name) if isinstance(name, str) else name
    group = 1 if "(" in pattern.replace("(?", "") else 0
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group)).otherwise(c)


def assay_of(sample_id: Column | str) -> Column:
    """'WGS' when the ID contains WGS, else 'WES' when it contains WES, else null (case-sensitive)."""
    c = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return F.when(c.contains("WGS"), F.lit("WGS")).when(c.contains("WES"), F.lit("WES"))
