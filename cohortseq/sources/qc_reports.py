"""Gathered metric reports (JSON bodies) flattened into a long table of numeric leaves.

Each report body holds ``report_general_stats_data`` (a list of one-key objects:
entry name to metrics) and ``report_saved_raw_data`` with three sections keyed
by entry name.  Entries keep their document order in ``ordinal``; a JSON null
leaf gives a row with a null value while an absent key gives no row, so later
steps can tell "reported as missing" from "not reported".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The report sections read, and their short names.
SECTIONS = {
    "multiqc_general_stats": "general_stats",
    "multiqc_fastp": "fastp",
    "mosdepth_perchrom": "perchrom",
}

BODY_SCHEMA = (
    "struct<report_general_stats_data: array<map<string,variant>>, "
    "report_saved_raw_data: struct<"
    + ", ".join(f"{k}: map<string,variant>" for k in SECTIONS)
    + ">>"
)

_NUMERIC = "('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT')"
# Levels of nesting that are unfolded; a report nested deeper fails the job instead of losing leaves.
_MAX_DEPTH = 12


def _leaves_sql(v: str, path: str, depth: int) -> str:
    """SQL for array<struct<metric, v>> of every leaf below variant ``v``; each key on the path follows a dot."""
    leaf = f"array(named_struct('metric', substring(concat({path}), 2), 'v', {v}))"
    is_object = f"schema_of_variant({v}) LIKE 'OBJECT%'"
    if depth == 0:
        return f"CASE WHEN {is_object} THEN raise_error('report nested deeper than {_MAX_DEPTH} levels') ELSE {leaf} END"
    e = f"e{depth}"
    inner = _leaves_sql(f"{e}.value", f"{path}, '.', {e}.key", depth - 1)
    return f"CASE WHEN {is_object} THEN flatten(transform(map_entries(try_cast({v} AS map<string,variant>)), {e} -> {inner})) ELSE {leaf} END"


def report_entries(qc_reports: DataFrame) -> DataFrame:
    """One row per entry: ``report_id, created, section, ordinal, name, v`` (v a variant)."""
    parsed = qc_reports.select("report_id", "created", F.from_json("body", BODY_SCHEMA).alias("j"))
    general = (
        parsed.select("report_id", "created", F.posexplode("j.report_general_stats_data").alias("ordinal", "obj"))
        .select("report_id", "created", "ordinal", F.explode("obj").alias("name", "v"))
        .select("report_id", "created", F.lit("general").alias("section"), "ordinal", "name", "v")
    )
    parts = [general]
    for key, short in SECTIONS.items():
        parts.append(
            parsed.select(
                "report_id", "created", F.posexplode(f"j.report_saved_raw_data.{key}").alias("ordinal", "name", "v")
            ).select("report_id", "created", F.lit(short).alias("section"), "ordinal", "name", "v")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ordinal", F.col("ordinal").cast("long"))


def entries_to_metrics(entries: DataFrame) -> DataFrame:
    """Flatten entries to numeric (or JSON null) leaves with dotted metric paths."""
    leaves = F.expr(_leaves_sql("v", "''", _MAX_DEPTH))
    exploded = entries.select(
        "report_id", "created", "section", "ordinal", "name", F.explode(leaves).alias("leaf")
    )
    kind = F.schema_of_variant(F.col("leaf.v"))
    numeric = F.expr(f"schema_of_variant(leaf.v) IN {_NUMERIC} OR schema_of_variant(leaf.v) LIKE 'DECIMAL%'")
    is_null = kind == "VOID"
    return exploded.filter((F.col("leaf.metric") != "") & (numeric | is_null)).select(
        "report_id",
        "created",
        "section",
        "ordinal",
        "name",
        F.col("leaf.metric").alias("metric"),
        F.when(numeric, F.col("leaf.v").cast("double")).alias("value"),
    )


def scan_qc_reports(qc_reports: DataFrame) -> DataFrame:
    """Long metric table ``report_id, created, section, ordinal, name, metric, value``."""
    return entries_to_metrics(report_entries(qc_reports))


def order_key() -> Column:
    """Document order across reports: created time, then report ID, then entry position."""
    return F.struct("created", "report_id", "ordinal")
