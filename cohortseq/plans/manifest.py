"""Manifest jobs: sample sheet binding, intake status and readiness for downstream work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.operators import manifest, qc
from cohortseq.session import scratch_path
from cohortseq.sources.qc_reports import entries_to_metrics, report_entries
from cohortseq.sources.tables import Tables

# Reference SQL for parse_sample_ids: distinct stripped IDs split on '_' into
# the six named fields, the run date as YYYYMMDD and the nominal coverage.
PARSE_SAMPLE_IDS_SQL = r"""
WITH ids AS (
    SELECT DISTINCT regexp_replace(sample_id, '^\s+|\s+$', '', 'g') AS sample_id FROM sample_sheet
),
parts AS (SELECT sample_id, string_split(sample_id, '_') AS p FROM ids WHERE sample_id <> '')
SELECT sample_id,
       CASE WHEN regexp_matches(p[1], '^[0-9]{8}$') THEN CAST(try_strptime(p[1], '%Y%m%d') AS DATE) END AS run_date,
       p[2] AS library, p[3] AS platform, p[4] AS case_id, p[5] AS sample_type, p[6] AS event,
       CASE WHEN regexp_matches(p[2], '[0-9]X$') THEN try_cast(regexp_extract(p[2], '([0-9]+)X$', 1) AS INTEGER) END AS coverage,
       CAST(len(p) AS INTEGER) AS n_fields
FROM parts
"""


def parse_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fields and nominal coverage of each manifest sample ID."""
    return manifest.parse_sample_ids(Tables(spark, data_dir).sample_sheet)


def sample_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bound sample sheet with assay, resolved inputs and a status per sample.

    Written to a new folder: ``samples``, and ``sample_problems`` with those that cannot run.
    """
    t = Tables(spark, data_dir)
    out = (out_dir or scratch_path(spark, "sample-intake")).rstrip("/")
    manifest.sample_intake(t.sample_sheet, t.file_listing).write.parquet(f"{out}/samples")
    intake = spark.read.parquet(f"{out}/samples")
    intake.filter("status <> 'ok'").write.parquet(f"{out}/sample_problems")
    return intake


def sample_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each sample can go on to variant and copy-number work."""
    t = Tables(spark, data_dir)
    intake = manifest.sample_intake(t.sample_sheet, t.file_listing)
    entries = report_entries(t.qc_reports)
    verdicts = qc.qc_summary(entries, entries_to_metrics(entries)).select("sample_id", "qc_status")
    j = intake.join(verdicts, "sample_id", "left")
    has_alignment = F.col("alignment").isNotNull()
    ready = (F.col("status") == "ok") & (F.coalesce(F.col("qc_status"), F.lit("")) == "PASS") & has_alignment
    return j.select(
        "sample_id",
        F.col("status").alias("intake_status"),
        "qc_status",
        has_alignment.alias("has_alignment"),
        ready.alias("ready"),
    )
