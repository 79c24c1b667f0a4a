"""QC summary jobs over the gathered metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import measured_qc, qc
from cohortseq.session import scratch_path, stored
from cohortseq.sources.qc_reports import entries_to_metrics, report_entries
from cohortseq.sources.tables import Tables


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    entries = report_entries(Tables(spark, data_dir).qc_reports)
    return entries, entries_to_metrics(entries)


def scan_qc_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report flattened to numeric leaves in document order."""
    _, metrics = _parsed(spark, data_dir)
    return metrics.drop("created")


def canonical_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry name seen in the reports with its canonical sample ID."""
    entries, _ = _parsed(spark, data_dir)
    return qc.canonical_sample_ids(entries)


def base_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-cleaning figures of the QC sheet."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.base_qc_metrics(entries, metrics).drop("_after_reads")


def mapping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped reads and mapping rate per sample."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.mapping_rate(qc.base_qc_metrics(entries, metrics), metrics)


def duplication_and_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate percentage and median coverage per sample."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.duplication_and_coverage(qc.base_qc_metrics(entries, metrics), metrics)


def autosome_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of per-autosome mean depth per sample."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.autosome_median(qc.base_qc_metrics(entries, metrics), entries, metrics)


def insert_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-size peak and pre-cleaning read-1 length per sample."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.insert_and_length(qc.base_qc_metrics(entries, metrics), metrics).select(
        "sample_id", "insert_size", "before_length"
    )


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-sample QC sheet with its verdict."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.qc_summary(entries, metrics).drop("failed")


def qc_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS or FAIL with the failed gates, per sample."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.qc_summary(entries, metrics).select("sample_id", "qc_status")


def qc_failures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many samples fail each gate across the cohort."""
    entries, metrics = _parsed(spark, data_dir)
    return qc.qc_failures_by_reason(qc.qc_summary(entries, metrics))


def measured_qc_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The QC sheet measured on the cohort's own reads and alignments.

    It is also written as one CSV report with a header row, to a new folder.
    """
    t = Tables(spark, data_dir)
    sheet = stored(spark, measured_qc.measured_qc_sheet(t.reads, t.alignments, t.contigs, t.intervals), "qc-sheet")
    sheet.coalesce(1).sortWithinPartitions("sample_id").write.csv(out_dir or scratch_path(spark, "qc-report"), header=True)
    return sheet
