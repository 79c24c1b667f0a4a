"""Streaming jobs run over a data folder's tables, each to the end of its input.

Every call starts a fresh store and checkpoint under the session's checkpoint
folder, streams the table's files through the job and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cohortseq.session import scratch_path
from cohortseq.streaming import jobs
from cohortseq.streaming.store import VersionedTable, file_stream

READ_STATS_COLUMNS = (
    "sample_id", "mate", "n_reads", "n_bases", "min_len", "mean_len", "max_len", "gc_pct", "q20_rate", "q30_rate"
)
VERDICT_SCHEMA = StructType(
    [StructField("sample_id", StringType()), StructField("qc_status", StringType()), StructField("report_id", StringType())]
)
UPSERT_SCHEMA = StructType(
    [
        StructField("sample_id", StringType()),
        StructField("report_id", StringType()),
        StructField("created", TimestampType()),
        StructField("n_reports", LongType()),
    ]
)


def _table(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _result(spark: SparkSession, root: str, schema: StructType | None, columns: tuple[str, ...]) -> DataFrame:
    df = VersionedTable(spark, root).read()
    if df is None:
        if schema is None:
            raise RuntimeError(f"the stream wrote no result at {root}")
        return spark.createDataFrame([], schema)
    if schema is not None:
        # Report times are stored without a zone; the session zone (UTC) places them.
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select(*columns)


def read_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample, per-mate read statistics kept current while FASTQ records stream in."""
    root = scratch_path(spark, "read_stats_stream")
    jobs.read_stats_stream(file_stream(spark, _table(spark, data_dir, "reads")), f"{root}/result", f"{root}/checkpoint")
    return _result(spark, f"{root}/result", None, READ_STATS_COLUMNS)


def qc_verdict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """QC verdict per sample, upserted as batch reports stream in."""
    root = scratch_path(spark, "qc_verdict_stream")
    jobs.qc_verdict_stream(file_stream(spark, _table(spark, data_dir, "qc_reports")), f"{root}/store", f"{root}/checkpoint")
    return _result(spark, f"{root}/store/verdicts", VERDICT_SCHEMA, tuple(VERDICT_SCHEMA.fieldNames()))


def qc_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest mentioning report per sample, merged by sample_id as reports stream in."""
    root = scratch_path(spark, "qc_summary_upsert")
    jobs.qc_summary_upsert(file_stream(spark, _table(spark, data_dir, "qc_reports")), f"{root}/store", f"{root}/checkpoint")
    return _result(spark, f"{root}/store/summary", UPSERT_SCHEMA, tuple(UPSERT_SCHEMA.fieldNames()))
