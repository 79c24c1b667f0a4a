"""Streaming jobs: read statistics per lane, QC verdicts and the newest report per sample.

Each job takes a streaming DataFrame, folds every micro-batch into a stored
table, and is safe to stop and restart from its checkpoint: the streaming
state and the per-batch writes are both keyed by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.functions.bases import gc_count, n_count, quality_at_least
from cohortseq.functions.sample_ids import CANONICAL_ID_PATTERN, canonical_id
from cohortseq.operators import qc
from cohortseq.operators.reads import KEY, summarise_read_parts
from cohortseq.sources.qc_reports import entries_to_metrics, report_entries
from cohortseq.streaming.store import AppendLog, VersionedTable, run_to_end


def read_stats_stream(reads: DataFrame, result_root: str, checkpoint: str) -> None:
    """Keep per-sample, per-mate read statistics current as FASTQ records arrive.

    A streaming aggregate holds one small state row per (sample, mate) with
    summed parts; each micro-batch writes the whole (small) result as a new
    version of the table at ``result_root``.
    """
    parts = reads.select(
        *KEY,
        F.length("seq").alias("len"),
        gc_count("seq").alias("gc"),
        (F.length("seq") - n_count("seq")).alias("called"),
        quality_at_least("qual", 20).alias("q20"),
        quality_at_least("qual", 30).alias("q30"),
    ).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum("len").alias("n_bases"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.sum("gc").alias("gc"),
        F.sum("called").alias("called"),
        F.sum("q20").alias("q20"),
        F.sum("q30").alias("q30"),
    )
    table = VersionedTable(reads.sparkSession, result_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.write(summarise_read_parts(batch), batch_id)

    run_to_end(parts.writeStream.outputMode("complete").foreachBatch(fold), checkpoint)


def _touched_entries(entries: DataFrame, touched: DataFrame, pattern: str) -> DataFrame:
    """Entries of any report whose name folds onto one of the ``touched`` sample IDs."""
    keyed = entries.withColumn("_sid", canonical_id("name", pattern))
    return keyed.join(touched.withColumnRenamed("sample_id", "_sid"), "_sid", "left_semi").drop("_sid")


def qc_verdict_stream(reports: DataFrame, store_root: str, checkpoint: str, pattern: str = CANONICAL_ID_PATTERN) -> None:
    """Keep each sample's QC verdict current as batch reports arrive, upserting by sample.

    Reports are logged per micro-batch.  A batch re-judges only the samples it
    mentions, from every logged report that mentions them, so figures carried
    by older reports still count; the other samples' rows are kept as they are.
    """
    spark = reports.sparkSession
    log = AppendLog(spark, f"{store_root}/reports")
    table = VersionedTable(spark, f"{store_root}/verdicts")

    def fold(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select("report_id", "created", "body"), batch_id)
        touched = report_entries(batch).select(canonical_id("name", pattern).alias("sample_id")).distinct()
        entries = _touched_entries(report_entries(log.read_through(batch_id)), touched, pattern)
        metrics = entries_to_metrics(entries)
        verdicts = qc.qc_summary(entries, metrics, pattern).select("sample_id", "qc_status")
        latest = qc.latest_report_per_sample(qc.report_mentions(entries, pattern)).select("sample_id", "report_id")
        fresh = verdicts.join(latest, "sample_id", "left")
        previous = table.read_before(batch_id)
        merged = fresh if previous is None else previous.join(fresh.select("sample_id"), "sample_id", "left_anti").unionByName(fresh)
        table.write(merged, batch_id)

    run_to_end(reports.writeStream.foreachBatch(fold), checkpoint)


def qc_summary_upsert(reports: DataFrame, store_root: str, checkpoint: str, pattern: str = CANONICAL_ID_PATTERN) -> None:
    """Keep one row per sample naming its newest mentioning report, merged by sample_id.

    Mentions (sample, report, created) are logged per micro-batch; a batch
    recomputes only the samples it mentions, so a row is replaced only when a
    newer report arrives, and any order or batching of reports gives the same
    table.
    """
    spark = reports.sparkSession
    log = AppendLog(spark, f"{store_root}/mentions")
    table = VersionedTable(spark, f"{store_root}/summary")

    def fold(batch: DataFrame, batch_id: int) -> None:
        mentions = qc.report_mentions(report_entries(batch), pattern)
        log.append(mentions, batch_id)
        touched = mentions.select("sample_id").distinct()
        known = log.read_through(batch_id).join(touched, "sample_id", "left_semi")
        fresh = qc.latest_report_per_sample(known).select("sample_id", "report_id", "created", "n_reports")
        previous = table.read_before(batch_id)
        merged = fresh if previous is None else previous.join(touched, "sample_id", "left_anti").unionByName(fresh)
        table.write(merged, batch_id)

    run_to_end(reports.writeStream.foreachBatch(fold), checkpoint)
