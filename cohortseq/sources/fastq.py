"""FASTQ output: paired mates written as two record sets whose order matches line for line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.operators.sizing import broadcast_if_small


def fastq_record(name: Column, seq: Column, qual: Column) -> Column:
    """The four FASTQ lines of one record, joined by newlines; a null field gives an empty line."""
    name, seq, qual = (F.coalesce(field, F.lit("")) for field in (name, seq, qual))
    return F.concat_ws("\n", F.concat(F.lit("@"), name), seq, F.lit("+"), qual)


def write_paired_fastq(pairs: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write ``<out_dir>/sample_id=<id>/mate=<1|2>/part-*.txt.gz``.

    Both mates of a pair become two rows of one DataFrame that is range
    partitioned on ``(sample_id, read_key)`` and sorted within each partition
    by ``(sample_id, mate, read_key)``.  One write job then emits, from each
    task, a mate-1 file and a mate-2 file holding the same read keys in the
    same order, so part file i of mate 1 pairs line for line with part file i
    of mate 2.  Nothing is collected to the driver and both sets come from a
    single evaluation of the input.
    """
    recs = pairs.select(
        "sample_id",
        "read_key",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("mate"), fastq_record(F.col("read_key"), F.col("r1_seq"), F.col("r1_qual")).alias("value")),
                F.struct(F.lit(2).alias("mate"), fastq_record(F.col("read_key"), F.col("r2_seq"), F.col("r2_qual")).alias("value")),
            )
        ).alias("r"),
    ).select("sample_id", "read_key", F.col("r.mate").alias("mate"), F.col("r.value").alias("value"))
    n = partitions or recs.sparkSession.sparkContext.defaultParallelism
    ordered = recs.repartitionByRange(n, "sample_id", "read_key").sortWithinPartitions("sample_id", "mate", "read_key")
    (
        ordered.select("sample_id", "mate", "value")
        .write.mode("overwrite")
        .option("compression", "gzip")
        .partitionBy("sample_id", "mate")
        .text(out_dir)
    )


def read_fastq_text(spark, path: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Records of FASTQ text files as ``(file, record_index, name, seq, qual)``.

    A quality line may begin with '@', so records are taken four lines at a
    time by position, never by content.  Lines are numbered without ordering
    a whole file in one task: within a file split, ids from
    ``monotonically_increasing_id`` are consecutive, so a line's number is the
    count of lines in earlier splits of its file (a small per-split table,
    ordered by the split's start offset) plus its place in its own split.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("ln"),
        "value",
    )
    splits = lines.groupBy("file", "block").agg(F.min("ln").alias("first_ln"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", "first_ln", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(broadcast_if_small(offsets, max_broadcast_rows), ["file", "block"]).select(
        "file", "value", (F.col("before") + F.col("ln") - F.col("first_ln")).alias("i")
    )
    return numbered.groupBy("file", (F.floor(F.col("i") / 4)).cast("long").alias("record_index")).agg(
        F.max(F.when(F.col("i") % 4 == 0, F.expr("substring(value, 2)"))).alias("name"),
        F.max(F.when(F.col("i") % 4 == 1, F.col("value"))).alias("seq"),
        F.max(F.when(F.col("i") % 4 == 3, F.col("value"))).alias("qual"),
    )
