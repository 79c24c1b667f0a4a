"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cohortseq.operators.reads import read_stats
from cohortseq.streaming import jobs
from cohortseq.streaming.store import VersionedTable, file_stream
from tests.conftest import assert_same_rows


def split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` separate Parquet folders under ``folder``, one per arriving batch."""
    parts = df.withColumn("_b", F.abs(F.xxhash64(*df.columns)) % n)
    for i in range(n):
        parts.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_read_stats_stream_survives_restart(spark, small_dirs, tmp_path):
    reads = spark.read.parquet(os.path.join(small_dirs[-1], "reads.parquet"))
    src = tmp_path / "incoming"
    split_into_files(spark, reads, str(src / "a"), 2)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    jobs.read_stats_stream(file_stream(spark, str(src / "a" / "*"), max_files_per_trigger=1), result, ckpt)
    # More lanes arrive; the job restarts from its checkpoint and must not count the first files again.
    split_into_files(spark, reads, str(src / "b"), 3)
    stream = spark.readStream.schema(reads.schema).option("maxFilesPerTrigger", 1).parquet(str(src / "*" / "*"))
    jobs.read_stats_stream(stream, result, ckpt)
    got = VersionedTable(spark, result).read().toPandas()
    want = read_stats(reads.unionByName(reads)).toPandas()
    assert_same_rows(got[list(want.columns)], want)
