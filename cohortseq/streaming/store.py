"""File-stream sources and a versioned result table for exactly-once upserts.

Structured Streaming replays a micro-batch with the same ``batch_id`` and the
same input after a failure, so every write here is keyed by ``batch_id``: a
replay overwrites its own partition (dynamic partition overwrite) and never
adds rows twice.  The current table is the newest committed version.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "batch_id"


def exact_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source accepts folders and globs only."""
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a glob, or one file), schema taken from the files."""
    schema = spark.read.parquet(path).schema
    source = path if any(ch in path for ch in "*?[{") or not path.endswith(".parquet") else exact_file_glob(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class VersionedTable:
    """A Parquet table written once per micro-batch, read back at its newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as version ``batch_id``; rewriting the same version replaces it."""
        (
            df.withColumn(VERSION, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.root)
        )

    def exists(self) -> bool:
        """Whether any version was written; only a missing folder means no, and any other fault is raised."""
        try:
            self.spark.read.parquet(self.root).schema
            return True
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def latest_version(self) -> int | None:
        if not self.exists():
            return None
        row = self.spark.read.parquet(self.root).agg(F.max(VERSION).alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read_before(self, batch_id: int) -> DataFrame | None:
        """The newest version older than ``batch_id`` (what a replayed batch must start from)."""
        if not self.exists():
            return None
        table = self.spark.read.parquet(self.root)
        row = table.filter(F.col(VERSION) < batch_id).agg(F.max(VERSION).alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return table.filter(F.col(VERSION) == row["v"]).drop(VERSION)

    def read(self) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.root).filter(F.col(VERSION) == version).drop(VERSION)


class AppendLog:
    """Rows appended per micro-batch, keyed by ``batch_id`` so a replay replaces its own rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(df, batch_id)

    def read_through(self, batch_id: int) -> DataFrame:
        """Every row appended by batches up to and including ``batch_id``."""
        return self.table.spark.read.parquet(self.table.root).filter(F.col(VERSION) <= batch_id).drop(VERSION)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
