"""Loading the cohort's Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that describe the genome build and stay the same size whatever the
# cohort: they may be broadcast to every task.
FIXED_TABLES = ("contigs", "genome", "intervals", "known_sites", "tracks")


# A table of at most this many splits is small enough to be dealt out anew.
FEW_SPLITS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a table of a few splits is spread over the session's cores.

    A small table stored as one row group would otherwise run every step
    before its first shuffle in a single task.  Larger inputs are never
    reshuffled, whatever the size of the cluster.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= min(FEW_SPLITS, cores - 1):
        df = df.repartition(cores)
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).alignments`` reads that table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
