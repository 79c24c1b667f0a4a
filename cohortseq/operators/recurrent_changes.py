"""Genome regions that the cohort's tumors gain or lose more often than chance explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.operators.manifest import pairs_by_case
from cohortseq.session import stored


def tumor_samples(case_sheet: DataFrame) -> DataFrame:
    """Distinct tumor IDs of the cases whose tumor and normal differ."""
    return pairs_by_case(case_sheet).filter("tumor_sample_id <> normal_sample_id").select(F.col("tumor_sample_id").alias("sample_id")).distinct()


def chance_of_at_least(shares: np.ndarray, n: int) -> float:
    """Chance that ``n`` or more of independent events with these chances happen.

    Sums of positive terms only, so that very small chances stay exact.
    """
    happened = np.zeros(n + 1)  # the last place collects every count from n on
    happened[0] = 1.0
    for p in shares if n else ():
        step = happened[:-1] * p
        happened[:-1] -= step
        happened[1:] += step
    return float(min(1.0, happened[n]))


def recurrent_copy_changes(ratios: DataFrame, gain: float = 0.3, loss: float = -0.3) -> DataFrame:
    """Per bin and change (gain, loss): how many tumors have it, and how surprising that is.

    ``ratios`` holds (sample_id, chrom, start, log2_ratio) of tumors.  A tumor with many
    changes is expected to have one anywhere, so each tumor counts with its own share of
    changed bins.  ``q_value`` is the false-discovery rate among all bins of the build.
    """
    spark = ratios.sparkSession
    change = F.explode(F.array(
        F.struct(F.lit("gain").alias("change"), (F.col("log2_ratio") >= gain).alias("has")),
        F.struct(F.lit("loss").alias("change"), (F.col("log2_ratio") <= loss).alias("has")),
    )).alias("c")
    bins = stored(spark, ratios.filter("log2_ratio IS NOT NULL").select("sample_id", "chrom", "start", change).select("sample_id", "chrom", "start", "c.*"), "changed_bins")
    shares = bins.groupBy("sample_id", "change").agg(F.avg(F.col("has").cast("double")).alias("share"))

    @F.pandas_udf("double")
    def tail(shares: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_least(s, k) for s, k in zip(shares, n)], dtype=float)

    # A bin gathers one number per tumor, in order, so that equal bins have exactly equal chances.
    seen = bins.join(shares, ["sample_id", "change"]).groupBy("chrom", "start", "change").agg(
        F.count("*").alias("n_tumors"), F.count_if("has").alias("n_changed"), F.array_sort(F.collect_list("share")).alias("shares"),
    )
    judged = seen.select("chrom", "start", "change", "n_tumors", "n_changed", tail("shares", "n_changed").alias("p_value"))
    by_p = Window.partitionBy("change").orderBy("p_value")
    ranked = judged.withColumn("rate", F.col("p_value") * F.count("*").over(Window.partitionBy("change")) / F.count("*").over(by_p.rangeBetween(Window.unboundedPreceding, 0)))
    return ranked.withColumn("q_value", F.min("rate").over(by_p.rangeBetween(0, Window.unboundedFollowing))).drop("rate")
