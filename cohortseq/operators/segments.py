"""Runs of a constant level along contigs, by optimal change points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.operators.coverage import depth_by_target
from cohortseq.operators.manifest import pairs_by_case
from cohortseq.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from cohortseq.session import stored

AUTOSOMES = [f"chr{i}" for i in range(1, 23)]


def optimal_runs(values: np.ndarray, penalty: float) -> np.ndarray:
    """The run of each value, where squared differences from the runs' means plus ``penalty`` a run are least in sum.

    Ties go to fewer runs, then to the earliest cuts.  Solved from the last value back;
    a cut that is worse than the best one by itself can't become part of a better whole
    and is dropped, so long contigs take little more than linear time.
    """
    n = len(values)
    x = values - values.mean() if n else values
    one, two = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    close = 1e-10 * (two[-1] + penalty)
    cost, runs, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        # ``ends`` falls, so the last of equals is the earliest cut.
        spread = np.maximum(two[ends] - two[i] - (one[ends] - one[i]) ** 2 / (ends - i), 0) + cost[ends]
        least = spread.min()
        tied = np.flatnonzero(spread <= least + close)
        best = tied[runs[ends[tied]] == runs[ends[tied]].min()][-1]
        cost[i], runs[i], cut[i] = spread[best] + penalty, runs[ends[best]] + 1, ends[best]
        ends = np.append(ends[spread <= cost[i] + close], i)
    starts, at = np.zeros(n, np.int64), 0
    while at < n:
        starts[at], at = 1, cut[at]
    return np.cumsum(starts)


def with_runs(rows: DataFrame, value: str, strength: float = 1.0) -> DataFrame:
    """``rows`` (case_id, chrom, start, end, ...) with ``run``: stretches of constant ``value`` on each contig.

    A run costs ``strength`` times ln(n) times the mean squared difference of neighbours, with n the rows of
    the case: the noise sets how large a step has to be.  One contig of one case is
    handled at a time, whose size is that of the capture design or site list.
    """
    order = Window.partitionBy("case_id", "chrom").orderBy("start", "end")
    step = F.col(value) - F.lag(value).over(order)
    noise = rows.withColumn("_step", step).groupBy("case_id").agg((strength * F.log(F.count("*")) * F.coalesce(F.avg(F.col("_step") ** 2), F.lit(0.0))).alias("_penalty"))
    given = rows.join(broadcast_if_small(noise, MAX_BROADCAST_ROWS), "case_id")

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["start", "end"], kind="stable")
        return part.assign(run=optimal_runs(part[value].to_numpy(float), part["_penalty"].iloc[0])).drop(columns="_penalty")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return given.select(*rows.columns, "_penalty").groupBy("case_id", "chrom").applyInPandas(cut, f"{fields}, run long")


def exome_copy_segments(alignments: DataFrame, intervals: DataFrame, case_sheet: DataFrame, min_normal_depth: float = 5.0) -> DataFrame:
    """Regions of constant tumor-to-normal depth on the autosomes, per exome case.

    Depth ratios of the capture targets are taken to the case's median ratio, so a mean of 1 is the usual
    copy number.  Targets with little normal depth are left out.
    """
    spark = alignments.sparkSession
    cases = pairs_by_case(case_sheet).filter("case_id <> '' AND tumor_sample_id <> normal_sample_id")
    cases = broadcast_if_small(cases.select("case_id", "tumor_sample_id", "normal_sample_id"), MAX_BROADCAST_ROWS)
    depth = stored(spark, depth_by_target(alignments, intervals).filter(F.col("chrom").isin(AUTOSOMES)), "target_depth")
    side = lambda role: depth.withColumnsRenamed({"sample_id": f"{role}_sample_id", "mean_depth": role}).join(cases.select("case_id", f"{role}_sample_id"), f"{role}_sample_id").drop(f"{role}_sample_id")
    both = side("tumor").join(side("normal").filter(F.col("normal") >= min_normal_depth), ["case_id", "chrom", "start", "end"])
    both = both.select("case_id", "chrom", "start", "end", (F.col("tumor") / F.col("normal")).alias("ratio"))
    usual = both.groupBy("case_id").agg(F.median("ratio").alias("usual")).filter("usual > 0")
    ratios = stored(spark, both.join(usual, "case_id").withColumn("ratio", F.col("ratio") / F.col("usual")).drop("usual"), "target_ratios")
    return with_runs(ratios, "ratio").groupBy("case_id", "chrom", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("n_targets"), F.avg("ratio").alias("mean_ratio"),
    ).drop("run")
