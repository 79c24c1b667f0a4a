"""Genomic ranges: merging, and overlap joins that stay linear in the data.

A join on ``chrom`` plus an overlap inequality is quadratic within a contig.
Here both sides get a bin key, so Spark runs an ordinary equi-join on
``(chrom, bin)`` with the overlap test as a residual condition.

An inner join lists both sides under every bin they touch and matches a pair
only in the bin holding the larger of the two starts, which gives each pair once.

A semi join has to keep each left row once.  Rows no longer than the bin width
(almost every read, target or site) carry a single bin there, the one holding
their start, and the other side is listed under every bin whose two-bin window
``[k*B, (k+2)*B)`` it touches.  Longer left rows are split per bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN = 100_000


def merge_intervals(intervals: DataFrame, group_cols=("interval_set", "chrom")) -> DataFrame:
    """Union of overlapping or touching ``[start, end)`` ranges per group, with ``n_merged``.

    A range starts a new merged range when it begins after every earlier
    range (in start order) has ended; touching ranges merge.
    """
    g = list(group_cols)
    w = Window.partitionBy(*g).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0)
    marked = intervals.select(*g, "start", "end").withColumn("_new", new)
    # Among tied (start, end) rows only the first can open a range; ordering it
    # first keeps the running count independent of how ties are sorted.
    w2 = Window.partitionBy(*g).orderBy("start", "end", F.desc("_new"))
    grouped = marked.withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*g, "_gid").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_merged")
    ).drop("_gid")


def _bins(start, end, bin_size):
    return F.sequence(F.floor(start / bin_size), F.floor((end - 1) / bin_size))


def overlap_join(left: DataFrame, right: DataFrame, how: str = "inner", bin_size: int = DEFAULT_BIN,
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``left`` paired with overlapping rows of ``right`` on the same ``chrom``.

    Both sides have ``chrom, start, end`` (0-based half-open); the right side's
    columns come back prefixed ``r_``.  ``how`` is ``inner`` (each overlapping
    pair once), ``left_semi`` (each left row once if it overlaps anything) or
    ``left_anti`` (left rows that overlap nothing).  Empty ranges never overlap.
    ``keys`` names further columns present on both sides that must be equal
    (for example ``sample_id``); they become part of the equi-join key.
    """
    if how == "left_anti":
        return _overlap_anti(left, right, bin_size, keys)
    if how not in ("inner", "left_semi"):
        raise ValueError("how must be 'inner', 'left_semi' or 'left_anti'")
    r = right.select([F.col(c).alias(f"r_{c}") for c in right.columns]).filter(F.col("r_end") > F.col("r_start"))
    left = left.filter(F.col("end") > F.col("start"))
    r_bins = r.withColumn("_bin", F.explode(_bins(F.col("r_start"), F.col("r_end"), bin_size)))

    def pairs(rows: DataFrame, how: str) -> DataFrame:
        """Rows listed under each of their bins; a pair counts only in the bin of the larger start."""
        rows = rows.withColumn("_bin", F.explode(_bins(F.col("start"), F.col("end"), bin_size)))
        cond = [
            rows["chrom"] == r_bins["r_chrom"],
            rows["_bin"] == r_bins["_bin"],
            rows["start"] < r_bins["r_end"],
            r_bins["r_start"] < rows["end"],
            rows["_bin"] == F.floor(F.greatest(rows["start"], r_bins["r_start"]) / bin_size),
        ] + [rows[k] == r_bins[f"r_{k}"] for k in keys]
        return rows.join(r_bins, cond, how).drop("_bin")

    if how == "inner":
        return pairs(left, how)

    # Short left rows keep a single bin, so that each stays once; right rows are listed under every two-bin window they touch.
    short = F.col("end") - F.col("start") <= bin_size
    r_wide = r.withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("r_start") / bin_size) - 1, F.floor((F.col("r_end") - 1) / bin_size)))
    )
    ls = left.filter(short).withColumn("_bin", F.floor(F.col("start") / bin_size))
    cond = [
        ls["chrom"] == r_wide["r_chrom"],
        ls["_bin"] == r_wide["_bin"],
        ls["start"] < r_wide["r_end"],
        r_wide["r_start"] < ls["end"],
    ] + [ls[k] == r_wide[f"r_{k}"] for k in keys]
    part_short = ls.join(r_wide, cond, how).drop("_bin")
    part_long = pairs(left.filter(~short).withColumn("_semi_row", F.monotonically_increasing_id()), how)
    return part_short.unionByName(part_long.dropDuplicates(["_semi_row"]).drop("_semi_row"))


def _overlap_anti(left: DataFrame, right: DataFrame, bin_size: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Left rows overlapping no right row, repeats kept (empty ranges overlap nothing).

    The multiset difference of the left rows and their semi-join keeps each
    non-overlapping occurrence and needs no row identifiers, which would not
    be stable across re-evaluation of a shuffled input.
    """
    return left.exceptAll(overlap_join(left, right, "left_semi", bin_size, keys))


def overlap_length(a_start, a_end, b_start, b_end):
    """Bases shared by two half-open ranges (0 when disjoint)."""
    return F.greatest(F.least(a_end, b_end) - F.greatest(a_start, b_start), F.lit(0))
