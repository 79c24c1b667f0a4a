"""Swapped samples, found by comparing the germline alleles of every tumor with those of every normal.

The comparison of all tumors with all normals is a product of two matrices, samples by
sites.  It is cut into blocks of tumors, normals and sites, each a task's work of fixed
size, and the blocks' partial sums are added up per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.operators.manifest import pairs_by_case
from cohortseq.session import stored

#: Samples and sites along the sides of a block.
SAMPLES, SITES = 512, 4096


def _matrix(table: pa.Table, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sample names, their standardised allele shares by site, which of them are known)."""
    names, who = np.unique(table.column("sample_id").to_numpy(zero_copy_only=False), return_inverse=True)
    where = np.searchsorted(sites, table.column("site").to_numpy())
    share, known = np.zeros((len(names), len(sites))), np.zeros((len(names), len(sites)))
    share[who, where], known[who, where] = table.column("x").to_numpy(), 1
    return names, share, known


def _products(tumors: pa.Table, normals: pa.Table) -> pa.Table:
    sites = np.intersect1d(tumors.column("site").to_numpy(), normals.column("site").to_numpy())
    kept = [t.filter(pa.array(np.isin(t.column("site").to_numpy(), sites))) for t in (tumors, normals)]
    (t_names, t_share, t_known), (n_names, n_share, n_known) = (_matrix(t, sites) for t in kept)
    n = t_known @ n_known.T
    a, b = np.nonzero(n)
    columns = [pa.array(t_names[a], pa.string()), pa.array(n_names[b], pa.string()), pa.array((t_share @ n_share.T)[a, b]), pa.array(n[a, b].astype(np.int64))]
    return pa.table(columns, ["tumor", "normal", "sum", "n"])


def relatedness(pileups: DataFrame, tumors: DataFrame, normals: DataFrame, samples: int = SAMPLES, sites: int = SITES) -> DataFrame:
    """(tumor, normal, n_sites, relatedness) of all pairs that have a site in common.

    ``pileups`` has sample_id, chrom, pos, af and pop_af, one row per sample and site;
    ``tumors`` and ``normals`` are distinct sample IDs.  Relatedness is the mean product of
    both samples' departures from the population frequency, in units of its variance:
    near 1 for one person, near 0 for strangers.
    """
    p = F.col("pop_af")
    site = F.xxhash64("chrom", "pos")
    x = pileups.select("sample_id", site.alias("site"), ((F.col("af") - p) / F.sqrt(p * (1 - p) / 2)).alias("x"))
    parts = -(-pileups.select("chrom", "pos").distinct().count() // sites) or 1
    t_blocks, n_blocks = (-(-s.count() // samples) or 1 for s in (tumors, normals))
    block = lambda n: F.pmod(F.xxhash64("sample_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    x = x.withColumn("part", F.pmod("site", F.lit(parts)).cast("int"))
    left = x.join(tumors, "sample_id", "left_semi").select("*", block(t_blocks).alias("t"), every(n_blocks).alias("n"))
    right = x.join(normals, "sample_id", "left_semi").select("*", block(n_blocks).alias("n"), every(t_blocks).alias("t"))
    right = right.toDF(*right.columns)  # columns of its own: both sides come from one table
    keys = ("part", "t", "n")
    sums = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_products, "tumor string, normal string, sum double, n long")
    pairs = sums.groupBy("tumor", "normal").agg(F.sum("n").alias("n_sites"), F.sum("sum").alias("sum"))
    return pairs.select("tumor", "normal", "n_sites", (F.col("sum") / F.col("n_sites")).alias("relatedness"))


def sample_match(pileups: DataFrame, case_sheet: DataFrame, min_sites: int = 20) -> DataFrame:
    """Per case, how well its own normal fits the tumor, and which normal of the cohort fits best.

    Only normals with ``min_sites`` common sites compete; ties go to the smaller ID.
    Values that differ in the ninth decimal place at most count as tied, as sums of the
    same numbers may differ by rounding.
    """
    spark = pileups.sparkSession
    cases = pairs_by_case(case_sheet).filter("case_id <> '' AND tumor_sample_id <> normal_sample_id").select("case_id", "tumor_sample_id", "normal_sample_id")
    cases = stored(spark, cases, "cases")
    ids = lambda c: cases.select(F.col(c).alias("sample_id")).distinct()
    pairs = stored(spark, relatedness(pileups, ids("tumor_sample_id"), ids("normal_sample_id")), "relatedness")
    rank = F.struct((-F.round("relatedness", 9)).alias("r"), "normal", "relatedness")
    best = pairs.filter(F.col("n_sites") >= min_sites).groupBy("tumor").agg(F.min(rank).alias("best")).withColumnRenamed("tumor", "tumor_sample_id")
    own = pairs.withColumnsRenamed({"tumor": "tumor_sample_id", "normal": "normal_sample_id"})
    found = cases.join(own, ["tumor_sample_id", "normal_sample_id"], "left").join(best, "tumor_sample_id", "left")
    n = F.coalesce("n_sites", F.lit(0))
    return found.select(
        "case_id", "tumor_sample_id", "normal_sample_id", n.alias("n_sites"), "relatedness",
        F.col("best.normal").alias("best_normal"), F.col("best.relatedness").alias("best_relatedness"),
        F.when(n >= min_sites, F.col("best.normal") == F.col("normal_sample_id")).alias("own_is_best"),
    )
