"""Inherited variants: all normals genotyped together, with allele frequencies learned from the cohort."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.operators.cohort_calls import normal_samples
from cohortseq.operators.reference import read_blocks
from cohortseq.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from cohortseq.operators.somatic import BASES, bases_at_sites
from cohortseq.session import stored

#: Chance that a read shows alt, for 0, 1 and 2 copies of it.
SHOWS_ALT = (0.01, 0.5, 0.99)
SITE = ("chrom", "pos", "ref", "alt")


def likeliest_frequency(ref: np.ndarray, alt: np.ndarray, times: np.ndarray, steps: int = 256) -> float:
    """The allele frequency under which the counts (``ref``, ``alt``), seen ``times`` times each, are most likely.

    The likelihood may have several peaks: the best of ``steps`` + 1 even places is taken
    first, and the slope's change of sign next to it is then halved in on.
    """
    log = np.stack([alt * math.log(p) + ref * math.log(1 - p) for p in SHOWS_ALT])
    a, b, c = np.exp(log - log.max(axis=0))
    chance = lambda f: a * (1 - f) ** 2 + 2 * b * f * (1 - f) + c * f**2
    slope = lambda f: (times * 2 * (b - a + f * (a - 2 * b + c)) / np.maximum(chance(f), 1e-300)).sum()
    grid = np.linspace(0, 1, steps + 1)
    best = int(np.argmax((times * np.log(np.maximum(chance(grid[:, None]), 1e-300))).sum(axis=1)))
    low, high = grid[max(0, best - 1)], grid[min(steps, best + 1)]
    if best == 0 and slope(0.0) <= 0:
        return 0.0
    if best == steps and slope(1.0) >= 0:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return float((low + high) / 2)


def germline_genotypes(alignments: DataFrame, known_sites: DataFrame, case_sheet: DataFrame, min_mapq: int = 50) -> DataFrame:
    """One row per population site and normal that carries one or two copies of the alternate base.

    Normals with equal counts at a site are counted together before its frequency is
    sought, so what a site gathers depends on read depth and not on the cohort's size.
    """
    spark = alignments.sparkSession
    sites = known_sites.filter((F.col("source") == "population_af") & (F.size("alts") == 1))
    sites = sites.select("chrom", "pos", F.upper("ref").alias("ref"), F.upper(F.get("alts", F.lit(0))).alias("alt")).distinct()
    sites = sites.filter(F.col("ref").isin(*BASES) & F.col("alt").isin(*BASES) & (F.col("ref") != F.col("alt")))
    normals = broadcast_if_small(normal_samples(case_sheet), MAX_BROADCAST_ROWS)
    blocks = read_blocks(alignments.join(normals, "sample_id", "left_semi"), min_mapq=min_mapq, keep=("sample_id", "seq", "qual"))
    at = bases_at_sites(blocks, sites).filter("base IN (r_ref, r_alt)")
    counts = at.groupBy(*(F.col(f"r_{c}").alias(c) for c in SITE), "sample_id").agg(
        F.count_if(F.col("base") == F.col("r_ref")).cast("int").alias("ref_count"), F.count_if(F.col("base") == F.col("r_alt")).cast("int").alias("alt_count"),
    )
    counts = stored(spark, counts, "normal_counts")

    @F.pandas_udf("double")
    def frequency(ref: pd.Series, alt: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([likeliest_frequency(*map(np.asarray, site)) for site in zip(ref, alt, times)], dtype=float)

    alike = counts.groupBy(*SITE, "ref_count", "alt_count").agg(F.count("*").alias("times"))
    gathered = alike.groupBy(*SITE).agg(F.array_sort(F.collect_list(F.struct("ref_count", "alt_count", "times"))).alias("c"), F.sum("alt_count").alias("n_alt"))
    # Where no normal shows alt, its frequency is 0 and nobody carries it.
    found = gathered.filter("n_alt > 0").select(*SITE, frequency("c.ref_count", "c.alt_count", "c.times").alias("alt_freq"))
    f = F.col("alt_freq")
    both = counts.join(found, list(SITE))
    log = [F.col("alt_count") * math.log(p) + F.col("ref_count") * math.log(1 - p) for p in SHOWS_ALT]
    both = both.withColumn("log", F.array(*log)).withColumn("top", F.array_max("log"))
    weights = [prior * F.exp(F.get("log", F.lit(i)) - F.col("top")) for i, prior in enumerate(((1 - f) * (1 - f), 2 * f * (1 - f), f * f))]
    both = both.withColumn("w", F.array(*weights)).withColumn("copies", (F.array_position("w", F.array_max("w")) - 1).cast("int"))
    share = F.array_max("w") / F.aggregate("w", F.lit(0.0), lambda x, y: x + y)
    return both.filter("copies > 0").select("chrom", "pos", "ref", "alt", "sample_id", "ref_count", "alt_count", "copies", share.alias("probability"), "alt_freq")
