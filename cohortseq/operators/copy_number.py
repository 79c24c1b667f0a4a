"""Copy number and tumor fraction from read counts in large genomic bins.

Reads are counted once per 1 Mb bin (a partial-then-final aggregate that
shrinks each sample to a few thousand rows), annotated with the build's GC
and mappability, masked, bias-corrected to log2 ratios and fitted with a
hidden Markov model of copy states.  Only the fit runs in Python: one
``applyInPandas`` group per (sample, starting normal share), each a few
thousand bins, so no group grows with sequencing depth.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.functions.flags import COUNT_EXCLUDE, has_none
from cohortseq.operators.intervals import overlap_join

COUNTED_CONTIGS = tuple(f"chr{i}" for i in range(1, 23)) + ("chrX",)
AUTOSOMES = tuple(f"chr{i}" for i in range(1, 23))
# Starting normal shares tried for every sample.
INIT_NORMALS = (0.5, 0.6, 0.7, 0.8, 0.9)
# Copy states: clonal copies 1..5, plus subclonal 1 and 3 (mixed with 2 copies).
STATES = ((1, False), (2, False), (3, False), (4, False), (5, False), (1, True), (3, True))
SELF_TRANSITION = 0.9999
T_DF = 4.0


def bin_read_counts(alignments: DataFrame, contigs: DataFrame, size: int = 1_000_000, min_mapq: int = 20) -> DataFrame:
    """Reads starting in each bin of chr1..chr22 and chrX per sample, empty bins as zero."""
    samples = alignments.select("sample_id").distinct()
    keep = (F.col("mapq") >= min_mapq) & has_none("flag", COUNT_EXCLUDE) & F.col("chrom").isin(*COUNTED_CONTIGS)
    counts = alignments.filter(keep).groupBy(
        "sample_id", "chrom", (F.floor((F.col("pos") - 1) / size) * size).alias("start")
    ).agg(F.count(F.lit(1)).alias("n_reads"))
    dictionary = contigs.filter(F.col("chrom").isin(*COUNTED_CONTIGS) & (F.col("length") > 0)).select("chrom", "length")
    grid = samples.crossJoin(F.broadcast(dictionary))
    bins = grid.select(
        "sample_id", "chrom", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("k")
    ).select(
        "sample_id", "chrom", (F.col("k") * size).alias("start"), F.least((F.col("k") + 1) * size, F.col("length")).alias("end")
    )
    j = bins.join(counts, ["sample_id", "chrom", "start"], "left")
    return j.select("sample_id", "chrom", "start", "end", F.coalesce("n_reads", F.lit(0)).cast("long").alias("n_reads"))


def annotate_bins(bins: DataFrame, tracks: DataFrame) -> DataFrame:
    """Attach the build's GC and mappability by (chrom, start); missing values stay null."""
    t = tracks.groupBy("chrom", "start").agg(
        F.max(F.when(F.col("track") == "gc", F.col("value"))).alias("gc"),
        F.max(F.when(F.col("track") == "map", F.col("value"))).alias("mappability"),
    )
    return bins.join(F.broadcast(t), ["chrom", "start"], "left").select(
        "sample_id", "chrom", "start", "end", "n_reads", "gc", "mappability"
    )


def mask_bins(bins: DataFrame, intervals: DataFrame, min_map: float = 0.9) -> DataFrame:
    """Autosomal bins with GC and mappability >= ``min_map`` that share no base with a centromere."""
    kept = bins.filter(
        F.col("chrom").isin(*AUTOSOMES) & F.col("gc").isNotNull() & F.col("mappability").isNotNull()
        & (F.col("mappability") >= min_map)
    )
    cen = intervals.filter(F.col("interval_set") == "centromeres").select("chrom", "start", "end")
    return overlap_join(kept, cen, "left_anti", bin_size=10_000_000)


def correct_bin_bias(bins: DataFrame) -> DataFrame:
    """GC then mappability correction by stratum medians, then log2 of the ratio to the sample median."""
    gc_s = Window.partitionBy("sample_id", F.floor(F.col("gc") * 100))
    map_s = Window.partitionBy("sample_id", F.floor(F.col("mappability") * 50))
    whole = Window.partitionBy("sample_id")

    def ratio(num, den):
        return F.when(den != 0, num / den)

    step1 = bins.withColumn("_r1", ratio(F.col("n_reads"), F.median("n_reads").over(gc_s)))
    step2 = step1.withColumn("_r2", ratio(F.col("_r1"), F.median("_r1").over(map_s)))
    med = F.median("_r2").over(whole)
    log2 = F.when((F.col("_r2") > 0) & (med > 0), F.log2(F.col("_r2") / med))
    return step2.withColumn("log2_ratio", log2).drop("_r1", "_r2")


def expected_log2(normal: float, ploidy: float, copies: float, subclonal: bool, subclone: float) -> float:
    """Expected log2 ratio of a state for normal share, tumor ploidy and subclone prevalence."""
    c = subclone * copies + (1 - subclone) * 2 if subclonal else copies
    return math.log2((2 * normal + (1 - normal) * c) / (2 * normal + (1 - normal) * ploidy))


def _t_const(df: float, sigma: float) -> float:
    return math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi * sigma * sigma)


def score_copy_states(bins: DataFrame, normal: float = 0.5, ploidy: float = 2.0, subclone: float = 0.5,
                      df: float = T_DF) -> DataFrame:
    """Student-t log likelihood of each bin's log2 ratio under every copy state.

    The scale is each sample's robust spread (1.4826 x median absolute
    deviation of its log2 ratios).  States are a fixed literal array exploded
    on every bin row.
    """
    x = bins.filter(F.col("log2_ratio").isNotNull())
    w = Window.partitionBy("sample_id")
    centred = x.withColumn("_dev", F.abs(F.col("log2_ratio") - F.median("log2_ratio").over(w)))
    scaled = centred.withColumn("sigma", F.greatest(F.median("_dev").over(w) * 1.4826, F.lit(0.05)))
    states = F.array(*[
        F.struct(
            F.lit(c).alias("copies"), F.lit(s).alias("subclonal"),
            F.lit(expected_log2(normal, ploidy, c, s, subclone)).alias("mu"),
        )
        for c, s in STATES
    ])
    e = scaled.withColumn("st", F.explode(states))
    z = (F.col("log2_ratio") - F.col("st.mu")) / F.col("sigma")
    const = (
        F.lit(math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)) - F.log(F.col("sigma"))
    )
    ll = const - (df + 1) / 2 * F.log1p(z * z / df)
    return e.select(
        "sample_id", "chrom", "start", "end", "log2_ratio",
        F.col("st.copies").alias("copies"), F.col("st.subclonal").alias("subclonal"),
        F.col("st.mu").alias("expected_log2"), ll.alias("log_likelihood"),
    )


FIT_SCHEMA = (
    "sample_id string, init_normal double, chrom string, start long, end long, log2_ratio double, "
    "copies int, subclonal boolean, tumor_fraction double, ploidy double, subclone_fraction double, "
    "log_likelihood double"
)


def _emissions(x, normal, ploidy, subclone, sigma, df):
    mus = np.array([expected_log2(normal, ploidy, c, s, subclone) for c, s in STATES])
    z = (x[:, None] - mus[None, :]) / sigma
    return _t_const(df, sigma) - (df + 1) / 2 * np.log1p(z * z / df)


def _forward_backward(le, breaks, stay):
    n, k = le.shape
    log_t = np.full((k, k), math.log((1 - stay) / (k - 1)))
    np.fill_diagonal(log_t, math.log(stay))
    log_start = np.full(k, -math.log(k))
    alpha = np.empty((n, k))
    for i in range(n):
        prior = log_start if (i == 0 or breaks[i]) else np.logaddexp.reduce(alpha[i - 1][:, None] + log_t, axis=0)
        alpha[i] = prior + le[i]
    beta = np.zeros((n, k))
    for i in range(n - 2, -1, -1):
        if not breaks[i + 1]:
            beta[i] = np.logaddexp.reduce(log_t + (le[i + 1] + beta[i + 1])[None, :], axis=1)
    chain_ends = [i for i in range(n) if i == n - 1 or breaks[i + 1]]
    loglik = float(sum(np.logaddexp.reduce(alpha[i]) for i in chain_ends))
    post = alpha + beta
    post -= np.logaddexp.reduce(post, axis=1, keepdims=True)
    return np.exp(post), loglik


def _viterbi(le, breaks, stay):
    n, k = le.shape
    log_t = np.full((k, k), math.log((1 - stay) / (k - 1)))
    np.fill_diagonal(log_t, math.log(stay))
    score = np.empty((n, k))
    back = np.zeros((n, k), dtype=int)
    for i in range(n):
        if i == 0 or breaks[i]:
            base = score[i - 1].max() if i else 0.0
            score[i] = base - math.log(k) + le[i]
            back[i] = int(score[i - 1].argmax()) if i else 0
        else:
            cand = score[i - 1][:, None] + log_t
            back[i] = cand.argmax(axis=0)
            score[i] = cand.max(axis=0) + le[i]
    path = np.zeros(n, dtype=int)
    if n:
        path[-1] = int(score[-1].argmax())
        for i in range(n - 1, 0, -1):
            path[i - 1] = back[i][path[i]]
    return path


def fit_sample(pdf: pd.DataFrame, stay: float = SELF_TRANSITION, df: float = T_DF,
               prior_strength: float = 10_000.0) -> pd.DataFrame:
    """EM fit of normal share, ploidy and subclone prevalence for one sample and starting value.

    E step: forward-backward over bins (chains restart at each contig).
    M step: grid search of (normal share, ploidy, subclone) maximising the
    expected log likelihood plus a Gaussian prior on the normal share around
    its starting value whose strength is ``prior_strength`` pseudo-bins.
    Steps go on until the likelihood with that prior no longer grows.
    """
    pdf = pdf.sort_values(["chrom_rank", "start"]).reset_index(drop=True)
    sample, init = pdf["sample_id"].iloc[0], float(pdf["init_normal"].iloc[0])
    x = pdf["log2_ratio"].to_numpy(dtype=float)
    n = len(x)
    if n == 0:
        return pd.DataFrame(columns=[c.split()[0] for c in FIT_SCHEMA.split(", ")])
    breaks = np.r_[True, pdf["chrom"].to_numpy()[1:] != pdf["chrom"].to_numpy()[:-1]]
    sigma = max(1.4826 * float(np.median(np.abs(x - np.median(x)))), 0.05)
    normal, ploidy, subclone = init, 2.0, 0.5
    grid_n = np.clip(np.arange(init - 0.2, init + 0.21, 0.02), 0.01, 0.99)
    grid_p = np.arange(1.5, 4.01, 0.1)
    grid_s = (0.25, 0.5, 0.75)

    def log_prior(share: float) -> float:
        return -0.5 * prior_strength / max(n, 1) * (share - init) ** 2 / 0.01

    reached = -np.inf
    while True:
        post, loglik = _forward_backward(_emissions(x, normal, ploidy, subclone, sigma, df), breaks, stay)
        if not loglik + log_prior(normal) > reached + 1e-6:
            break
        reached = loglik + log_prior(normal)
        best, best_val = (normal, ploidy, subclone), -np.inf
        for gn in grid_n:
            prior = log_prior(gn)
            for gp in grid_p:
                for gs in grid_s:
                    val = float((post * _emissions(x, gn, gp, gs, sigma, df)).sum()) + prior
                    if val > best_val:
                        best, best_val = (float(gn), float(gp), float(gs)), val
        if best == (normal, ploidy, subclone):
            break
        normal, ploidy, subclone = best
    le = _emissions(x, normal, ploidy, subclone, sigma, df)
    _, loglik = _forward_backward(le, breaks, stay)
    path = _viterbi(le, breaks, stay)
    sub_share = float(np.mean([STATES[s][1] for s in path]))
    return pd.DataFrame({
        "sample_id": sample, "init_normal": init, "chrom": pdf["chrom"], "start": pdf["start"], "end": pdf["end"],
        "log2_ratio": x, "copies": [STATES[s][0] for s in path], "subclonal": [STATES[s][1] for s in path],
        "tumor_fraction": 1 - normal, "ploidy": ploidy, "subclone_fraction": sub_share * subclone,
        "log_likelihood": loglik,
    })


def fit_copy_number(corrected: DataFrame, contigs: DataFrame, init_normals=INIT_NORMALS) -> DataFrame:
    """Per-bin states of every (sample, starting normal share) fit, with the fit's parameters."""
    x = corrected.filter(F.col("log2_ratio").isNotNull()).join(
        F.broadcast(contigs.select("chrom", "chrom_rank")), "chrom"
    )
    starts = F.array(*[F.lit(float(v)) for v in init_normals])
    runs = x.select("sample_id", "chrom", "chrom_rank", "start", "end", "log2_ratio", F.explode(starts).alias("init_normal"))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_sample(pdf)

    return runs.groupBy("sample_id", "init_normal").applyInPandas(fit_group, FIT_SCHEMA)


def fit_parameters(cn_bins: DataFrame) -> DataFrame:
    """One row per fit: tumor fraction, ploidy, subclone share and log likelihood."""
    return cn_bins.groupBy("sample_id", "init_normal").agg(
        *[F.first(c).alias(c) for c in ("tumor_fraction", "ploidy", "subclone_fraction", "log_likelihood")]
    )


def tumor_fraction(fits: DataFrame) -> DataFrame:
    """Each sample's most likely fit (ties to the smaller starting normal share)."""
    best = fits.groupBy("sample_id").agg(
        F.max(F.struct(F.col("log_likelihood"), (-F.col("init_normal")).alias("neg"))).alias("b")
    ).select("sample_id", F.col("b.log_likelihood").alias("log_likelihood"), (-F.col("b.neg")).alias("init_normal"))
    return fits.join(best, ["sample_id", "init_normal", "log_likelihood"]).select(
        "sample_id", "init_normal", "tumor_fraction", "ploidy", "subclone_fraction", "log_likelihood"
    )


def event_of(copies, subclonal):
    """Loss, neutral, gain or amplification for a state."""
    return (
        F.when(copies < 2, F.lit("loss")).when(copies == 2, F.lit("neutral"))
        .when((copies <= 4) | subclonal, F.lit("gain")).otherwise(F.lit("amplification"))
    )


def copy_number_segments(cn_bins: DataFrame, chosen: DataFrame) -> DataFrame:
    """Runs of one state in each sample's chosen fit, with median ratio and event call."""
    b = cn_bins.join(chosen.select("sample_id", "init_normal"), ["sample_id", "init_normal"])
    w = Window.partitionBy("sample_id", "chrom").orderBy("start")
    changed = (
        F.lag("copies").over(w).isNull() | (F.lag("copies").over(w) != F.col("copies"))
        | (F.lag("subclonal").over(w) != F.col("subclonal"))
    )
    seg = b.withColumn("_new", F.when(changed, 1).otherwise(0)).withColumn(
        "_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    out = seg.groupBy("sample_id", "chrom", "_seg", "copies", "subclonal").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_bins"),
        F.median("log2_ratio").alias("median_log2"),
    )
    return out.select(
        "sample_id", "chrom", "start", "end", "n_bins", "median_log2", "copies", "subclonal",
        event_of(F.col("copies"), F.col("subclonal")).alias("event"),
    )
