"""Raw read profiling and cleaning over all samples at once.

Profiles group by ``(sample_id, mate)`` and run the same way on raw and on
cleaned reads.  Per-base profiles explode each read into its positions, but
every explode is followed by an aggregation whose partial (map-side) step
collapses the rows to one per position and value before any shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.functions.bases import gc_count, n_count, quality_at_least, quality_below, quality_sum, reverse_complement
from cohortseq.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from cohortseq.session import stored

KEY = ("sample_id", "mate")
PERCENTILES = (10, 25, 50, 75, 90)
# Adapter used for the adapter-content profile when none is given.
DEFAULT_ADAPTER = "AGTCGGAAGTGC"
# Neighbouring cycles whose sums share a row in the profile by tile.
CYCLES_PER_ROW = 10


def read_stats(reads: DataFrame) -> DataFrame:
    """Reads, bases, length range, GC share of called bases, Q20/Q30 base rates per sample and mate."""
    per = reads.select(
        *KEY,
        F.length("seq").alias("len"),
        gc_count("seq").alias("gc"),
        (F.length("seq") - n_count("seq")).alias("called"),
        quality_at_least("qual", 20).alias("q20"),
        quality_at_least("qual", 30).alias("q30"),
    )
    return summarise_read_parts(
        per.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.sum("len").alias("n_bases"),
            F.min("len").alias("min_len"),
            F.max("len").alias("max_len"),
            F.sum("gc").alias("gc"),
            F.sum("called").alias("called"),
            F.sum("q20").alias("q20"),
            F.sum("q30").alias("q30"),
        )
    )


def summarise_read_parts(parts: DataFrame) -> DataFrame:
    """Turn summed read parts into the read_stats columns (shared with the streaming job)."""
    nb = F.col("n_bases")
    return parts.select(
        *KEY,
        F.col("n_reads").cast("long").alias("n_reads"),
        nb.cast("long").alias("n_bases"),
        F.col("min_len").cast("int").alias("min_len"),
        (nb / F.col("n_reads")).alias("mean_len"),
        F.col("max_len").cast("int").alias("max_len"),
        F.when(F.col("called") > 0, F.col("gc") / F.col("called") * 100).otherwise(F.lit(0.0)).alias("gc_pct"),
        F.when(nb > 0, F.col("q20") / nb).otherwise(F.lit(0.0)).alias("q20_rate"),
        F.when(nb > 0, F.col("q30") / nb).otherwise(F.lit(0.0)).alias("q30_rate"),
    )


def quality_histogram(reads: DataFrame) -> DataFrame:
    """Bases per (sample, mate, cycle, quality): the compact form every quality profile starts from."""
    exploded = reads.select(*KEY, F.posexplode(F.split("qual", "")).alias("i", "ch")).filter(F.col("ch") != "")
    return exploded.groupBy(*KEY, (F.col("i") + 1).alias("cycle"), (F.ascii("ch") - 33).alias("q")).agg(
        F.count(F.lit(1)).alias("n")
    )


def quality_by_cycle(reads: DataFrame) -> DataFrame:
    """Mean and 10/25/50/75/90th percentile quality at each read position.

    Percentile p is the smallest quality q with at least p of the cycle's bases
    at or below q, read off the cumulative histogram with integer arithmetic.
    """
    hist = quality_histogram(reads)
    grp = Window.partitionBy(*KEY, "cycle")
    cum = hist.withColumn("cum", F.sum("n").over(grp.orderBy("q").rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "tot", F.sum("n").over(grp)
    )
    aggs = [F.sum("n").alias("n_bases"), (F.sum(F.col("q") * F.col("n")) / F.sum("n")).alias("mean_q")]
    aggs += [F.min(F.when(F.col("cum") * 100 >= F.col("tot") * p, F.col("q"))).cast("int").alias(f"p{p}") for p in PERCENTILES]
    return cum.groupBy(*KEY, "cycle").agg(*aggs).withColumn("cycle", F.col("cycle").cast("int"))


def tile_of(read_name: Column | str) -> Column:
    """Fifth ':'-separated field of the read name (before any comment), null with fewer fields."""
    c = F.col(read_name) if isinstance(read_name, str) else read_name
    return F.get(F.split(F.split(c, " ").getItem(0), ":"), 4)


def quality_by_tile(reads: DataFrame) -> DataFrame:
    """Each flow-cell tile's mean quality per cycle and its departure from the cycle mean.

    A row holds the sums of ``CYCLES_PER_ROW`` neighbouring cycles until the end, so a tile's names are
    kept, shuffled and sorted once for all of them and not once per cycle.
    """
    tiled = reads.select(*KEY, tile_of("read_name").alias("tile"), "qual").filter(
        F.col("tile").isNotNull() & (F.length("qual") > 0)
    )
    # "first" counts the cycles before those of the row.
    runs = tiled.select(
        *KEY, "tile", "qual", F.explode(F.sequence(F.lit(0), F.length("qual") - 1, F.lit(CYCLES_PER_ROW))).alias("first")
    ).select(*KEY, "tile", "first", F.substring(F.col("qual"), F.col("first") + 1, F.lit(CYCLES_PER_ROW)).alias("run"))
    cycles = range(1, CYCLES_PER_ROW + 1)
    sums = [F.sum(F.when(F.length("run") >= i, F.ascii(F.substring("run", i, 1)) - 33)).alias(f"qsum{i}") for i in cycles]
    counts = [F.count_if(F.length("run") >= i).alias(f"n{i}") for i in cycles]
    per = runs.groupBy(*KEY, "tile", "first").agg(*sums, *counts)
    all_tiles = Window.partitionBy(*KEY, "first")
    per = per.withColumns({
        f"overall{i}": F.try_divide(F.sum(f"qsum{i}").over(all_tiles), F.sum(f"n{i}").over(all_tiles)) for i in cycles
    })
    mean_q = {i: F.try_divide(f"qsum{i}", f"n{i}") for i in cycles}
    figures = [
        F.struct((F.col("first") + i).alias("cycle"), mean_q[i].alias("mean_q"), (mean_q[i] - F.col(f"overall{i}")).alias("deviation"))
        for i in cycles
    ]
    # A tile whose reads end within the row's cycles has no mean for the others.
    return per.select(*KEY, "tile", F.inline(F.array(*figures))).filter(F.col("mean_q").isNotNull())


def base_content_by_cycle(reads: DataFrame) -> DataFrame:
    """Share of A, C, G, T and N calls at each read position."""
    exploded = reads.select(*KEY, F.posexplode(F.split(F.upper("seq"), "")).alias("i", "b")).filter(F.col("b") != "")
    counts = exploded.groupBy(*KEY, (F.col("i") + 1).cast("int").alias("cycle")).agg(
        F.count(F.lit(1)).alias("n_bases"), *[F.count_if(F.col("b") == x).alias(x) for x in "ACGTN"]
    )
    return counts.select(
        *KEY, "cycle", "n_bases", *[(F.col(x) / F.col("n_bases") * 100).alias(f"pct_{x.lower()}") for x in "ACGTN"]
    )


def read_histograms(reads: DataFrame) -> DataFrame:
    """Distributions of per-read mean quality, GC percent and length."""
    ln = F.length("seq")
    mean_q = F.floor(F.try_divide(quality_sum("qual"), F.length("qual"))).cast("int")
    gc = F.floor(F.try_divide(gc_count("seq") * 100, ln)).cast("int")
    per = reads.select(
        *KEY,
        F.explode(
            F.array(
                F.struct(F.lit("mean_quality").alias("measure"), mean_q.alias("value")),
                F.struct(F.lit("gc_pct").alias("measure"), gc.alias("value")),
                F.struct(F.lit("length").alias("measure"), ln.cast("int").alias("value")),
            )
        ).alias("m"),
    )
    return per.groupBy(*KEY, F.col("m.measure").alias("measure"), F.col("m.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_reads")
    )


def sequence_counts(reads: DataFrame) -> DataFrame:
    """Copies of each exact sequence per sample and mate (map-side combined)."""
    return reads.groupBy(*KEY, "seq").agg(F.count(F.lit(1)).alias("n"))


def duplication_levels(reads: DataFrame) -> DataFrame:
    """How many distinct sequences occur once, twice, and so on; exact, over all reads."""
    return (
        sequence_counts(reads)
        .groupBy(*KEY, F.col("n").alias("copies"))
        .agg(F.count(F.lit(1)).alias("n_sequences"), F.sum("n").alias("n_reads"))
    )


def overrepresented_sequences(reads: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Whole sequences above ``min_share`` of their sample and mate's reads, most frequent first."""
    counts = sequence_counts(reads)
    totals = reads.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total"))
    share = F.col("n") / F.col("total")
    over = counts.join(totals, list(KEY)).filter(share > min_share)
    w = Window.partitionBy(*KEY).orderBy(F.col("n").desc(), F.col("seq"))
    return over.select(
        *KEY, "seq", "n", (share * 100).alias("pct"), F.row_number().over(w).cast("int").alias("seq_rank")
    )


def adapter_content(reads: DataFrame, adapter: str = DEFAULT_ADAPTER) -> DataFrame:
    """Cumulative share of reads whose first adapter occurrence starts at or before each cycle."""
    start = F.instr(F.upper("seq"), adapter.upper())
    per = reads.select(*KEY, start.alias("s"), F.length("seq").alias("len"))
    groups = per.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total"), F.max("len").alias("max_len"))
    hits = per.filter(F.col("s") > 0).groupBy(*KEY, F.col("s").alias("cycle")).agg(F.count(F.lit(1)).alias("k"))
    cycles = groups.filter(F.col("max_len") > 0).select(
        *KEY, "total", F.explode(F.sequence(F.lit(1), F.col("max_len"))).alias("cycle")
    )
    j = cycles.join(hits, [*KEY, "cycle"], "left")
    w = Window.partitionBy(*KEY).orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce("k", F.lit(0))).over(w)
    return j.select(*KEY, F.col("cycle").cast("int").alias("cycle"), (cum / F.col("total") * 100).alias("pct"))


def read_key(read_name: Column | str) -> Column:
    """Read name up to its first space, without a final /1 or /2."""
    c = F.col(read_name) if isinstance(read_name, str) else read_name
    return F.regexp_replace(F.split(c, " ").getItem(0), "/[12]$", "")


def pair_mates(reads: DataFrame) -> DataFrame:
    """One row per (sample_id, read_key) with both mates' bases and qualities and a status.

    Rows are hash-partitioned once on the read key; the de-duplication of
    identical rows and the per-key fold both reuse that partitioning, so mate
    pairing costs a single shuffle.
    """
    keyed = reads.withColumn("read_key", read_key("read_name"))
    keyed = keyed.repartition("sample_id", "read_key").dropDuplicates()
    m1, m2 = F.col("mate") == 1, F.col("mate") == 2
    agg = keyed.groupBy("sample_id", "read_key").agg(
        F.count_if(m1).alias("c1"),
        F.count_if(m2).alias("c2"),
        F.max(F.when(m1, F.struct("seq", "qual"))).alias("a"),
        F.max(F.when(m2, F.struct("seq", "qual"))).alias("b"),
    )
    one1, one2 = F.col("c1") == 1, F.col("c2") == 1
    status = (
        F.when(one1 & one2, F.lit("paired"))
        .when((F.col("c1") >= 2) | (F.col("c2") >= 2), F.lit("conflict"))
        .when(one1, F.lit("orphan_r1"))
        .otherwise(F.lit("orphan_r2"))
    )
    return agg.select(
        "sample_id",
        "read_key",
        F.when(one1, F.col("a.seq")).alias("r1_seq"),
        F.when(one1, F.col("a.qual")).alias("r1_qual"),
        F.when(one2, F.col("b.seq")).alias("r2_seq"),
        F.when(one2, F.col("b.qual")).alias("r2_qual"),
        status.alias("status"),
    )


def trim_poly_g(reads: DataFrame, min_len: int = 10, seq: str = "seq", qual: str = "qual") -> DataFrame:
    """Cut a trailing run of at least ``min_len`` upper-case G from bases and the same count of qualities."""
    run = F.length(F.regexp_extract(F.col(seq), f"(G{{{min_len},}})$", 1))
    out = reads.withColumn("_t", run)
    return out.withColumn(seq, F.expr(f"substring({seq}, 1, length({seq}) - _t)")).withColumn(
        qual, F.expr(f"substring({qual}, 1, greatest(length({qual}) - _t, 0))")
    ).withColumnRenamed("_t", "trimmed")


def trim_poly_g_pairs(pairs: DataFrame, min_len: int = 10) -> DataFrame:
    """Poly-G trimming of both mates of paired rows."""
    out = pairs
    for m in ("r1", "r2"):
        out = trim_poly_g(out, min_len, f"{m}_seq", f"{m}_qual").withColumnRenamed("trimmed", f"{m}_polyg")
    return out


def _letters(seqs: pd.Series, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """(one line of bytes per sequence, lengths); N and the rest of a line hold ``blank``, which equals no base."""
    size = seqs.str.len().to_numpy(np.int64)
    width = int(size.max()) if len(size) else 0
    lines = np.frombuffer("".join(seqs.str.pad(width, "right")).encode("latin-1", "replace"), np.uint8).reshape(len(size), width).copy()
    lines[(lines == ord("N")) | (lines == ord("n")) | (lines == ord(" "))] = blank
    return lines, size


def find_inserts(r1: pd.Series, back: pd.Series, min_overlap: int, max_mismatch: int, max_share: float) -> pd.Series:
    """Insert size of each pair, from the place where mate 1 fits best on the reverse complement of mate 2.

    Every place with ``min_overlap`` common bases is scored, so errors hide an overlap only
    by exceeding the limits.  The least share of mismatches wins, then the longest overlap.
    Equal bases are counted for all places at once, as the correlation of each letter's positions.
    """
    (a, size_a), (b, size_b) = _letters(r1, 0), _letters(back, 1)
    place = np.arange(min_overlap - a.shape[1], b.shape[1] - min_overlap + 1)
    if not len(place) or not len(a):
        return pd.Series(np.full(len(a), np.nan)).astype("Int32")
    n = -(-(a.shape[1] + b.shape[1]) // 60) * 60
    kind = np.float32 if n < 10_000 else np.float64
    equal = np.zeros((len(a), n), kind)
    letters = np.flatnonzero(np.bincount(a.ravel(), minlength=256) * np.bincount(b.ravel(), minlength=256))
    if len(letters):
        equal = np.fft.irfft(sum(np.conj(np.fft.rfft((a == letter).astype(kind), n)) * np.fft.rfft((b == letter).astype(kind), n) for letter in letters), n)
    common = np.minimum(size_a[:, None] - np.maximum(0, -place), size_b[:, None] - np.maximum(0, place))
    # The fewest equal bases that will do for each number of common ones.
    lengths = np.arange(max(a.shape[1], b.shape[1]) + 1)
    least = np.where(lengths >= min_overlap, lengths - np.floor(np.minimum(max_mismatch, max_share * lengths)), np.inf).astype(kind)
    pair, at = np.nonzero(equal[:, place % n] > least[np.maximum(common, 0)] - 0.5)
    shared = common[pair, at]
    score = (shared - np.rint(equal[pair, place[at] % n]).astype(np.int64)) / np.maximum(shared, 1) - shared * 1e-6
    order = np.lexsort((at, score, pair))
    pair, first = np.unique(pair[order], return_index=True)
    insert = np.full(len(a), np.nan)
    insert[pair] = size_b[pair] - place[at[order][first]]
    return pd.Series(insert).astype("Int32")


def overlap_insert(r1: Column, r2: Column, min_overlap: int = 20, max_mismatch: int = 5, max_share: float = 0.2) -> Column:
    """Insert size from the overlap of the two mates, or null when they do not overlap.

    An overlap has at least ``min_overlap`` bases, and at most ``max_mismatch`` of them, and
    ``max_share`` of all, differ; N differs from everything.
    """
    @F.pandas_udf("int")
    def inserts(one: pd.Series, other: pd.Series) -> pd.Series:
        # Small parts keep the compared bytes within the processor's cache.
        parts = [find_inserts(one[i : i + 128].fillna(""), other[i : i + 128].fillna(""), min_overlap, max_mismatch, max_share) for i in range(0, len(one), 128)]
        return pd.concat(parts, ignore_index=True) if parts else pd.Series([], dtype="Int32")

    # As a deterministic function it would run again for every filter on its result.
    return inserts.asNondeterministic()(F.upper(r1), F.upper(reverse_complement(r2)))


def trim_adapters(pairs: DataFrame, adapters: DataFrame | None = None, min_overlap: int = 20, max_mismatch: int = 5,
                  adapter_prefix: int = 10) -> DataFrame:
    """Cut adapter read-through from both mates.

    First by mate overlap: an insert shorter than a mate means everything past
    the insert is adapter, and a longer one rules adapter out.  Only without an
    overlap, and when a sample's adapter is known, each mate is cut at the first
    exact occurrence of the adapter's first bases.
    """
    insert = overlap_insert(F.col("r1_seq"), F.col("r2_seq"), min_overlap, max_mismatch)
    out = pairs.withColumn("insert_size", insert)
    if adapters is not None:
        ad = adapters.select("sample_id", F.substring("adapter", 1, adapter_prefix).alias("_ad"))
        out = out.join(broadcast_if_small(ad, MAX_BROADCAST_ROWS), "sample_id", "left")
    else:
        out = out.withColumn("_ad", F.lit(None).cast("string"))
    cols = {}
    for m in ("r1", "r2"):
        seq, qual = F.col(f"{m}_seq"), F.col(f"{m}_qual")
        by_overlap = F.col("insert_size").isNotNull() & (F.col("insert_size") < F.length(seq))
        hit = F.when(F.col("_ad").isNotNull() & F.col("insert_size").isNull(), F.instr(seq, F.col("_ad"))).otherwise(F.lit(0))
        keep = F.when(by_overlap, F.col("insert_size")).when(hit > 0, hit - 1).otherwise(F.length(seq))
        cols[f"{m}_keep"] = keep
    out = out.withColumns(cols)
    trimmed = {}
    for m in ("r1", "r2"):
        trimmed[f"{m}_adapter_trimmed"] = (F.length(f"{m}_seq") - F.col(f"{m}_keep")).cast("int")
        trimmed[f"{m}_seq"] = F.expr(f"substring({m}_seq, 1, {m}_keep)")
        trimmed[f"{m}_qual"] = F.expr(f"substring({m}_qual, 1, {m}_keep)")
    how = F.when(F.col("insert_size").isNotNull() & (F.col("insert_size") < F.greatest(F.length("r1_seq"), F.length("r2_seq"))), F.lit("overlap"))
    out = out.withColumn("trimmed_by", how).withColumns(trimmed)
    out = out.withColumn(
        "trimmed_by",
        F.when(F.col("trimmed_by").isNull() & ((F.col("r1_adapter_trimmed") > 0) | (F.col("r2_adapter_trimmed") > 0)), F.lit("adapter")).otherwise(F.col("trimmed_by")),
    )
    return out.drop("_ad", "r1_keep", "r2_keep")


def _mate_failure(seq: Column, qual: Column, low_q: int, max_low_share: float, max_n: int, min_len: int) -> dict:
    low = quality_below(qual, low_q)
    return {
        "low_quality": low > F.length(seq) * max_low_share,
        "too_many_n": n_count(seq) > max_n,
        "too_short": F.length(seq) < min_len,
    }


def filter_read_pairs(pairs: DataFrame, low_q: int = 15, max_low_share: float = 0.4, max_n: int = 5,
                      min_len: int = 15) -> DataFrame:
    """Judge paired rows: the first failing test (mate 1 before mate 2 within each) or kept."""
    f1 = _mate_failure(F.col("r1_seq"), F.col("r1_qual"), low_q, max_low_share, max_n, min_len)
    f2 = _mate_failure(F.col("r2_seq"), F.col("r2_qual"), low_q, max_low_share, max_n, min_len)
    reason = F.lit(None).cast("string")
    for name in ("too_short", "too_many_n", "low_quality"):
        reason = F.when(f1[name] | f2[name], F.lit(name)).otherwise(reason)
    return pairs.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def detect_adapters(reads: DataFrame, k: int = 12, extend: int = 20, min_share: float = 0.6, min_reads: int = 3) -> DataFrame:
    """Each sample's adapter: what mate 1 reads past the end of its insert; null when nothing stands out there.

    The insert's end follows from the overlap of the mates, so only bases past it are
    counted.  The first ``k`` of them have to agree in ``min_reads`` reads and in
    half of all reads with such a tail.  They are extended base by base while one
    base holds at least ``min_share``.
    """
    pairs = pair_mates(reads).filter(F.col("status") == "paired")
    ends = pairs.select("sample_id", F.upper("r1_seq").alias("seq"), overlap_insert(F.upper("r1_seq"), F.upper("r2_seq")).alias("insert"))
    tails = ends.filter(F.length("seq") - F.col("insert") >= k).select("sample_id", F.substring("seq", F.col("insert") + 1, F.lit(k + extend)).alias("tail"))
    tails = tails.withColumn("kmer", F.substring("tail", 1, k)).filter(~F.col("kmer").contains("N") & ~F.col("kmer").rlike(r"^(.{1,3})\1{2,}.{0,2}$"))
    # Counted and then extended, so the few tails are written once.
    tails = stored(reads.sparkSession, tails, "adapter-tails")
    counts = tails.groupBy("sample_id", "kmer").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("sample_id").agg(F.max(F.struct("n", "kmer")).alias("b"), F.sum("n").alias("n_tails")).filter(
        (F.col("b.n") >= min_reads) & (F.col("b.n") * 2 >= F.col("n_tails"))
    ).select("sample_id", F.col("b.kmer").alias("kmer"), F.col("b.n").alias("kmer_reads"))
    after = tails.join(best.select("sample_id", "kmer"), ["sample_id", "kmer"]).select(
        "sample_id", F.posexplode(F.split(F.substring("tail", k + 1, extend), "")).alias("off", "b")
    ).filter(F.col("b") != "")
    votes = after.groupBy("sample_id", "off", "b").agg(F.count(F.lit(1)).alias("n"))
    top = votes.groupBy("sample_id", "off").agg(F.max(F.struct("n", "b")).alias("t"), F.sum("n").alias("tot"))
    good = top.filter(F.col("t.n") >= F.col("tot") * min_share).select("sample_id", "off", F.col("t.b").alias("b"))
    w = Window.partitionBy("sample_id").orderBy("off")
    run = good.withColumn("gap", F.col("off") - F.row_number().over(w) + 1).filter(F.col("gap") == 0)
    ext = run.groupBy("sample_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("off", "b"))), lambda s: s["b"]), "").alias("tail"))
    total = reads.filter(F.col("mate") == 1).groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_reads"))
    return total.join(best, "sample_id", "left").join(ext, "sample_id", "left").select(
        "sample_id",
        F.concat("kmer", F.coalesce("tail", F.lit(""))).alias("adapter"),
        F.coalesce("kmer_reads", F.lit(0)).cast("long").alias("kmer_reads"),
        (F.coalesce("kmer_reads", F.lit(0)) / F.col("n_reads")).alias("share"),
    )


def insert_size_peak(pairs: DataFrame) -> DataFrame:
    """Most common overlap-derived insert size per sample; ties go to the smaller size."""
    sizes = pairs.select("sample_id", overlap_insert(F.col("r1_seq"), F.col("r2_seq")).alias("insert_size")).filter(
        F.col("insert_size").isNotNull()
    )
    hist = sizes.groupBy("sample_id", "insert_size").agg(F.count(F.lit(1)).alias("n"))
    return hist.groupBy("sample_id").agg(
        F.max_by("insert_size", F.struct("n", -F.col("insert_size"))).alias("insert_size_peak"),
        F.sum("n").alias("n_overlapping_pairs"),
    )


def _pair_parts(pairs: DataFrame, stage: str) -> DataFrame:
    seqs = F.concat("r1_seq", "r2_seq")
    quals = F.concat("r1_qual", "r2_qual")
    judged = "kept" in pairs.columns
    trimmed = sum((F.col(f"{m}_adapter_trimmed") > 0).cast("int") for m in ("r1", "r2")) if judged else F.lit(0)
    return pairs.select(
        "sample_id",
        F.lit(stage).alias("stage"),
        F.lit(2).alias("reads"),
        F.length(seqs).alias("bases"),
        gc_count(seqs).alias("gc"),
        (F.length(seqs) - n_count(seqs)).alias("called"),
        quality_at_least(quals, 30).alias("q30"),
        F.length("r1_seq").alias("r1_len"),
        F.xxhash64("r1_seq", "r2_seq").alias("h"),
        trimmed.alias("trimmed"),
        (F.col("kept") if judged else F.lit(True)).alias("kept"),
    )


def cleaning_report(raw_pairs: DataFrame, judged_pairs: DataFrame) -> DataFrame:
    """Before/after read totals, GC, Q30 and read-1 length, adapter-trimmed reads and duplicate percent.

    "After" describes the pairs that were kept.  Adapter-trimmed reads are counted one
    by one over all judged pairs, also those dropped later.
    """
    parts = _pair_parts(raw_pairs, "before").unionByName(_pair_parts(judged_pairs, "after"))
    of_kept = lambda name: F.when(F.col("kept"), F.col(name))
    agg = parts.groupBy("sample_id").pivot("stage", ["before", "after"]).agg(
        F.sum(of_kept("reads")).alias("reads"),
        F.sum(of_kept("gc")).alias("gc"),
        F.sum(of_kept("called")).alias("called"),
        F.sum(of_kept("q30")).alias("q30"),
        F.sum(of_kept("bases")).alias("bases"),
        F.avg(of_kept("r1_len")).alias("r1_len"),
        F.count_distinct(of_kept("h")).alias("distinct_pairs"),
        F.sum("trimmed").alias("trimmed_reads"),
    )

    def pct(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b) * 100).otherwise(F.lit(0.0))

    return agg.select(
        "sample_id",
        F.coalesce("before_reads", F.lit(0)).cast("long").alias("before_reads"),
        F.coalesce("after_reads", F.lit(0)).cast("long").alias("after_reads"),
        pct("before_gc", "before_called").alias("before_gc_pct"),
        pct("after_gc", "after_called").alias("after_gc_pct"),
        pct("before_q30", "before_bases").alias("before_q30_pct"),
        pct("after_q30", "after_bases").alias("after_q30_pct"),
        F.col("before_r1_len").alias("before_r1_length"),
        F.col("after_r1_len").alias("after_r1_length"),
        F.coalesce("after_trimmed_reads", F.lit(0)).cast("long").alias("adapter_trimmed_reads"),
        F.when(
            F.col("before_reads") > 0, (1 - F.col("before_distinct_pairs") * 2 / F.col("before_reads")) * 100
        ).otherwise(F.lit(0.0)).alias("duplicate_pct"),
    )


INVALID_SEQ = "[^ACGTNacgtn]"
INVALID_QUAL = "[^!-~]"


def invalid_reason(seq: Column, qual: Column) -> Column:
    """Why a FASTQ record is malformed, or null when it is valid."""
    return (
        F.when(F.length(seq) == 0, F.lit("empty_sequence"))
        .when(F.length(seq) != F.length(qual), F.lit("length_mismatch"))
        .when(seq.rlike(INVALID_SEQ), F.lit("bad_base"))
        .when(qual.rlike(INVALID_QUAL), F.lit("bad_quality"))
    )


def validate_reads(reads: DataFrame) -> DataFrame:
    """Per FASTQ file: records, malformed records, exact repeats and distinct names.

    Identical rows are folded first (one shuffle on the whole row), so the
    per-file figures come from a second, much smaller aggregation.
    """
    cols = reads.columns
    grouped = reads.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
    bad = invalid_reason(F.col("seq"), F.col("qual")).isNotNull()
    return grouped.groupBy("sample_id", "source_file", "mate").agg(
        F.sum("cnt").alias("n_records"),
        F.sum(F.when(bad, F.col("cnt")).otherwise(0)).alias("n_invalid"),
        (F.sum("cnt") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_distinct("read_name").alias("n_names"),
    )


def split_valid_reads(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid reads, quarantined reads with the file and a reason)."""
    tagged = reads.withColumn("reason", invalid_reason(F.col("seq"), F.col("qual")))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def approx_sequence_diversity(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct-sequence estimate (HyperLogLog++, relative SD ``rsd``) and the implied duplicate share."""
    agg = reads.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_reads"), F.approx_count_distinct("seq", rsd).alias("distinct_estimate")
    )
    share = 1 - F.col("distinct_estimate") / F.col("n_reads")
    return agg.select(
        *KEY,
        "n_reads",
        F.col("distinct_estimate").cast("long").alias("distinct_estimate"),
        F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias("dup_share_estimate"),
    )
