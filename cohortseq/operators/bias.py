"""Sequencing bias per sample: coverage by reference GC and substitutions by base context.

GC coverage: the reference is cut into fixed windows whose GC percent is
computed once from the build (windows holding an ``N`` are left out).  Reads
are counted by the window holding their start, aggregated map-side before the
join, and each GC percent gets its reads per window over the sample's reads
per window: 1.0 means no bias.

Substitutions: aligned bases of quality at least ``min_bq`` are counted by
their reference trinucleotide and observed base, folded so the middle
reference base is C or T (the other strand otherwise).  Bases whose
trinucleotide would cross the edge of an aligned block piece are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.functions.flags import DEPTH_EXCLUDE, SUPPLEMENTARY, has_none
from cohortseq.functions.letters import IS_BASE, UPPER, Letters, positions, slices, tallied
from cohortseq.operators.reference import blocks_with_reference, read_blocks
from cohortseq.session import stored

COUNT_EXCLUDE = DEPTH_EXCLUDE | SUPPLEMENTARY
COLUMNS = ("sample_id", "kind", "stratum", "total", "count", "rate")

_COMPLEMENT = ("ACGT", "TGCA")


def gc_windows(genome: DataFrame, window: int = 100) -> DataFrame:
    """``chrom, start, gc_pct`` for every full window of the build free of ``N``."""
    w = genome.select(
        "chrom", "start", "end", "seq",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - F.col("start")) / window) - 1)).alias("k"),
    )
    # Bytes are cut by address; a string would be walked from the tile's first base for every window.
    piece = F.upper(F.substring(F.col("seq").cast("binary"), (F.col("k") * window + 1).cast("int"), F.lit(window)).cast("string"))
    gc = F.length(piece) - F.length(F.translate(piece, "GC", ""))
    return w.select(
        "chrom", (F.col("start") + F.col("k") * window).alias("start"), piece.alias("_p"), gc.alias("_gc"),
    ).filter(~F.col("_p").contains("N") & (F.length("_p") == window)).select(
        "chrom", "start", F.round(F.col("_gc") * 100.0 / window).cast("int").alias("gc_pct")
    )


def gc_coverage(alignments: DataFrame, genome: DataFrame, window: int = 100) -> DataFrame:
    """Per sample and GC percent: windows, reads and normalised coverage (reads per window over the mean)."""
    wins = gc_windows(genome, window)
    starts = alignments.filter(has_none("flag", COUNT_EXCLUDE) & F.col("cigar").isNotNull()).groupBy(
        "sample_id", "chrom", (F.floor((F.col("pos") - 1) / window) * window).alias("start")
    ).agg(F.count(F.lit(1)).alias("reads"))
    # Windows per GC percent do not depend on the sample: one small table.
    per_gc = wins.groupBy("gc_pct").agg(F.count(F.lit(1)).alias("windows"))
    reads_gc = starts.join(wins, ["chrom", "start"]).groupBy("sample_id", "gc_pct").agg(F.sum("reads").alias("reads"))
    totals = reads_gc.groupBy("sample_id").agg(F.sum("reads").alias("all_reads"))
    # Every sample gets all 101 GC percents; strata without windows drop out.
    grid = totals.select("sample_id", "all_reads", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("gc_pct"))
    j = grid.join(F.broadcast(per_gc), "gc_pct").join(reads_gc, ["sample_id", "gc_pct"], "left").withColumn(
        "all_windows", F.sum("windows").over(Window.partitionBy("sample_id"))
    )
    reads = F.coalesce(F.col("reads"), F.lit(0)).cast("long")
    mean = F.col("all_reads") / F.col("all_windows")
    return j.select(
        "sample_id", F.lit("gc_coverage").alias("kind"), F.format_string("%03d", "gc_pct").alias("stratum"),
        F.col("windows").cast("long").alias("total"), reads.alias("count"),
        F.when(mean > 0, reads / F.col("windows") / mean).alias("rate"),
    )


def _fold(ctx: Column, base: Column) -> tuple[Column, Column]:
    """Reverse-complement a trinucleotide and its observed base when the middle base is A or G."""
    flip = F.substring(ctx, 2, 1).isin("A", "G")
    rc = F.translate(F.reverse(ctx), *_COMPLEMENT)
    return F.when(flip, rc).otherwise(ctx), F.when(flip, F.translate(base, *_COMPLEMENT)).otherwise(base)


def substitution_rates(alignments: DataFrame, genome: DataFrame, min_bq: int = 20, min_mapq: int = 20) -> DataFrame:
    """Per sample, reference trinucleotide and observed base: bases seen and the share that differ."""
    blocks = read_blocks(alignments, exclude=COUNT_EXCLUDE, min_mapq=min_mapq, keep=("sample_id", "seq", "qual"))
    pieces = blocks_with_reference(blocks, genome)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "piece_len"):
            sample = b.column("sample_id").dictionary_encode()
            number = sample.indices.fill_null(len(sample.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
            first, length = (b.column(c).to_numpy(zero_copy_only=False) for c in ("piece_read_start", "piece_len"))
            seq, qual, ref = (Letters(b.column(c)) for c in ("seq", "qual", "ref"))
            row, i = positions(length - 2)
            at = first[row] + i + 1
            base, left, middle, right = UPPER[seq(row, at)], ref(row, i), ref(row, i + 1), ref(row, i + 2)
            named = np.all([(x != ord("N")) & (x != 0) for x in (left, middle, right)], axis=0)
            seen = np.flatnonzero(named & IS_BASE[base] & (qual(row, at).astype(np.int64) - 33 >= min_bq))
            key = number[row[seen]]
            for letter in (left, middle, right, base):
                key = key << 8 | letter[seen]
            key, n = tallied(key)
            text = [key.to_bytes(4, "big").decode("latin-1") for key in (key & 0xFFFFFFFF).tolist()]
            whose = pa.array(key >> 32, mask=key >> 32 == len(sample.dictionary))
            yield pa.record_batch(
                [sample.dictionary.take(whose), pa.array([t[:3] for t in text], pa.string()), pa.array([t[3] for t in text], pa.string()), pa.array(n, pa.int64())],
                ["sample_id", "ctx", "base", "n"],
            )

    bases = pieces.select("sample_id", "seq", "qual", "ref", "piece_read_start", "piece_len").mapInArrow(
        count, "sample_id string, ctx string, base string, n long"
    )
    ctx, base = _fold(F.col("ctx"), F.col("base"))
    counts = bases.select("sample_id", ctx.alias("ctx"), base.alias("base"), "n").groupBy("sample_id", "ctx", "base").agg(F.sum("n").alias("n"))
    # Totals and shares both read these few counts, so they are written once.
    counts = stored(alignments.sparkSession, counts, "substitutions")
    per_ctx = counts.groupBy("sample_id", "ctx").agg(F.sum("n").alias("total"))
    subs = counts.filter(F.substring("ctx", 2, 1) != F.col("base")).join(per_ctx, ["sample_id", "ctx"])
    return subs.select(
        "sample_id", F.lit("substitution").alias("kind"),
        F.concat(F.col("ctx"), F.lit(">"), F.col("base")).alias("stratum"),
        F.col("total").cast("long").alias("total"), F.col("n").cast("long").alias("count"),
        (F.col("n") / F.col("total")).alias("rate"),
    )


def alignment_bias(alignments: DataFrame, genome: DataFrame, window: int = 100, min_bq: int = 20) -> DataFrame:
    """GC coverage rows and substitution-rate rows of every sample in one long table."""
    return gc_coverage(alignments, genome, window).unionByName(substitution_rates(alignments, genome, min_bq)).select(*COLUMNS)
