"""Read bases placed against the reference genome.

Reads are cut into their aligned blocks (M, = and X operations) and each
block is joined to the genome tile(s) it lies on with the binned overlap join,
taking only the matching slice of the tile.  The genome is a fixed table but
far too large to broadcast, so it is shuffled once on the same bins as the
blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.functions.cigar import aligned_blocks
from cohortseq.functions.flags import DEPTH_EXCLUDE, has_none
from cohortseq.operators.intervals import overlap_join

#: Join bins about as wide as a genome tile, so that a read meets the few tiles next to it only.
TILE_BIN = 10_000


def read_blocks(alignments: DataFrame, exclude: int = DEPTH_EXCLUDE, min_mapq: int = 0,
                keep=("sample_id", "read_group", "read_name", "flag", "mapq", "tlen", "seq", "qual")) -> DataFrame:
    """Aligned blocks of counted records: ``chrom, start, end`` (genome) and ``read_start`` (0-based in seq)."""
    recs = alignments.filter(
        has_none("flag", exclude) & F.col("cigar").isNotNull() & F.col("seq").isNotNull() & (F.col("mapq") >= min_mapq)
    ).withColumn("_start", F.col("pos") - 1)
    blocks = recs.select(*keep, "chrom", F.length("seq").alias("read_len"), F.explode(aligned_blocks("cigar", "_start")).alias("b"))
    return blocks.select(
        *keep, "chrom", "read_len",
        F.col("b.ref_start").alias("start"),
        (F.col("b.ref_start") + F.col("b.len")).alias("end"),
        F.col("b.read_start").alias("read_start"),
    ).filter(F.col("end") > F.col("start"))


def cut_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Blocks cut at multiples of ``size`` on the genome, each with its own bases and qualities only.

    ``bases_before`` counts the bases of the whole read before those of the piece.
    """
    pieces = blocks.withColumn("piece", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))))
    start = F.greatest(F.col("start"), F.col("piece") * size)
    end = F.least(F.col("end"), (F.col("piece") + 1) * size)
    before = (F.col("read_start") + start - F.col("start")).cast("int")
    own = lambda text: F.substring(F.col(text), before + 1, (end - start).cast("int"))
    return pieces.withColumns({
        "start": start, "end": end, "read_start": F.lit(0), "bases_before": before, "seq": own("seq"), "qual": own("qual"),
    }).drop("piece")


def blocks_with_reference(blocks: DataFrame, genome: DataFrame, extra_genome_cols=()) -> DataFrame:
    """Block pieces (split at tile edges) with ``ref`` (the reference slice, upper case) and ``piece_start``.

    Extra genome columns (for example a per-base mask string) are sliced the
    same way and returned upper-cased under their own names.
    """
    tiles = genome.select("chrom", "start", "end", "seq", *extra_genome_cols)
    j = overlap_join(blocks, tiles, "inner", TILE_BIN)
    ps = F.greatest(F.col("start"), F.col("r_start"))
    pe = F.least(F.col("end"), F.col("r_end"))
    # Bytes are cut by address; a string would be walked from the tile's first base for every read.
    cut = lambda c: F.substring(F.col(f"r_{c}").cast("binary"), (ps - F.col("r_start") + 1).cast("int"), (pe - ps).cast("int")).cast("string")
    sliced = {"ref": F.upper(cut("seq")), **{c: cut(c) for c in extra_genome_cols}}
    out = j.select(
        *[c for c in blocks.columns if c not in ("start", "end", "read_start")],
        ps.alias("piece_start"),
        (pe - ps).alias("piece_len"),
        (F.col("read_start") + (ps - F.col("start"))).cast("int").alias("piece_read_start"),
        *[v.alias(k) for k, v in sliced.items()],
    )
    return out


def masked_genome(genome: DataFrame, sites: DataFrame) -> DataFrame:
    """Genome tiles with a ``mask`` string: '1' at positions in ``sites`` (chrom, pos), else '0'.

    Built by one grouping of the masked offsets per tile; the string is
    assembled from sorted offsets in a single pass.
    """
    hits = overlap_join(
        sites.select("chrom", (F.col("pos") - 1).alias("start"), F.col("pos").alias("end")),
        genome.select("chrom", "start", "end"),
        "inner", TILE_BIN,
    ).select(F.col("r_chrom").alias("chrom"), F.col("r_start").alias("start"), (F.col("start") - F.col("r_start")).alias("o"))
    offs = hits.groupBy("chrom", "start").agg(F.array_sort(F.collect_set("o")).alias("offs"))
    segs = F.expr(
        "array_join(transform(offs, (o, i) -> concat(repeat('0', cast(o - coalesce(get(offs, i - 1), -1) - 1 as int)), '1')), '')"
    )
    withmask = genome.join(offs, ["chrom", "start"], "left")
    mask = F.rpad(F.coalesce(F.when(F.col("offs").isNotNull(), segs), F.lit("")), (F.col("end") - F.col("start")).cast("int"), "0")
    return withmask.select("chrom", "start", "end", "seq", mask.alias("mask"))


def reference_text(spans: DataFrame, genome: DataFrame) -> DataFrame:
    """Distinct ``chrom, start, end`` of ``spans`` with ``bases``: the reference there in upper case, joined across tiles."""
    spans = spans.select("chrom", "start", "end").distinct()
    tiles = overlap_join(spans, genome.select("chrom", "start", "end", "seq"), "inner", TILE_BIN)
    first = F.greatest(F.col("start"), F.col("r_start"))
    size = F.least(F.col("end"), F.col("r_end")) - first
    part = F.upper(F.substring("r_seq", (first - F.col("r_start") + 1).cast("int"), size.cast("int")))
    parts = tiles.groupBy("chrom", "start", "end").agg(F.array_sort(F.collect_list(F.struct(first.alias("at"), part.alias("part")))).alias("parts"))
    return parts.select("chrom", "start", "end", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("bases"))
