"""Genome text files as tables: FASTA sequences in tiles, and fixed-step WIG tracks.

A line's place in the genome depends on all lines since the last header, which may lie in
an earlier split of the file.  Each split is therefore summed up first, the few sums are
carried from split to split, and lines are then placed within their own split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _since_header(lines: DataFrame, is_header: Column, size: Column) -> DataFrame:
    """Lines that are no headers, with ``header``, the last one before them, and ``before``: the sizes between.

    ``lines`` come from a text scan with ``value``, ``file``, ``split`` and ``line``.
    """
    lines = lines.withColumns({"head": F.when(is_header, F.col("value")), "size": F.when(is_header, 0).otherwise(size).cast("long")})
    within = Window.partitionBy("file", "split").orderBy("line")
    lines = lines.withColumn("part", F.count("head").over(within))
    # One row per split and header; part 0 continues what an earlier split began.
    parts = lines.groupBy("file", "split", "part").agg(F.max("head").alias("header"), F.sum("size").alias("total"))
    order = Window.partitionBy("file").orderBy("split", "part")
    parts = parts.withColumns({"header": F.last("header", ignorenulls=True).over(order), "opened": F.count("header").over(order)})
    begun = Window.partitionBy("file", "opened").orderBy("split", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "split", "part", "header", F.coalesce(F.sum("total").over(begun), F.lit(0)).alias("carried"))
    earlier = Window.partitionBy("file", "split", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0))).filter("head IS NULL")
    placed = placed.join(parts, ["file", "split", "part"]).withColumn("before", F.col("carried") + F.col("earlier"))
    return placed.drop("head", "size", "part", "split", "line", "carried", "earlier")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    place = {"file": F.col("_metadata.file_path"), "split": F.col("_metadata.file_block_start"), "line": F.monotonically_increasing_id()}
    return text.select(*text.columns, *(c.alias(name) for name, c in place.items())).filter(F.trim("value") != "")


def scan_fasta(spark: SparkSession, path: str, tile: int = 1000) -> DataFrame:
    """(chrom, start, end, seq): each contig's sequence in tiles of ``tile`` characters, the last one shorter.

    A contig's name is the first word of its header.  Letter case and N are kept; line
    widths and the file's splits make no difference.
    """
    rows = _since_header(_lines(spark, path).withColumn("value", F.rtrim("value")), F.col("value").startswith(">"), F.length("value"))
    rows = rows.select(F.regexp_extract("header", r"^>\s*(\S*)", 1).alias("chrom"), "before", "value")
    end = F.col("before") + F.length("value")
    cut = rows.withColumn("tile", F.explode(F.sequence(F.floor(F.col("before") / tile), F.floor((end - 1) / tile))))
    first = F.greatest(F.col("before"), F.col("tile") * tile)
    piece = F.substring("value", (first - F.col("before") + 1).cast("int"), (F.least(end, (F.col("tile") + 1) * tile) - first).cast("int"))
    tiles = cut.groupBy("chrom", "tile").agg(F.array_sort(F.collect_list(F.struct(first.alias("at"), piece.alias("piece")))).alias("pieces"))
    tiles = tiles.select("chrom", (F.col("tile") * tile).alias("start"), F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("seq"))
    return tiles.select("chrom", "start", (F.col("start") + F.length("seq")).alias("end"), "seq")


def scan_wig(spark: SparkSession, path: str) -> DataFrame:
    """(chrom, start, end, value, ...) of fixed-step WIG text; start is 0-based, and ``NA`` becomes null.

    Columns that the folder names give, such as ``track=gc``, are kept.  A step or span that
    a header leaves out is 1.
    """
    lines = _lines(spark, path).filter(~F.col("value").rlike("^(track|browser|#)"))
    rows = _since_header(lines, F.col("value").startswith("fixedStep"), F.lit(1))
    field = lambda name: F.regexp_extract("header", rf"\b{name}=(\S+)", 1)
    number = lambda name: F.coalesce(field(name).try_cast("long"), F.lit(1))
    start = number("start") - 1 + F.col("before") * number("step")
    further = [c for c in rows.columns if c not in ("value", "file", "header", "before")]
    value = F.when(F.trim("value") != "NA", F.trim("value").cast("double"))
    return rows.select(*further, field("chrom").alias("chrom"), start.alias("start"), (start + number("span")).alias("end"), value.alias("value"))
