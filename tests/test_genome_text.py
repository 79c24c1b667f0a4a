"""FASTA and WIG text with odd line widths, read in many splits.  Contigs and values are made up."""

from __future__ import annotations

import random

from cohortseq.sources.genome_text import scan_fasta, scan_wig


def test_lines_are_placed_across_splits(spark, tmp_path):
    draw = random.Random(1)
    contigs = {f"chr{i}": "".join(draw.choices("ACGTNacgt", k=n)) for i, n in enumerate((1, 999, 1000, 2500, 40_000))}
    text, wig, values = "", "track type=wiggle_0\n", []
    for name, seq in contigs.items():
        width = draw.randrange(7, 90)
        text += f">{name} made up\n" + "".join(seq[i : i + width] + "\n" for i in range(0, len(seq), width))
        wig += f"fixedStep chrom={name} start=11 step=20 span=10\n"
        for i in range(len(seq) // 20 + 1):
            values.append((name, 10 + 20 * i, 20 + 20 * i, None if i % 7 == 3 else draw.random()))
            wig += f"{'NA' if values[-1][3] is None else values[-1][3]}\n"
    (tmp_path / "g.fa").write_text(text)
    (tmp_path / "t.wig").write_text(wig)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        tiles = sorted(map(tuple, scan_fasta(spark, str(tmp_path / "g.fa"), 700).collect()))
        bins = sorted(map(tuple, scan_wig(spark, str(tmp_path / "t.wig")).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tiles == sorted((c, i, min(i + 700, len(s)), s[i : i + 700]) for c, s in contigs.items() for i in range(0, len(s), 700))
    assert bins == sorted(values, key=str)
