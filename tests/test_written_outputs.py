"""Archives and FASTQ sets read back from disk, and a copy-number fit on invented bins."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from cohortseq.operators import copy_number
from cohortseq.plans import alignments, reads
from cohortseq.sources.fastq import read_fastq_text


def test_exported_pairs_are_all_on_disk(spark, data_root, tmp_path):
    for job in (reads.export_fastq, reads.clean_reads_cohort):
        out = str(tmp_path / job.__name__)
        for row in job(spark, os.path.join(data_root, "sf0.001"), out).collect():
            expected = row["n_pairs"] if "n_left_out" in row else row["n_kept"]
            for mate in (1, 2):
                folder = f"{out}/sample_id={row['sample_id']}/mate={mate}"
                assert (read_fastq_text(spark, folder).count() if os.path.isdir(folder) else 0) == expected


def test_fit_recovers_an_invented_tumor_share():
    rng, share = np.random.default_rng(4), 0.4
    copies = np.repeat([2, 3, 2, 1, 2, 4, 2], 60)
    # Ratios are taken to the sample's median bin, which holds two copies here.
    ratio = np.log2(((1 - share) * 2 + share * copies) / 2) + rng.normal(0, 0.03, len(copies))
    bins = pd.DataFrame({"sample_id": "S1", "init_normal": 0.6, "chrom": "chr1", "chrom_rank": 1, "start": np.arange(len(copies)) * 1_000_000, "log2_ratio": ratio})
    bins["end"] = bins["start"] + 1_000_000
    fit = copy_number.fit_sample(bins)
    assert abs(fit["tumor_fraction"].iloc[0] - share) < 0.08
    assert (fit["copies"].to_numpy() == copies).mean() > 0.9
