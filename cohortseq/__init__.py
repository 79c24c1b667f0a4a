"""cohortseq: cohort-scale DNA sequencing analytics on Spark DataFrames.

Reads, alignments, genomic intervals, variant calls and QC reports are typed
DataFrames; every operator works over all samples or cases at once, with
``sample_id`` and ``case_id`` as ordinary columns.
"""

__version__ = "0.1.0"
