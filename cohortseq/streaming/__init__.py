"""Incremental jobs: Structured Streaming over arriving FASTQ batches and QC reports."""
