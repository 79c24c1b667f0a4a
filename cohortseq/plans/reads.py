"""Read profiling and cleaning jobs over the cohort's raw FASTQ records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.operators import reads as R
from cohortseq.session import scratch_path, stored
from cohortseq.sources.fastq import write_paired_fastq
from cohortseq.sources.tables import Tables

# Reference SQL for read_stats: totals per sample and mate; rates are ratios of
# totals.  Quality characters '!'..'4' are below Q20 and '!'..'>' below Q30.
READ_STATS_SQL = r"""
SELECT sample_id, mate,
       count(*) AS n_reads,
       sum(length(seq)) AS n_bases,
       CAST(min(length(seq)) AS INTEGER) AS min_len,
       avg(length(seq)) AS mean_len,
       CAST(max(length(seq)) AS INTEGER) AS max_len,
       CASE WHEN sum(length(regexp_replace(seq, '[Nn]', '', 'g'))) > 0
            THEN sum(length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g'))) * 100.0
                 / sum(length(regexp_replace(seq, '[Nn]', '', 'g')))
            ELSE 0.0 END AS gc_pct,
       CASE WHEN sum(length(seq)) > 0
            THEN sum(length(regexp_replace(qual, '[!-4]', '', 'g'))) * 1.0 / sum(length(seq)) ELSE 0.0 END AS q20_rate,
       CASE WHEN sum(length(seq)) > 0
            THEN sum(length(regexp_replace(qual, '[!->]', '', 'g'))) * 1.0 / sum(length(seq)) ELSE 0.0 END AS q30_rate
FROM reads
GROUP BY sample_id, mate
"""

# Reference SQL for duplication_levels: copies of each exact sequence, then
# sequences per copy count.
DUPLICATION_LEVELS_SQL = """
WITH per_seq AS (SELECT sample_id, mate, seq, count(*) AS copies FROM reads GROUP BY sample_id, mate, seq)
SELECT sample_id, mate, copies, count(*) AS n_sequences, copies * count(*) AS n_reads
FROM per_seq
GROUP BY sample_id, mate, copies
"""

# Reference SQL for base_content_by_cycle: one row per base position, then the
# share of each letter (either case) among the cycle's bases.
BASE_CONTENT_BY_CYCLE_SQL = """
WITH bases AS (
    SELECT sample_id, mate, CAST(i AS INTEGER) AS cycle, upper(substr(seq, CAST(i AS INTEGER), 1)) AS b
    FROM reads, range(1, length(seq) + 1) r(i)
)
SELECT sample_id, mate, cycle, count(*) AS n_bases,
       100.0 * count_if(b = 'A') / count(*) AS pct_a,
       100.0 * count_if(b = 'C') / count(*) AS pct_c,
       100.0 * count_if(b = 'G') / count(*) AS pct_g,
       100.0 * count_if(b = 'T') / count(*) AS pct_t,
       100.0 * count_if(b = 'N') / count(*) AS pct_n
FROM bases
GROUP BY sample_id, mate, cycle
"""

# Reference SQL for quality_by_cycle: a quality histogram per cycle; percentile
# p is the smallest quality whose cumulative count reaches p of the bases.
QUALITY_BY_CYCLE_SQL = """
WITH bases AS (
    SELECT sample_id, mate, CAST(i AS INTEGER) AS cycle, ascii(substr(qual, CAST(i AS INTEGER), 1)) - 33 AS q
    FROM reads, range(1, length(qual) + 1) r(i)
),
hist AS (SELECT sample_id, mate, cycle, q, count(*) AS n FROM bases GROUP BY ALL),
cum AS (
    SELECT *, sum(n) OVER (PARTITION BY sample_id, mate, cycle ORDER BY q) AS c,
              sum(n) OVER (PARTITION BY sample_id, mate, cycle) AS tot
    FROM hist
)
SELECT sample_id, mate, cycle, CAST(max(tot) AS BIGINT) AS n_bases, sum(q * n) * 1.0 / max(tot) AS mean_q,
       CAST(min(q) FILTER (WHERE c * 100 >= tot * 10) AS INTEGER) AS p10,
       CAST(min(q) FILTER (WHERE c * 100 >= tot * 25) AS INTEGER) AS p25,
       CAST(min(q) FILTER (WHERE c * 100 >= tot * 50) AS INTEGER) AS p50,
       CAST(min(q) FILTER (WHERE c * 100 >= tot * 75) AS INTEGER) AS p75,
       CAST(min(q) FILTER (WHERE c * 100 >= tot * 90) AS INTEGER) AS p90
FROM cum
GROUP BY sample_id, mate, cycle
"""

# Reference SQL for overrepresented_sequences: whole sequences above 0.1% of
# the rows of their sample and mate, ranked by count then sequence bytes.
OVERREPRESENTED_SEQUENCES_SQL = """
WITH per AS (
    SELECT sample_id, mate, seq, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY sample_id, mate) AS total
    FROM reads GROUP BY sample_id, mate, seq
)
SELECT sample_id, mate, seq, n, n * 100.0 / total AS pct,
       CAST(row_number() OVER (PARTITION BY sample_id, mate ORDER BY n DESC, seq) AS INTEGER) AS seq_rank
FROM per
WHERE n * 1000 > total
"""

# Reference SQL for trim_poly_g: a trailing run of ten or more upper-case G is
# cut from the bases, and as many characters from the qualities.
TRIM_POLY_G_SQL = """
WITH t AS (SELECT *, length(regexp_extract(seq, '(G{10,})$', 1)) AS cut FROM reads)
SELECT sample_id, mate, read_name, substr(seq, 1, length(seq) - cut) AS seq,
       substr(qual, 1, greatest(length(qual) - cut, 0)) AS qual, CAST(cut AS INTEGER) AS trimmed
FROM t
"""

# Reference SQL for read_histograms: per-read mean quality (floored), GC
# percent (floored, N in the length) and length, counted per value.
READ_HISTOGRAMS_SQL = """
WITH per_read AS (
    SELECT sample_id, mate,
           CAST(floor(list_sum(list_transform(split(qual, ''), lambda c: ascii(c) - 33)) * 1.0 / length(qual)) AS INTEGER) AS mean_quality,
           CAST(floor(100.0 * (length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g'))) / length(seq)) AS INTEGER) AS gc_pct,
           CAST(length(seq) AS INTEGER) AS len
    FROM reads
),
measures AS (
    SELECT sample_id, mate, 'mean_quality' AS measure, mean_quality AS value FROM per_read
    UNION ALL SELECT sample_id, mate, 'gc_pct', gc_pct FROM per_read
    UNION ALL SELECT sample_id, mate, 'length', len FROM per_read
)
SELECT sample_id, mate, measure, value, count(*) AS n_reads FROM measures GROUP BY ALL
"""

# Reference SQL for pair_mates: distinct rows keyed by read name (comment and
# /1, /2 suffix removed), each mate filled only when it has one distinct record.
PAIR_MATES_SQL = r"""
WITH keyed AS (
    SELECT DISTINCT sample_id, source_file, mate, read_name, seq, qual,
           regexp_replace(split_part(read_name, ' ', 1), '/[12]$', '') AS read_key
    FROM reads
),
per AS (
    SELECT sample_id, read_key,
           count_if(mate = 1) AS c1, count_if(mate = 2) AS c2,
           max(CASE WHEN mate = 1 THEN seq END) AS s1, max(CASE WHEN mate = 1 THEN qual END) AS q1,
           max(CASE WHEN mate = 2 THEN seq END) AS s2, max(CASE WHEN mate = 2 THEN qual END) AS q2
    FROM keyed GROUP BY sample_id, read_key
)
SELECT sample_id, read_key,
       CASE WHEN c1 = 1 THEN s1 END AS r1_seq, CASE WHEN c1 = 1 THEN q1 END AS r1_qual,
       CASE WHEN c2 = 1 THEN s2 END AS r2_seq, CASE WHEN c2 = 1 THEN q2 END AS r2_qual,
       CASE WHEN c1 = 1 AND c2 = 1 THEN 'paired' WHEN c1 >= 2 OR c2 >= 2 THEN 'conflict'
            WHEN c1 = 1 THEN 'orphan_r1' ELSE 'orphan_r2' END AS status
FROM per
"""


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).reads


def read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic read statistics per sample and mate."""
    return R.read_stats(_reads(spark, data_dir))


def quality_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality mean and percentiles per read position."""
    return R.quality_by_cycle(_reads(spark, data_dir))


def quality_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tile quality departure from the cycle mean."""
    return R.quality_by_tile(_reads(spark, data_dir))


def base_content_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base composition per read position."""
    return R.base_content_by_cycle(_reads(spark, data_dir))


def read_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-read mean quality, GC and length distributions."""
    return R.read_histograms(_reads(spark, data_dir))


def duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sequence duplication levels."""
    return R.duplication_levels(_reads(spark, data_dir))


def overrepresented_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences above 0.1% of their sample and mate's reads."""
    return R.overrepresented_sequences(_reads(spark, data_dir))


def adapter_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative adapter share per read position."""
    return R.adapter_content(_reads(spark, data_dir))


def validate_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record checks per FASTQ file.

    Written to a new folder: valid records as ``reads``, by sample, and the others as
    ``quarantine``, with their file and a reason.
    """
    out = (out_dir or scratch_path(spark, "validated-reads")).rstrip("/")
    valid, quarantined = R.split_valid_reads(_reads(spark, data_dir))
    valid.write.partitionBy("sample_id").parquet(f"{out}/reads")
    quarantined.select("sample_id", "source_file", "mate", "read_name", "reason").write.parquet(f"{out}/quarantine")
    return R.validate_reads(_reads(spark, data_dir))


def approx_sequence_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap distinct-sequence estimate per sample and mate."""
    return R.approx_sequence_diversity(_reads(spark, data_dir))


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mates brought together per read key, with orphans and conflicts."""
    return R.pair_mates(_reads(spark, data_dir))


def trim_poly_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing poly-G runs cut from every read."""
    return R.trim_poly_g(_reads(spark, data_dir)).select("sample_id", "mate", "read_name", "seq", "qual", "trimmed")


def filter_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept or dropped verdict for every paired read."""
    pairs = R.pair_mates(_reads(spark, data_dir)).filter(F.col("status") == "paired")
    return R.filter_read_pairs(pairs).select("sample_id", "read_key", "kept", "reason")


def detect_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's adapter from enriched read k-mers."""
    return R.detect_adapters(_reads(spark, data_dir))


def trim_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapter read-through cut from both mates of every pair."""
    reads = _reads(spark, data_dir)
    pairs = R.pair_mates(reads).filter(F.col("status") == "paired")
    return R.trim_adapters(pairs, R.detect_adapters(reads))


def insert_size_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common overlap-derived insert size per sample."""
    pairs = R.pair_mates(_reads(spark, data_dir)).filter(F.col("status") == "paired")
    return R.insert_size_peak(pairs)


def clean_pairs(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw paired rows, cleaned pairs with verdicts): poly-G, adapters, then the pair filter."""
    raw = R.pair_mates(reads).filter(F.col("status") == "paired")
    trimmed = R.trim_adapters(R.trim_poly_g_pairs(raw), R.detect_adapters(reads))
    return raw, R.filter_read_pairs(trimmed)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after figures of the cleaning step per sample."""
    raw, judged = clean_pairs(_reads(spark, data_dir))
    return R.cleaning_report(raw, judged)


def clean_reads_summary(judged: DataFrame) -> DataFrame:
    """Per sample: pairs judged and kept, trims applied, and drops by reason."""
    return judged.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if("kept").alias("n_kept"),
        F.count_if((F.col("r1_polyg") > 0) | (F.col("r2_polyg") > 0)).alias("n_poly_g_trimmed"),
        F.count_if(F.col("trimmed_by").isNotNull()).alias("n_adapter_trimmed"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in ("low_quality", "too_many_n", "too_short")],
    )


def clean_reads_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every sample's pairs, write kept mates as two matching FASTQ sets per sample, and summarise per sample.

    Without ``out_dir`` the files go to a new folder under the shared checkpoint folder.
    """
    judged = stored(spark, clean_pairs(_reads(spark, data_dir))[1], "judged-pairs")
    write_paired_fastq(judged.filter("kept"), out_dir or scratch_path(spark, "clean-reads"))
    return clean_reads_summary(judged)


def export_fastq(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sample's paired mates as two matching FASTQ sets; return pairs written and read keys left out.

    Without ``out_dir`` the files go to a new folder under the shared checkpoint folder.
    """
    pairs = stored(spark, R.pair_mates(_reads(spark, data_dir)), "pairs")
    write_paired_fastq(pairs.filter(F.col("status") == "paired"), out_dir or scratch_path(spark, "fastq-export"))
    return pairs.groupBy("sample_id").agg(
        F.count_if(F.col("status") == "paired").alias("n_pairs"),
        F.count_if(F.col("status") != "paired").alias("n_left_out"),
    )
