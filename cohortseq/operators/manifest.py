"""Sample and tumor/normal manifests: binding, classification, input resolution, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.functions.sample_ids import assay_of
from cohortseq.functions.text import strip_ws

CASE_FIELDS = ("case_id", "tumor_sample_id", "normal_sample_id", "tumor_bam", "normal_bam")
SAMPLE_FIELDS = ("sample_id", "r1", "r2")

# Where the preprocessing pipeline leaves each sample's recalibrated alignments:
# <results_root>/<sample_id>/<sample_id>_recal.bam (or .cram).
DEFAULT_RESULTS_ROOT = "/seq/results"


def bind_case_sheet(case_sheet: DataFrame) -> DataFrame:
    """Trim the five fields, skip blank case IDs and fold rows equal after trimming."""
    trimmed = case_sheet.select(*[strip_ws(c).alias(c) for c in CASE_FIELDS])
    return trimmed.filter(F.col("case_id") != "").dropDuplicates()


def pairs_by_case(case_sheet: DataFrame) -> DataFrame:
    """One tumor/normal pair per case: the smallest trimmed row when a case repeats."""
    bound = bind_case_sheet(case_sheet)
    rest = [c for c in CASE_FIELDS if c != "case_id"]
    best = bound.groupBy("case_id").agg(F.min(F.struct(*rest)).alias("row"))
    return best.select("case_id", *[F.col(f"row.{c}").alias(c) for c in rest])


def case_problems(case_sheet: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Every problem that would stop each case, in a fixed order, instead of the first one.

    One row per distinct trimmed row with ``problems array<string>``; an empty
    array means the case can run.  Alignment paths are checked against the
    file listing with a single semi-join-style lookup for both roles.
    """
    bound = bind_case_sheet(case_sheet)
    listed = file_listing.select(F.col("path").alias("_path")).distinct().withColumn("_listed", F.lit(True))
    wanted = bound.select(F.explode(F.array("tumor_bam", "normal_bam")).alias("_path")).distinct()
    present = wanted.join(listed, "_path", "inner").select("_path")
    present_t = present.select(F.col("_path").alias("tumor_bam"), F.lit(True).alias("_t_ok"))
    present_n = present.select(F.col("_path").alias("normal_bam"), F.lit(True).alias("_n_ok"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("case_id")) > 1
    checked = (
        bound.join(present_t, "tumor_bam", "left")
        .join(present_n, "normal_bam", "left")
        .withColumn("_dup", dup)
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("tumor_sample_id") == "", F.lit("empty_tumor_id")),
            F.when(F.col("normal_sample_id") == "", F.lit("empty_normal_id")),
            F.when(
                (F.col("tumor_sample_id") == F.col("normal_sample_id")) & (F.col("tumor_sample_id") != ""),
                F.lit("same_sample"),
            ),
            F.when((F.col("tumor_bam") == "") | F.col("_t_ok").isNull(), F.lit("missing_tumor_bam")),
            F.when((F.col("normal_bam") == "") | F.col("_n_ok").isNull(), F.lit("missing_normal_bam")),
            F.when(F.col("_dup"), F.lit("duplicate_case")),
        )
    )
    return checked.select(*CASE_FIELDS, problems.alias("problems"))


def case_violations(problems: DataFrame) -> DataFrame:
    """One row per case and problem, for the violation report."""
    return problems.select(*CASE_FIELDS, F.explode("problems").alias("problem"))


def bind_sample_sheet(sample_sheet: DataFrame) -> DataFrame:
    """Trim every field, skip blank IDs and fold rows equal after trimming."""
    trimmed = sample_sheet.select(*[strip_ws(c).alias(c) for c in SAMPLE_FIELDS])
    return trimmed.filter(F.col("sample_id") != "").dropDuplicates()


def id_fields(sample_id: str) -> dict[str, Column]:
    """The six documented fields of a sample ID, its nominal coverage and its number of fields."""
    parts = F.split(F.col(sample_id), "_")
    date_text, library = F.get(parts, 0), F.get(parts, 1)
    coverage = F.when(library.rlike(r"[0-9]X$"), F.regexp_extract(library, r"([0-9]+)X$", 1).try_cast("int"))
    return {
        "run_date": F.when(date_text.rlike(r"^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd")),
        "library": library,
        "platform": F.get(parts, 2),
        "case_id": F.get(parts, 3),
        "sample_type": F.get(parts, 4),
        "event": F.get(parts, 5),
        "coverage": coverage,
        "n_fields": F.size(parts).cast("int"),
    }


def parse_sample_ids(sample_sheet: DataFrame) -> DataFrame:
    """Split each distinct manifest ID into its six documented fields plus nominal coverage."""
    ids = bind_sample_sheet(sample_sheet).select("sample_id").distinct()
    return ids.select("sample_id", *(column.alias(name) for name, column in id_fields("sample_id").items()))


def sample_intake(
    sample_sheet: DataFrame, file_listing: DataFrame, results_root: str = DEFAULT_RESULTS_ROOT
) -> DataFrame:
    """Bind the sheet, classify the assay, resolve FASTQ and alignment paths, give a status.

    All candidate paths of all samples are looked up against the listing in one
    join (explode candidates, join, fold back per sample) rather than one join
    per kind of file.
    """
    bound = bind_sample_sheet(sample_sheet)
    w = Window.partitionBy("sample_id").orderBy(F.col("r1").asc_nulls_first(), F.col("r2").asc_nulls_first())
    one = bound.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    folder = F.regexp_extract(F.col("r1"), r"^(.*)/", 1)
    root = results_root.rstrip("/")
    recal = F.concat(F.lit(root + "/"), F.col("sample_id"), F.lit("/"), F.col("sample_id"), F.lit("_recal"))
    cands = one.select(
        "sample_id",
        "r1",
        "r2",
        F.concat(folder, F.lit("/"), F.col("sample_id"), F.lit("_R1.fastq.gz")).alias("r1_renamed"),
        F.concat(folder, F.lit("/"), F.col("sample_id"), F.lit("_R2.fastq.gz")).alias("r2_renamed"),
        F.concat(recal, F.lit(".bam")).alias("bam"),
        F.concat(recal, F.lit(".cram")).alias("cram"),
    )
    kinds = ["r1", "r2", "r1_renamed", "r2_renamed", "bam", "cram"]
    exploded = cands.select(
        "sample_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("path")) for k in kinds])).alias("c"),
    ).select("sample_id", "c.kind", "c.path")
    listed = file_listing.select("path").distinct().withColumn("_listed", F.lit(True))
    found = (
        exploded.join(listed, "path", "left")
        .groupBy("sample_id")
        .agg(*[F.max(F.when(F.col("kind") == k, F.col("_listed"))).alias(f"{k}_ok") for k in kinds])
    )
    res = cands.join(found, "sample_id", "left")
    r1 = F.when(F.col("r1_renamed_ok"), F.col("r1_renamed")).otherwise(F.col("r1"))
    r1_ok = F.when(F.col("r1_renamed_ok"), F.lit(True)).otherwise(F.coalesce(F.col("r1_ok"), F.lit(False)))
    r2 = F.when(F.col("r2_renamed_ok"), F.col("r2_renamed")).otherwise(F.col("r2"))
    r2_ok = F.when(F.col("r2_renamed_ok"), F.lit(True)).otherwise(F.coalesce(F.col("r2_ok"), F.lit(False)))
    alignment = F.when(F.col("bam_ok"), F.col("bam")).when(F.col("cram_ok"), F.col("cram"))
    assay = assay_of("sample_id")
    status = (
        F.when(assay.isNull(), F.lit("invalid_assay"))
        .when(~(r1_ok & r2_ok), F.lit("missing_fastq"))
        .otherwise(F.lit("ok"))
    )
    return res.select(
        "sample_id",
        assay.alias("assay"),
        r1.alias("r1"),
        r2.alias("r2"),
        alignment.alias("alignment"),
        status.alias("status"),
    )
