"""Read QC jobs over the cohort's FASTQ records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators import read_qc as Q
from strandline.operators.manifest import resolve_sample_manifest as resolve_manifest
from strandline.session import land_checked, land_table, scratch_dir
from strandline.sources import tables as T


def _reads(spark, root):
    return T.fastq_reads(spark, root)


def pair_mates_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    status = land_table(Q.pair_mates(_reads(spark, root)), f"{out}/status")
    Q.pairing_errors(status).write.parquet(f"{out}/errors")
    return status


def pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """Pairing status of every read index: paired, orphan or conflicting.

    Writes the status table, and beside it the samples with any orphan, conflict or name mismatch.
    """
    return pair_mates_to(spark, root, scratch_dir(spark, "mate-pairing"))


def trim_polyg(spark: SparkSession, root: str) -> DataFrame:
    """Poly-G tail cut of every record."""
    return Q.trim_polyg(_reads(spark, root))


def classify_reads(spark: SparkSession, root: str) -> DataFrame:
    """Read-filter verdict of every record."""
    return Q.classify_reads(_reads(spark, root))


def filter_pairs_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    judged = Q.judged_pairs(_reads(spark, root)).drop("verdict1", "verdict2")
    return Q.pairs_per_verdict(land_table(judged, out, "verdict", "batch", "sample"))


def filter_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs kept and removed per sample and reason.

    Writes the pairs by verdict, batch and sample; verdict=pass is the clean read table.
    """
    return filter_pairs_to(spark, root, scratch_dir(spark, "filtered-pairs"))


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and mate read, base, quality and GC statistics."""
    return Q.read_stats(_reads(spark, root))


def cycle_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-cycle quality and base composition curves."""
    return Q.cycle_profile(_reads(spark, root))


def kmer_counts(spark: SparkSession, root: str) -> DataFrame:
    """5-mer occurrence counts per sample."""
    return Q.kmer_counts(_reads(spark, root))


def duplication_rate(spark: SparkSession, root: str) -> DataFrame:
    """Exact pair-sequence duplication per sample."""
    return Q.duplication_rate(_reads(spark, root))


def approx_duplication_rate(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct pair sequences per sample."""
    return Q.approx_duplication_rate(_reads(spark, root)).drop("dup_rate")


def ingest_fastq_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    return Q.valid_records(land_checked(Q.ingest_fastq(_reads(spark, root)), out).where("status = 'accepted'"))


def ingest_fastq(spark: SparkSession, root: str) -> DataFrame:
    """Valid distinct FASTQ records with core names, landed by batch and sample; the others are quarantined."""
    return ingest_fastq_to(spark, root, scratch_dir(spark, "fastq-records"))


def trim_adapters(spark: SparkSession, root: str) -> DataFrame:
    """Mate-overlap adapter trimming of every pair."""
    return Q.trim_adapters(_reads(spark, root))


def overlap_insert_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Insert-size histogram from mate overlap, with the peak flagged."""
    return Q.overlap_insert_sizes(Q.trim_adapters(_reads(spark, root)))


def adapter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Adapter-trimmed reads and bases, and the most common cut tails."""
    return Q.adapter_stats(Q.trim_adapters(_reads(spark, root)))


def _stages(spark, root):
    """The FASTQ start stage ('raw' or 'clean') of each sample in the resolved manifest."""
    m = resolve_manifest(T.sample_manifest(spark, root)).where(F.col("stage").isin("raw", "clean"))
    return m.groupBy("batch", "sample").agg(F.max("stage").alias("stage"))


def qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Batch QC summary: one row per sample with raw and clean totals, kept share, quality and duplication."""
    reads, stages = _reads(spark, root), _stages(spark, root)
    recs = Q.clean_records(reads)
    raw = stages.where("stage = 'raw'")
    key = ["batch", "sample"]
    # Raw samples are trimmed and filtered; samples that arrive clean are only filtered.
    trimmed = Q.read_qc_run(reads.join(raw, key, "left_semi")).where("verdict = 'pass'")
    filtered = Q.passing_pairs(reads.join(raw, key, "left_anti"))
    clean = trimmed.select(*filtered.columns).unionByName(filtered)
    return Q.qc_summary_of(recs, clean, Q.mate_pairs(recs), stages)


def sample_read_qc(spark: SparkSession, root: str) -> DataFrame:
    """Raw-stage samples of the manifest through pairing, poly-G and adapter trimming and the
    read filter; one summary row per sample of the kept (clean) pairs against the raw ones."""
    raw_samples = _stages(spark, root).where(F.col("stage") == "raw").select("batch", "sample")
    reads = _reads(spark, root).join(raw_samples, ["batch", "sample"], "left_semi")
    run = Q.read_qc_run(reads)
    clean = run.where(F.col("verdict") == "pass")
    summary = Q.qc_summary_of(Q.clean_records(reads), clean, Q.mate_pairs(Q.clean_records(reads)))
    trims = run.groupBy("batch", "sample").agg(
        F.count_if((F.col("polyg1") > 0) | (F.col("polyg2") > 0)).alias("polyg_trimmed_pairs"),
        F.count_if((F.col("trim1") > 0) | (F.col("trim2") > 0)).alias("adapter_trimmed_pairs"),
        F.count_if(F.col("verdict") != "pass").alias("failed_pairs"))
    return summary.join(trims, ["batch", "sample"], "left")
