"""Streaming jobs run over a folder of landed tables until all present files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.session import scratch_dir
from strandline.streaming import jobs as S


def streaming_read_qc(spark: SparkSession, root: str) -> DataFrame:
    """Running read QC counters per sample and mate over the FASTQ record stream."""
    return S.streaming_read_qc(spark, root, scratch_dir(spark, "read-qc-stream"))


def late_submission_report(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per batch and day, split by the 48-hour event-time watermark."""
    return S.late_submission_report(spark, root, scratch_dir(spark, "late-submissions"))


def incremental_gvcf_store(spark: SparkSession, root: str) -> DataFrame:
    """The cohort gVCF store after every landed gVCF file has streamed in."""
    return S.incremental_gvcf_store(spark, root, scratch_dir(spark, "gvcf-store"))
