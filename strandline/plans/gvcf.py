"""Jobs over per-sample gVCF records and the sample manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import gvcf as G
from strandline.operators import manifest as M
from strandline.session import land_checked, land_table, scratch_dir
from strandline.sources import tables as T


def reference_blocks(spark: SparkSession, root: str) -> DataFrame:
    """gVCF records with same-band adjacent reference blocks merged."""
    return G.reference_blocks(T.gvcf_records(spark, root))


def gvcf_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Genome intervals each sample's gVCF leaves uncovered."""
    return G.gvcf_coverage_gaps(T.gvcf_records(spark, root), T.contig_index(spark, root))


def ingest_gvcfs_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    checked = G.validated(T.gvcf_records(spark, root), T.contig_index(spark, root))
    return G.ingest_report(land_checked(checked, out))


def ingest_gvcfs(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample, per-contig record counts and coverage of the gathered gVCFs.

    Lands the valid distinct records by batch and sample, and quarantines the others with a reason.
    """
    return ingest_gvcfs_to(spark, root, scratch_dir(spark, "gathered-gvcfs"))


def discover_alleles(spark: SparkSession, root: str) -> DataFrame:
    """ALT alleles of each batch's gVCFs with the evidence deciding whether they are kept."""
    return G.discover_alleles(T.gvcf_records(spark, root))


def resolve_sample_manifest_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    manifest = T.sample_manifest(spark, root)
    M.quarantined(manifest).write.parquet(f"{out}/quarantined")
    return land_table(M.resolve_sample_manifest(manifest), f"{out}/resolved", "batch")


def resolve_sample_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The current file pair per batch, sample and start stage, written per batch.

    Invalid submissions are written beside it with the reason.
    """
    return resolve_sample_manifest_to(spark, root, scratch_dir(spark, "manifest"))
