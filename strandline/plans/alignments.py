"""Jobs over stored alignment records: hygiene, order, duplicates, statistics, evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions import cigar as C
from strandline.operators import aligner as AL
from strandline.operators import alignment_stats as S
from strandline.operators import alignments as A
from strandline.operators import genome as G
from strandline.operators import pileup as P
from strandline.operators import seeding as SD
from strandline.operators.manifest import resolve_sample_manifest as resolve_manifest
from strandline.session import land_checked, land_table, scratch_dir, stage_table
from strandline.sources import tables as T
from strandline.sources.bam import PART_BYTES, read_bam

# Region served by the alignment region lookup.
ALIGNMENTS_REGION = ("chr2", 100_001, 150_000)


def _aln(spark, root):
    return T.aligned_reads(spark, root)


def tag_read_group(spark: SparkSession, root: str) -> DataFrame:
    """Read group of every record set from its sample name."""
    return A.tag_read_group(_aln(spark, root))


def sort_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate-order rank of every record within its sample."""
    return A.sort_alignments(_aln(spark, root), T.contig_index(spark, root))


def mark_duplicates_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    marked = A.mark_duplicates(_aln(spark, root)).withColumn("input_flag", F.col("flag"))
    landed = land_table(A.with_duplicate_flags(marked), out, "batch", "sample")
    return landed.select("batch", "sample", "qname", F.col("input_flag").alias("flag"),
                         C.has_flag(C.FLAG_DUPLICATE).alias("duplicate"))


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate verdict of every record; writes the alignments with their duplicate bit set accordingly."""
    return mark_duplicates_to(spark, root, scratch_dir(spark, "marked-alignments"))


def ingest_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Valid distinct records with their reference end, landed by batch and sample; the others are quarantined."""
    return ingest_alignments_to(spark, root, scratch_dir(spark, "alignment-records"))


def ingest_alignments_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    landed = land_checked(A.ingest_alignments(_aln(spark, root), T.contig_index(spark, root)), out)
    return landed.where("status = 'accepted'").select(
        "batch", "sample", "qname", "flag", "contig", "pos", "end", "mapq", "cigar", "is_primary")


def bam_records(spark: SparkSession, manifest: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Records of every sample's BAM file; ``manifest`` has batch, sample and path, one row per file."""
    local = lambda path: F.regexp_replace(path, "^file:/+", "/")
    files = manifest.select("batch", "sample", local(F.col("path")).alias("path"))
    paths = [r.path for r in manifest.select("path").distinct().collect()]
    return read_bam(spark, *paths, part_bytes=part_bytes).withColumn("path", local(F.col("path"))).join(files, "path").drop("path")


def alignments_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Records overlapping the lookup region."""
    contig, start, end = ALIGNMENTS_REGION
    return A.alignments_in_region(_aln(spark, root), contig, start, end)


def callable_reads(spark: SparkSession, root: str) -> DataFrame:
    """Records usable for variant calling."""
    return A.callable_reads(_aln(spark, root)).select(
        "batch", "sample", "qname", "flag", "contig", "pos", "mapq", "cigar")


def alignment_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.alignment_summary(_aln(spark, root))


def depth_segments(spark: SparkSession, root: str) -> DataFrame:
    return S.depth_segments(_aln(spark, root))


def coverage_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.coverage_histogram(_aln(spark, root))


def insert_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.insert_size_stats(_aln(spark, root))


def read_histograms(spark: SparkSession, root: str) -> DataFrame:
    return S.read_histograms(_aln(spark, root))


def alignment_cycle_profile(spark: SparkSession, root: str) -> DataFrame:
    return S.alignment_cycle_profile(_aln(spark, root))


def alignment_indels(spark: SparkSession, root: str) -> DataFrame:
    return S.alignment_indels(_aln(spark, root))


def gc_depth(spark: SparkSession, root: str) -> DataFrame:
    return S.gc_depth(_aln(spark, root), T.genome_tiles(spark, root), T.contig_index(spark, root))


def approx_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_depth_quantiles(_aln(spark, root), T.contig_index(spark, root))


def pileup(spark: SparkSession, root: str) -> DataFrame:
    return P.pileup(_aln(spark, root), T.genome_tiles(spark, root))


def active_regions(spark: SparkSession, root: str) -> DataFrame:
    piled = P.pileup(_aln(spark, root), T.genome_tiles(spark, root))
    return P.active_regions(piled, T.contig_index(spark, root))


def load_genome(spark: SparkSession, root: str) -> DataFrame:
    """The genome re-cut into fixed 10,000-base tiles, checked against the index."""
    return G.load_genome(T.genome_tiles(spark, root), T.contig_index(spark, root))


def seed_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate loci of every read from exact 19-base matches on both strands."""
    return SD.seed_candidates(T.fastq_reads(spark, root), T.genome_tiles(spark, root))


def align_reads(spark: SparkSession, root: str) -> DataFrame:
    """Placement of every read from its best seeds, unmapped reads kept."""
    return AL.align_reads(T.fastq_reads(spark, root), T.genome_tiles(spark, root), T.contig_index(spark, root))


def resolve_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Both mates' records, placed where they fit together, with pair flags, mate positions and template lengths."""
    return AL.resolve_pairs(placed_pairs(spark, T.fastq_reads(spark, root), root))


def placed_pairs(spark: SparkSession, reads: DataFrame, root: str) -> DataFrame:
    """Every read at its best place, with its mate's in view."""
    scored = stage_table(AL.score_candidates(reads, T.genome_tiles(spark, root), T.contig_index(spark, root)), "scored-places")
    placed = stage_table(AL.best_placements(reads, scored), "placed-reads")
    return stage_table(AL.settle_pairs(placed, scored), "settled-reads")


def aligned_from_reads(spark: SparkSession, reads: DataFrame, root: str) -> DataFrame:
    """Reads to duplicate-marked alignment records with read groups (aligned-read columns)."""
    records = AL.with_read_group(AL.resolve_pairs(placed_pairs(spark, reads, root)))
    marked = A.with_duplicate_flags(A.mark_duplicates(records))
    return stage_table(marked.select(*T.SCHEMAS["aligned_reads"].fieldNames()), "sample-alignments")


def sample_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Clean-stage samples' reads to sorted, duplicate-marked alignments; the summary statistics
    of each sample's alignments, one row per sample."""
    current = resolve_manifest(T.sample_manifest(spark, root)).where(F.col("stage") == "clean")
    reads = T.fastq_reads(spark, root).join(current.select("batch", "sample"), ["batch", "sample"], "left_semi")
    return S.alignment_summary(aligned_from_reads(spark, reads, root))
