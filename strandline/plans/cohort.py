"""Jobs over a batch's joint-called cohort file: split, density, tags and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import cohort as C
from strandline.operators import variant_stats as V
from strandline.operators.normal_form import normalized_alleles
from strandline.plans.release import release_cohort
from strandline.session import land_table, scratch_dir
from strandline.sources import tables as T
from strandline.sources.vcf import write_merged

# Region served by the region lookups of the cohort calls.
CALLS_REGION = ("chr1", 200_001, 400_000)


def _sites(spark, root):
    return T.cohort_sites(spark, root)


def _calls(spark, root):
    return T.cohort_calls(spark, root)


def classify_variants(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every ALT of every cohort record."""
    return C.classify_variants(_sites(spark, root))


def snp_set(spark: SparkSession, root: str) -> DataFrame:
    """The raw SNP set of every batch."""
    return C.snp_set(_sites(spark, root))


def indel_set(spark: SparkSession, root: str) -> DataFrame:
    """The raw indel set of every batch."""
    return C.indel_set(_sites(spark, root))


def normalize_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every ALT of every cohort record in its shortest leftmost spelling."""
    return normalized_alleles(_sites(spark, root), T.genome_tiles(spark, root))


def merge_batches_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    merged = land_table(C.merge_batches(_sites(spark, root), _calls(spark, root)), f"{out}/calls")
    write_merged(merged, T.contig_index(spark, root), f"{out}/variants")
    return merged


def merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches' records as one cohort, written as one multi-sample variant file; one row per call."""
    return merge_batches_to(spark, root, scratch_dir(spark, "merged-cohort"))


def load_contigs_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    index, wanted = T.contig_index(spark, root), T.contig_wanted(spark, root)
    C.unknown_wanted_contigs(index, wanted).write.parquet(f"{out}/unknown_wanted")
    return land_table(C.load_contigs(index, wanted), f"{out}/contigs")


def load_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Typed contig table with the wanted-list flag; wanted names outside the index are written beside it."""
    return load_contigs_to(spark, root, scratch_dir(spark, "contigs"))


def _density(spark, root):
    return C.snp_density(_sites(spark, root), T.contig_index(spark, root))


def snp_density(spark: SparkSession, root: str) -> DataFrame:
    """SNP-set records per 20 kb window of every contig, empty windows included."""
    return _density(spark, root).drop("contig_idx", "length")


def select_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Density rows of the listed contigs."""
    return C.select_contigs(_density(spark, root), T.contig_wanted(spark, root)).drop(
        "contig_idx", "length")


def density_track(spark: SparkSession, root: str) -> DataFrame:
    """The table behind the density plot."""
    return C.density_track(_density(spark, root), T.contig_wanted(spark, root))


def fill_tags(spark: SparkSession, root: str) -> DataFrame:
    """AN, NS, F_MISSING, MAF and per-ALT AC tags before repair."""
    return C.fill_tags(_sites(spark, root), _calls(spark, root))


def hwe_tags(spark: SparkSession, root: str) -> DataFrame:
    """Exact HWE and ExcHet p-values per record and ALT."""
    return C.hwe_tags(_sites(spark, root), _calls(spark, root))


def allele_fractions(spark: SparkSession, root: str) -> DataFrame:
    """VAF and VAF1 per call and ALT."""
    return C.allele_fractions(_calls(spark, root))


def repair_half_calls(spark: SparkSession, root: str) -> DataFrame:
    """Genotypes after the './N' to '0/N' repair."""
    return C.repair_half_calls(_calls(spark, root))


def validate_cohort_vcf(spark: SparkSession, root: str) -> DataFrame:
    """Release checks of each batch's cohort file."""
    return C.validate_cohort_vcf(_sites(spark, root), _calls(spark, root))


def calls_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Every genotype of the cohort records overlapping the lookup region."""
    contig, start, end = CALLS_REGION
    return C.calls_in_region(_calls(spark, root), contig, start, end)


def pooled_allele_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-wide AC, AN and AF per allele across batches."""
    return C.pooled_allele_counts(_sites(spark, root), _calls(spark, root))


def allele_frequency_em(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood ALT frequency of biallelic records."""
    return C.allele_frequency_em(_calls(spark, root))


def variant_summary(spark: SparkSession, root: str) -> DataFrame:
    return V.variant_summary(_sites(spark, root), _calls(spark, root))


def ts_tv(spark: SparkSession, root: str) -> DataFrame:
    return V.ts_tv(_sites(spark, root))


def singleton_stats(spark: SparkSession, root: str) -> DataFrame:
    return V.singleton_stats(_sites(spark, root), _calls(spark, root))


def af_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return V.af_spectrum(_sites(spark, root), _calls(spark, root))


def qual_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return V.qual_spectrum(_sites(spark, root))


def indel_lengths(spark: SparkSession, root: str) -> DataFrame:
    return V.indel_lengths(_sites(spark, root))


def substitution_types(spark: SparkSession, root: str) -> DataFrame:
    return V.substitution_types(_sites(spark, root))


def site_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    return V.site_depth_histogram(_sites(spark, root))


def cohort_variant_release_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    return release_cohort(_sites(spark, root), _calls(spark, root), T.contig_index(spark, root),
                          T.contig_wanted(spark, root), out)


def cohort_variant_release(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, set and record: tags before repair and the number of repaired calls.

    Writes the whole release: variant files, density tables, listed contigs and statistics.
    """
    return cohort_variant_release_to(spark, root, scratch_dir(spark, "cohort-release"))
