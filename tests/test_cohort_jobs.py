"""Cohort post-processing jobs against their reference SQL on two copies of the tables."""

import pytest

from strandline.plans import cohort as P
from strandline.plans import cohort_sql as Q
from tests.compare import assert_same

CASES = [
    ("classify_variants", Q.CLASSIFY_VARIANTS),
    ("snp_set", Q.SNP_SET),
    ("indel_set", Q.INDEL_SET),
    ("load_contigs", Q.LOAD_CONTIGS),
    ("snp_density", Q.SNP_DENSITY),
    ("select_contigs", Q.SELECT_CONTIGS),
    ("density_track", Q.DENSITY_TRACK),
    ("fill_tags", Q.FILL_TAGS),
    ("hwe_tags", Q.HWE_TAGS),
    ("allele_fractions", Q.ALLELE_FRACTIONS),
    ("repair_half_calls", Q.REPAIR_HALF_CALLS),
    ("validate_cohort_vcf", Q.VALIDATE_COHORT_VCF),
    ("calls_in_region", Q.CALLS_IN_REGION),
    ("pooled_allele_counts", Q.POOLED_ALLELE_COUNTS),
    ("variant_summary", Q.VARIANT_SUMMARY),
    ("ts_tv", Q.TS_TV),
    ("singleton_stats", Q.SINGLETON_STATS),
    ("af_spectrum", Q.AF_SPECTRUM),
    ("qual_spectrum", Q.QUAL_SPECTRUM),
    ("indel_lengths", Q.INDEL_LENGTHS),
    ("substitution_types", Q.SUBSTITUTION_TYPES),
    ("site_depth_histogram", Q.SITE_DEPTH_HISTOGRAM),
    ("cohort_variant_release", Q.COHORT_VARIANT_RELEASE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)
