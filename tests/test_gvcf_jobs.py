"""gVCF and manifest jobs against their reference SQL."""

import pytest

from strandline.plans import gvcf as P
from strandline.plans import gvcf_sql as Q
from tests.compare import assert_same

CASES = [
    ("reference_blocks", Q.REFERENCE_BLOCKS),
    ("gvcf_coverage_gaps", Q.GVCF_COVERAGE_GAPS),
    ("ingest_gvcfs", Q.INGEST_GVCFS),
    ("discover_alleles", Q.DISCOVER_ALLELES),
    ("resolve_sample_manifest", Q.RESOLVE_SAMPLE_MANIFEST),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sql, sf001)
