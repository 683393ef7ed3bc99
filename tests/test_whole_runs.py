"""A planted cohort through the whole run, from raw reads to the release; the reads are made up for the test."""

import random

import pytest

from strandline.plans import read_qc
from strandline.sources.tables import SCHEMAS

SNP, GAP = 900, 1800


def _revcomp(s):
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Tables of three samples: S1 has a SNP on one copy, S2 on both, and S2 and S3 a deletion of three bases on one."""
    root = str(tmp_path_factory.mktemp("cohort"))
    rng = random.Random(21)
    genome = "".join(rng.choice("ACGT") for _ in range(2700))
    genome = genome[:GAP - 1] + "GCATT" + genome[GAP + 4:]
    other = next(b for b in "ACGT" if b != genome[SNP - 1])
    reads = []
    for sample, snp, gap in (("S1", (0, 1), ()), ("S2", (0, 1, 0, 1), (1,)), ("S3", (), (0,))):
        for i in range(400):
            copy = i % 2
            text = list(genome)
            if copy in snp and not (sample == "S1" and copy == 0):
                text[SNP - 1] = other
            if copy in gap:
                text[GAP:GAP + 3] = ["", "", ""]
            text = "".join(text)
            start = rng.randint(0, len(text) - 300)
            frag = text[start:start + rng.randint(220, 300)]
            for mate, seq in ((1, frag[:100]), (2, _revcomp(frag)[:100])):
                reads.append((sample, "B1", mate, i, f"M1:{i}/{mate}", seq, "I" * 100))
    tables = {
        "genome_tiles": [("chr1", i + 1, genome[i:i + 1000]) for i in range(0, len(genome), 1000)],
        "contig_index": [("chr1", 0, len(genome), 6, 60, 61)], "contig_wanted": [(1, "chr1")], "fastq_reads": reads,
        "sample_manifest": [(i, "B1", s, "raw", f"{s}_1", f"{s}_2", None, "L", "four_colour") for i, s in enumerate(("S1", "S2", "S3"))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root, genome, other


def test_summary_counts_what_the_read_qc_keeps(spark, odd):
    raw = {(r.batch, r["sample"]): r for r in read_qc.sample_read_qc(spark, odd).collect()}
    summary = [r for r in read_qc.qc_summary(spark, odd).collect() if r.stage == "raw"]
    assert summary and all((r.clean_reads, r.clean_bases) == (raw[r.batch, r["sample"]].clean_reads, raw[r.batch, r["sample"]].clean_bases)
                           for r in summary)
