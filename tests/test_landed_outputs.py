"""What the jobs write beside their result, read back from storage."""

import os

import pytest
from pyspark.sql import functions as F

from strandline.plans import alignments, cohort, gvcf, read_qc


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_ingests_land_valid_records_and_quarantine_the_rest(spark, odd, tmp_path):
    for job, table in ((read_qc.ingest_fastq_to, "fastq_reads"), (alignments.ingest_alignments_to, "aligned_reads"),
                       (gvcf.ingest_gvcfs_to, "gvcf_records")):
        path = str(tmp_path / table)
        job(spark, odd, path)
        landed = spark.read.parquet(path)
        assert landed.count() == spark.read.parquet(os.path.join(odd, f"{table}.parquet")).distinct().count()
        assert landed.where((F.col("status") == "accepted") != F.col("reason").isNull()).count() == 0
        assert os.path.isdir(os.path.join(path, "status=accepted"))


def test_pairing_errors_name_the_samples_with_orphans(spark, odd, out):
    status = read_qc.pair_mates_to(spark, odd, out)
    wrong = status.where("status <> 'paired' or not names_agree").select("batch", "sample").distinct()
    assert {tuple(r) for r in wrong.collect()} == {
        (r.batch, r["sample"]) for r in spark.read.parquet(f"{out}/errors").collect()}


def test_passing_pairs_are_the_clean_read_table(spark, odd, out):
    counts = read_qc.filter_pairs_to(spark, odd, out)
    passing = counts.where("verdict = 'pass'").agg(F.sum("pairs")).first()[0]
    clean = spark.read.parquet(f"{out}/verdict=pass")
    assert clean.count() == passing and {"seq1", "qual2", "batch", "sample"} <= set(clean.columns)


def test_duplicates_carry_their_bit_in_the_written_alignments(spark, odd, out):
    marks = alignments.mark_duplicates_to(spark, odd, out)
    flagged = spark.read.parquet(out).where("flag & 1024 <> 0").count()
    assert flagged == marks.where("duplicate").count()


def test_manifest_and_contigs_report_what_they_leave_out(spark, odd, tmp_path):
    gvcf.resolve_sample_manifest_to(spark, odd, str(tmp_path / "m"))
    assert spark.read.parquet(str(tmp_path / "m/quarantined")).where("reason is null").count() == 0
    cohort.load_contigs_to(spark, odd, str(tmp_path / "c"))
    index = spark.read.parquet(str(tmp_path / "c/contigs"))
    assert spark.read.parquet(str(tmp_path / "c/unknown_wanted")).join(index, "contig").count() == 0
