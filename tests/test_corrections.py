"""Worked cases for records that earlier steps could lose, double or miscall; all reads are made up."""

import pandas as pd
import pytest
from strandline.operators import read_qc as Q
from strandline.operators.cohort import _em_group
from strandline.session import ensure_checkpoint_dir
from strandline.sources.text_formats import read_fastq_files

GVCF = ("sample string, batch string, contig string, pos long, end long, ref string, alts string, qual double, "
        "gt string, phased boolean, dp int, min_dp int, ad string, gq int, pl string")


def record(sample, pos, end, ref, alts, gt, dp, gq, pl, ad=None, min_dp=None):
    return (sample, "B1", "chr1", pos, end, ref, alts, 90.0 if ad else None, gt, False, dp, min_dp, ad, gq, pl)


def test_frequency_search_ends_by_its_rule_alone():
    calls = pd.DataFrame({"batch": ["B"], "contig": ["c"], "pos": [1], "ref": ["A"], "alts": ["G"],
                          "l0": [1.0], "l1": [1.0], "l2": [10 ** -0.1]})
    assert _em_group(calls)["af_ml"][0] == pytest.approx(2.2e-5, rel=0.05)


def test_pairs_with_one_key_are_trimmed_once_each(spark):
    seq = "ACGTTGCAACGGATCCTTAGACCATGATTACAGGCTTAACC"
    pair = ("B1", "S1", 7, seq, "I" * len(seq), seq[::-1], "I" * len(seq))
    pairs = spark.createDataFrame([pair, pair], "batch string, sample string, read_idx long, seq1 string, "
                                                "qual1 string, seq2 string, qual2 string")
    assert Q.adapter_overlap(pairs).count() == 2


def test_split_fastq_files_with_equal_names_come_back_whole(spark, tmp_path):
    for sample in ("S1", "S2"):
        (tmp_path / sample).mkdir()
        (tmp_path / sample / "R1.fq").write_text(
            "".join(f"@{sample}-{i}\nACGT{'A' * (i % 7)}\n+\nIIII{'I' * (i % 7)}\n" for i in range(200)))
    manifest = spark.createDataFrame([(s, str(tmp_path / s / "R1.fq"), None) for s in ("S1", "S2")],
                                     "sample string, path1 string, path2 string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        reads = read_fastq_files(spark, manifest, "B1").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(reads) == 400
    assert all(r.name == f"{r['sample']}-{r.read_idx}" and len(r.seq) == len(r.qual) == 4 + r.read_idx % 7 for r in reads)


def test_machine_local_scratch_is_refused_on_a_cluster():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())
